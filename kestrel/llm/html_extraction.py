"""Main text of web pages by deducing the template of each host.

A page is a sequence of tokens: its structural elements, and its blocks of text with the
elements they stand in.  Tokens that occur equally often on the same pages of a host form a class.  A class is part of
the template if it fills the same slot on nearly all pages that have this slot, be it the whole
page or an element that only some pages have.  What remains in the slots is the page's own text, but for elements
whose name says that they stand beside it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import KeptTable

#: Quotes only count after an equals sign; a stray one is part of a name.
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>?)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements whose content is no markup and not text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
#: Elements that are never part of the main text, and names of elements that say the same.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head", "select", "datalist", "button"}
ASIDE_NAMES = {"nav", "navbar", "navigation", "menu", "header", "footer", "sidebar", "aside", "ad", "ads", "advert",
               "adverts", "advertisement", "banner", "cookie", "cookies", "consent", "notice", "popup", "modal", "promo",
               "sponsor", "sponsored", "share", "sharing", "social", "related", "breadcrumb", "breadcrumbs", "comment",
               "comments", "subscribe", "newsletter", "login", "search", "pagination", "form"}
#: Words beside one of these in a name that don't change what it says: "site-header", but not "article-header".
LAYOUT_WORDS = {"site", "page", "main", "global", "top", "bottom", "left", "right", "primary", "secondary", "box", "bar", "slot",
                "wrapper", "wrap", "container", "inner", "area", "block", "widget", "list", "links", "posts", "articles", "user", "reader"}
#: Elements that give a page its structure; the rest only format text.
STRUCTURE = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "th", "ul", "ol", "dl"} | ASIDE
#: Elements that begin a new block of text.
BLOCKS = STRUCTURE | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "figure",
                      "figcaption", "hr", "address", "caption", "details", "summary", "fieldset", "thead", "tfoot"}
#: Elements without content.
EMPTY = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
#: Share of the pages with a slot that a class must fill beyond doubt (at two standard errors) to be template.
SUPPORT = 0.5
#: A class with this share of its pages' text isn't their template: the pages are copies of one another.
BULK = 0.5


def _is_aside(names: set[str]) -> bool:
    """Whether a name consists of words that stand for something beside the main text."""
    for name in names:
        words = set(re.split(r"[-_]+", name)) - {""}
        if words & ASIDE_NAMES and words <= ASIDE_NAMES | LAYOUT_WORDS:
            return True
    return False


def page_blocks(html: str) -> list[tuple[str, str]]:
    """The blocks of text of a page in order, each with the path of structural elements it stands in.

    Elements beside the main text are left out with all they hold.  Unclosed and
    cut-off markup is taken as browsers take it: what is open stays open.
    """
    found: list[tuple[str, str]] = []
    # Open elements: tag, name in the path (none for those that only format), and whether they stand beside the text.
    stack: list[tuple[str, str, bool]] = []
    text: list[str] = []

    def flush() -> None:
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            found.append(("/".join(role for _, role, _ in stack if role), block))

    def close(name: str) -> None:
        if any(tag == name for tag, _, _ in stack):
            while stack.pop()[0] != name:
                pass

    at = 0
    while match := TAG.search(html, at):
        beside = bool(stack) and stack[-1][2]
        if not beside:
            text.append(html[at:match.start()])
        at, name, closing = match.end(), (match[2] or "").lower(), bool(match[1])
        if name in RAW and not closing:
            if name == "svg" and match[3].endswith("/"):
                continue
            # Nothing inside such an element is markup: go on at its end, or at that of the page.
            end = re.compile(f"</{re.escape(name)}", re.I).search(html, at)
            at = end.start() if end else len(html)
        if name in BLOCKS:
            flush()
            close("p")
        elif name == "br" and not beside:
            text.append(" ")
        if closing:
            close(name)
        elif name and name not in EMPTY and name not in RAW:
            names = {n.lower() for value in NAMES.findall(match[3]) for n in value.strip("\"'").split()}
            inside = any(tag in ("article", "main") for tag, _, _ in stack)
            aside = (name not in ("html", "body", "article", "main") and _is_aside(names)
                     or name in ASIDE and not (name == "header" and inside))
            if name in STRUCTURE:
                stack.append((name, ".".join([name, *sorted(n for n in names if n.isalpha())]), beside or aside))
            elif aside or beside and any(tag == name for tag, _, _ in stack):
                stack.append((name, "", True))
    if not (stack and stack[-1][2]):
        text.append(html[at:])
    flush()
    return found


def host_of(url: Column) -> Column:
    """The host name in lower case; empty for a null or relative address."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def block_token(block: Column) -> Column:
    """What stands for a block of text: its words and the elements it stands in."""
    return F.xxhash64(block["path"], block["text"])


def _sure_share(part: Column, whole: Column) -> Column:
    """The share of a part, less what chance may have added to it (the lower end of Wilson's interval at two errors)."""
    share = part / whole
    return (share + 2 / whole - 2 * F.sqrt(share * (1 - share) / whole + 1 / (whole * whole))) / (1 + 4 / whole)


def deduce_templates(blocks: DataFrame) -> DataFrame:
    """``host, template``: the tokens of the blocks that belong to a host's template, not to its pages' own text.

    ``blocks`` has ``host`` and ``blocks``, whose ``nth`` counts equal blocks of a page.  A token's occurrence vector,
    how often it stands on each page, is summed up in one number, which tasks combine before the shuffle.  The rules are the
    same for hosts of any size: few pages prove little, so on fewer than four nothing is template.
    """
    # The element tokens: every page has each of its paths once, without a text.
    paths = F.transform(F.array_distinct(F.col("blocks.path")), lambda p: F.struct(
        p.alias("path"), F.lit(None).cast("string").alias("text"), F.lit(1).alias("nth")))
    page = F.monotonically_increasing_id().alias("page")
    size = F.aggregate("blocks", F.lit(0).cast("bigint"), lambda n, b: n + F.length(b["text"])).alias("page_size")
    tokens = KeptTable(
        blocks.select("host", page, size, F.concat("blocks", paths).alias("blocks")).select("host", "page", "page_size", F.explode("blocks").alias("b"))
        .groupBy("host", F.col("b.path").alias("path"), F.when(F.col("b.text").isNotNull(), block_token(F.col("b"))).alias("token"))
        .agg(F.bit_xor(F.xxhash64("page", "b.nth")).alias("vector"), F.count_if(F.col("b.nth") == 1).alias("pages"),
             F.max(F.length("b.text")).alias("size"), F.avg("page_size").alias("page_size")).where("pages > 1"), "page-tokens").read()
    slots = tokens.where("token IS NULL").select("host", "path", F.col("pages").alias("slot_pages"))
    in_class = Window.partitionBy("host", "vector")
    classes = tokens.where("token IS NOT NULL").withColumn("class_size", F.sum("size").over(in_class))
    return (classes.join(slots, ["host", "path"])
            .where((_sure_share(F.col("pages"), F.col("slot_pages")) >= SUPPORT) & (F.col("class_size") < BULK * F.col("page_size")))
            .groupBy("host").agg(F.collect_list("token").alias("template")))


def extract_text(pages: DataFrame, page: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page``, ``url`` and the main ``text`` of every page, one line per block.

    White space within a block becomes one space and character references are decoded.
    All text that is neither beside the main text nor in the host's template is kept.  A page
    that has nothing but the template's text keeps that.  A null page is empty.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string()), ("nth", pa.int32())]))
        for batch in batches:
            blocks = []
            for html in batch.column("html").to_pylist():
                seen: Counter = Counter()
                blocks.append([])
                for block in page_blocks(html or ""):
                    seen[block] += 1
                    blocks[-1].append({"path": block[0], "text": block[1], "nth": seen[block]})
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("page", "url", "host")), pa.array(blocks, kind)],
                                             names=["page", "url", "host", "blocks"])

    kind = pages.schema[page].dataType.simpleString()
    blocks = (pages.select(F.col(page).alias("page"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"),
                           F.col(html).alias("html"))
              .mapInArrow(parse, f"page {kind}, url string, host string, blocks array<struct<path: string, text: string, nth: int>>"))
    own = F.filter("blocks", lambda b: ~F.array_contains("template", block_token(b)))
    chosen = F.when(F.col("template").isNotNull() & (F.size(own) > 0), own).otherwise(F.col("blocks"))
    # Written first: its size then tells whether the pages can stay where they are.
    templates = KeptTable(deduce_templates(blocks), "page-templates").read()
    return (blocks.join(templates, "host", "left")
            .select(F.col("page").alias(page), F.col("url").alias(url),
                    F.array_join(F.transform(chosen, lambda b: b["text"]), "\n").alias("text")))
