"""Which sources of a language write unlike the others, and in which words.

Every group (a source's documents in one language) has a distribution over the language's terms.
All pairs of groups are compared over all terms, as a cube of cells: a cell owns a block
of groups, another one and a block of terms.  The two slices of the distributions it needs are copied to it,
it sums up its part of each pair's divergence, and the parts are added along the term axis.
So neither a pair of groups nor a language's vocabulary has to fit into one task.

Probabilities and divergences are whole numbers, so results don't depend on the order of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.words import LETTERS, text_slices
from kestrel.session import keep_table

#: Documents of a language that a term must occur in.
LEAST_DOCUMENTS = 3
#: A probability of one.
SCALE = 1_000_000_000
#: Terms listed per group.
TOP_TERMS = 200
#: Size of a cell: groups on each of its two sides, and terms.
GROUPS_PER_BLOCK = 64
TERMS_PER_BLOCK = 8192
#: Text whose terms are counted in one go before Spark adds the counts up.
COUNT_BYTES = 4 << 20


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents`` of parts of the documents, to be summed up; ``documents`` has these and ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            codes = langs.indices.to_numpy() * np.int64(len(sources.dictionary)) + sources.indices.to_numpy()
            for part in text_slices(batch.column("text"), LETTERS, COUNT_BYTES):
                terms = part.strings().dictionary_encode()
                size = np.int64(max(1, len(terms.dictionary)))
                # One number per document and term, then one per group and term.
                seen, times = np.unique(part.text_of_word * size + terms.indices.to_numpy(), return_counts=True)
                text, term = seen // size, seen % size
                _, first, place = np.unique(codes[part.rows][text] * size + term, return_index=True, return_inverse=True)
                own = groups.take(pa.array(part.rows.start + text[first]))
                yield pa.record_batch({
                    "lang": own.field("lang"), "source": own.field("source"), "term": terms.dictionary.take(pa.array(term[first])),
                    "n": np.bincount(place, times, len(first)).astype(np.int64), "documents": np.bincount(place, minlength=len(first))})

    return documents.mapInArrow(count, "lang string, source string, term string, n bigint, documents bigint")


def _probability(n: str, total: str) -> Column:
    """The smoothed probability of a term seen ``n`` times among ``total``, as a whole number of at least 1."""
    return F.expr(f"1 + ({SCALE}L * ({n} + 1)) div ({total} + terms)")


def _kept_terms(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n`` of terms in enough documents, the term's count ``lang_n`` in the language, and one row ``leads`` it."""
    # Counts of one term meet in one task, whatever their source: as many rows as the term has sources.
    own = Window.partitionBy("lang", "term")
    return (count_terms(documents).repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .select("lang", "source", "term", "n", F.sum("documents").over(own).alias("documents"), F.sum("n").over(own).alias("lang_n"),
                    (F.min("source").over(own) == F.col("source")).alias("leads"))
            .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"))


def _groups(documents: DataFrame, kept: DataFrame) -> DataFrame:
    """All groups: ``lang, source``, their ``place`` in the language, words of kept terms, and the language's terms and words."""
    own = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.where("leads").groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    return (documents.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left")
            .select("lang", "source", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place"),
                    F.count(F.lit(1)).over(Window.partitionBy("lang")).alias("groups"),
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")]))


def _cells(kept: DataFrame, groups: DataFrame, block_groups: int, slab_terms: int) -> DataFrame:
    """The distributions' slices, copied to every cell that needs them.

    A row has the cell's ``lang``, its two blocks of groups ``low`` and ``high`` and its ``slab`` of terms, and the
    ``place``, ``term`` and probability ``p`` of a group.  Without a ``term``, ``p`` is what terms have that the group lacks.
    """
    slabs = F.expr(f"terms div {slab_terms} + 1")
    own = kept.select("lang", "source", "term", "n").join(groups, ["lang", "source"])
    seen = own.select("lang", "place", "groups", F.pmod(F.xxhash64("term"), slabs).alias("slab"), "term", _probability("n", "total").alias("p"))
    unseen = groups.select("lang", "place", "groups", F.explode(F.sequence(F.lit(0).cast("bigint"), slabs - 1)).alias("slab"),
                           F.lit(None).cast("string").alias("term"), F.when(F.col("terms") > 0, _probability("0", "total")).otherwise(1).alias("p"))
    block = F.expr(f"place div {block_groups}")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(groups - 1) div {block_groups}")))
    return (seen.unionByName(unseen).withColumn("other", other)
            .select("lang", F.least(block, "other").alias("low"), F.greatest(block, "other").alias("high"), "slab", "place", "term", "p"))


def _compare_cell(table: pa.Table, block_groups: int) -> pa.Table:
    """``lang, place, other, value, seen``: each pair's divergence over the terms that any group of the cell has."""
    low, high = (table.column(c)[0].as_py() for c in ("low", "high"))
    place, p = table.column("place").to_numpy(), table.column("p").to_numpy()
    terms = table.column("term").combine_chunks().dictionary_encode()
    known = terms.is_valid().to_numpy(zero_copy_only=False)
    order = np.argsort(place[~known])
    groups, unseen = place[~known][order], p[~known][order]
    matrix = np.repeat(unseen[:, None], len(terms.dictionary), axis=1)
    matrix[np.searchsorted(groups, place[known]), terms.indices.drop_null().to_numpy()] = p[known]
    blocks = groups // block_groups
    found = []
    for block, against in {(low, high), (high, low)}:
        others = np.flatnonzero(blocks == against)
        for own in np.flatnonzero(blocks == block):
            value = _divergence(matrix[own], matrix[others]).sum(axis=1)
            found.append((np.full(len(others), groups[own]), groups[others], value))
    place, other, value = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.table({"lang": pa.repeat(table.column("lang")[0], len(place)), "place": place.astype(np.int64), "other": other.astype(np.int64),
                     "value": value.astype(np.int64), "seen": np.full(len(place), len(terms.dictionary), np.int64)})


def _divergence(p, q):
    """The relative squared difference of whole-number probabilities, rounded down."""
    return (p - q) * (p - q) // q


def audit_sources(documents: DataFrame, top_terms: int = TOP_TERMS, block_groups: int = GROUPS_PER_BLOCK,
                  slab_terms: int = TERMS_PER_BLOCK) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every group of ``documents`` (``text, lang, source``).

    With ``part`` = ``pair``, ``item`` is another source of the same language and ``value`` how far the group's
    distribution is from it, over all terms of the language.  With ``part`` = ``term``, ``item`` is one of the
    ``top_terms`` terms that the group uses most beyond the language as a whole.  Ranks count from the highest value,
    ties by ``item``.  A null text, language or source is an empty one; a group without terms has pairs but no terms, and
    other columns are ignored.
    """
    documents = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = keep_table(_kept_terms(documents), "source-terms")
    groups = keep_table(_groups(documents, kept), "source-groups")
    parts = (_cells(kept, groups, block_groups, slab_terms).groupBy("lang", "low", "high", "slab")
             .applyInArrow(lambda cell: _compare_cell(cell, block_groups), "lang string, place bigint, other bigint, value bigint, seen bigint")
             .where("place != other").groupBy("lang", "place", "other").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")))
    # Terms that neither group's cells have seen are as unlikely as can be in both, and all alike.
    unseen = F.when(F.col("terms") > 0, _probability("0", "total")).otherwise(1)
    own = groups.select("lang", "place", "source", "terms", unseen.alias("p"))
    others = groups.select("lang", F.col("place").alias("other"), F.col("source").alias("item"), unseen.alias("q"))
    pairs = (parts.join(own, ["lang", "place"]).join(others, ["lang", "other"])
             .select("lang", "source", F.lit("pair").alias("part"), "item",
                     F.expr("value + (terms - seen) * (((p - q) * (p - q)) div q)").alias("value")))
    terms = (kept.join(groups, ["lang", "source"])
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     _probability("n", "total").alias("p"), _probability("lang_n", "lang_total").alias("q")).where("p > q")
             .select("lang", "source", "part", "item", F.expr("((p - q) * (p - q)) div q").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).where(F.col("rank") <= top_terms))
