"""Training examples from pairs of a chosen and a rejected conversation.

What both conversations begin with is rendered once, as the prompt.  The rest of
either is a completion: pieces of text with a mask that says which to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def conversation_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """One row per conversation with its ``turns`` in order, as role and text; ties of order go by role and text."""
    row = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    return (turns.groupBy(key).agg(F.array_sort(F.collect_list(row)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations share from the beginning on, role and text alike."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(chosen)).cast("int")


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _completion(turns: Column, common: Column) -> Column:
    def pieces(turn: Column) -> Column:
        learned = F.coalesce(turn["role"] == LEARNED_ROLE, F.lit(False))
        return F.array(F.struct(_header(turn).alias("text"), F.lit(False).alias("learned")),
                       F.struct(_body(turn).alias("text"), learned.alias("learned")))
    return F.flatten(F.transform(F.slice(turns, common + 1, F.size(turns)), pieces))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace both conversations by ``prompt`` and the completions ``chosen`` and ``rejected``.

    A completion is a list of ``text`` and ``learned``: only what the assistant says is learned,
    with the mark that ends it.  Conversations that are equal are all prompt and have empty
    completions; a conversation that is null is one without turns.  Other columns stay.
    """
    none = F.array().cast(pairs.schema[chosen].dataType)
    one, other = F.coalesce(chosen, none), F.coalesce(rejected, none)
    common = F.col("_common")
    return (pairs.withColumn("_common", common_turns(one, other))
            .withColumns({"prompt": F.array_join(F.transform(F.slice(one, 1, common),
                                                             lambda t: F.concat(_header(t), _body(t))), ""),
                          chosen: _completion(one, common), rejected: _completion(other, common)})
            .drop("_common"))
