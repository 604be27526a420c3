"""From raw documents to token files for training, in five stages.

Every stage works on all that the one before kept, and its result is written
before the next begins.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import decontamination, language_id, mixing, simhash, token_files
from kestrel.llm.queries import END_ID, SIMHASH_BITS, SIMHASH_WORDS, read_table
from kestrel.session import KeptTable


def _keys(docs: DataFrame) -> DataFrame:
    """Each row packed as ``row``, with two hashes of its id and text that stand for it in joins.

    Ids may be null or repeated; rows alike in id and text get the same decision.
    """
    return docs.select(F.struct(*docs.columns).alias("row"), F.col("text"),
                       F.xxhash64("doc_id", "text").alias("key"), F.xxhash64(F.lit(1), "text", "doc_id").alias("key2"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not in a language of the labelled ones: no letters, or doubtful."""
    model = language_id.train_model(language_id.sample_texts(docs, "doc_id", "lang"))
    packed = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return language_id.identify(packed, model).where(~F.col("rejected")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group; of rows that repeat it, one."""
    keyed = _keys(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("row.doc_id").alias("id"), "key", "key2", "text"),
                                     ["id", "key", "key2"], SIMHASH_WORDS, SIMHASH_BITS)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "key", "key2")).alias("first"))
    kept = first.select("first.key", "first.key2")
    return (keyed.select("row", "key", "key2").join(kept, ["key", "key2"], "left_semi")
            .dropDuplicates(["key", "key2"]).select("row.*"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = _keys(docs)
    found = decontamination.find_items(keyed.select("key", "key2", "text"), read_table(spark, sf_dir, "benchmark"),
                                       ["key", "key2"])
    hit = found.where("n_hit > 0").select("key", "key2").distinct()
    return keyed.select("row", "key", "key2").join(hit, ["key", "key2"], "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from the sources by weight, some twice and some not at all, in the order of the mix."""
    queued = docs.select(F.struct(*docs.columns).alias("row"), "source", mixing.word_count(F.col("text")).alias("size"),
                         F.xxhash64("doc_id", "text").alias("_shuffle"))
    sizes = KeptTable(queued.select("source", "size", "_shuffle"), "document-sizes").read()
    return mixing.in_mix_order(mixing.mix_documents(queued, sizes)).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files, in its order; return where each document's ids are, with their checksum.

    The order is that of the rows in the files that hold ``docs``.
    """
    folder = token_files.token_folder(docs)
    place = F.struct("_metadata.file_name", "_metadata.row_index")
    index = token_files.write_token_files(docs, "doc_id", token_files.default_tokenizer(), END_ID, folder, order=place)
    return token_files.read_documents(index, "doc_id", folder)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.  A stage's table is removed once the next one is written."""
    docs, kept = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        following = KeptTable(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if kept:
            kept.remove()
        docs, kept = following.read(), following
    return docs
