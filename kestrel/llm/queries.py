"""Corpus queries over a data folder; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import decontamination, html_extraction, importance_resampling, language_id, lm_scoring, mixing, secrets, sharding, simhash, source_divergence, token_files, vector_dedup
from kestrel.plans.tables import table_path
from kestrel.session import KeptTable

SHARDS = 24
SIMHASH_WORDS = 3
SIMHASH_BITS = 3
END_ID = 1
NEAR_COSINE = 0.98
DRAWN_PERCENT = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words stand in passages of benchmark items, and which items those are."""
    found = decontamination.find_items(read_table(spark, data_dir, "documents"),
                                       read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each embedding to near ones of its label, and which one of each group of near ones to keep."""
    found = vector_dedup.near_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label",
                                      NEAR_COSINE)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the least document of its group of near duplicates."""
    found = KeptTable(simhash.near_duplicates(read_table(spark, data_dir, "documents"), ["doc_id"],
                                              SIMHASH_WORDS, SIMHASH_BITS), "near-duplicates").read()
    least = found.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    texts = html_extraction.extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like those labelled as good, by the losses of two language models."""
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True))
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # Labels grow with the documents, so they are merged.
    return lm_scoring.score_documents(documents.join(good.hint("merge"), "doc_id", "left"), ["doc_id"], F.col("good"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's token ids, read back from the files they were written to."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    folder = token_files.token_folder(documents)
    index = token_files.write_token_files(documents, "doc_id", token_files.default_tokenizer(), END_ID, folder)
    return token_files.read_documents(index, "doc_id", folder)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, from which no language is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document as its whole text tells it."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    sample = language_id.sample_texts(documents.where(~held_out(F.col("doc_id"))), "doc_id", "lang")
    found = language_id.identify(documents.select("doc_id", "text"), language_id.train_model(sample))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted.

    Sources weigh 5, 2, 1 in turn and share one and a half times the words of the corpus.
    """
    documents = read_table(spark, data_dir, "documents")
    sizes = KeptTable(documents.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"),
                                       F.xxhash64("doc_id").alias("_shuffle")), "document-sizes").read()
    mixed = mixing.mix_documents(sizes, sizes.select("source", "size", "_shuffle"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.size("copies") * F.col("size")).alias("taken"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard among 24 of equal weight, its slot there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    documents = (read_table(spark, data_dir, "documents")
                 .select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                         F.crc32(text).alias("text_crc32")))
    return sharding.shard_records(documents, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's use of words is from the others of its language, and the words that tell it apart."""
    return source_divergence.audit_sources(read_table(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's likeness to the benchmark's texts, and its rank among the twentieth drawn by it."""
    drawn = importance_resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                                           "doc_id", DRAWN_PERCENT)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, tokens and keys, by fixed patterns and by a tagger learned from them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(documents, ["doc_id"], secrets.train_tagger(*secrets.sample_windows(documents)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *[number(kind) for kind in secrets.PATTERNS],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
