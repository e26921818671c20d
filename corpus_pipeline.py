"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it left, and its decisions take effect: poor
documents go, one document of each group of near duplicates stays, secrets are masked, sources are
interleaved, and the texts are packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstar.llm import ngram_join, packing, quality_votes, secret_scan, source_mixing
from deskstar.llm.choose import small
from deskstar.llm.queries import tokenizer_file
from deskstar.llm.ranks import rank_within
from deskstar.session import materialize, run_dir


def _content(text: Column) -> Column:
    """A hash of a text, for decisions that depend on the text alone: ids may repeat or be missing."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality_votes.judge_quality(docs.select(_content(F.col("text")).alias("doc_id"), "text"))
    poor = materialize(judged.where("not kept").select(F.col("doc_id").alias("_blob")).distinct(), "poor")
    return docs.join(small(poor), _content(F.col("text")) == F.col("_blob"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates. Where ids repeat or are
    missing, rows are numbered by id first, so one row of each group stays in any case."""
    ids = docs.groupBy("doc_id").count().agg(F.coalesce(F.max(F.when(F.col("doc_id").isNull(), 2).otherwise(F.col("count"))), F.lit(0))).first()[0]
    if ids > 1:
        numbered = rank_within(docs.withColumn("_all", F.lit(0)), "_all", [F.asc_nulls_last("doc_id")], "_row").drop("_all")
        numbered = materialize(numbered, "numbered_documents")
    else:
        numbered = docs.withColumn("_row", F.col("doc_id"))
    groups = ngram_join.similar_groups(numbered.select(F.col("_row").alias("doc_id"), "text"))
    copies = materialize(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row")), "copies")
    return numbered.join(small(copies), "_row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret by the name of its kind."""
    found = secret_scan.scan_versions(docs.select(F.col("doc_id").alias("path"), "text"), run_dir(spark, "secret_ledger"))
    found = materialize(found.where(F.size("findings") > 0).select(F.col("blob").alias("_blob"), F.col("findings").alias("_findings"))
                        .dropDuplicates(["_blob"]), "secrets")
    masked = secret_scan.redact(F.col("text"), F.col("_findings"))
    joined = docs.join(small(found), _content(F.col("text")) == F.col("_blob"), "left")
    changed = F.col("_blob").isNotNull()
    return (joined.withColumn("text", F.when(changed, masked).otherwise(F.col("text")))
            .withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns))


def interleave_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents out so that every stretch has the sources' target weights."""
    return source_mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences as pieces of documents with their token ids."""
    return packing.packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", interleave_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of ``root``, each result stored for the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
