"""Corpus jobs over a folder of Parquet tables: each is a function of ``(spark, root)``.

``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskstar.llm import (class_model, language_id, ngram_join, packing, periodic_runs, personal_data, quality_votes, secret_scan,
                          source_mixing, spans, target_draw, token_counts, vector_search)
from deskstar.session import materialize, run_dir


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids as pieces of full training sequences, with a checksum of the ids."""
    pieces = packing.token_pieces(_read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    stored = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token_pieces")
    return packing.pack(stored).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document: five-word shingles, similarity 0.8 or more."""
    return ngram_join.similar_groups(_read(spark, root, "documents"))


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _read(spark, root, "embeddings").where(finite).select("vec_id", vector_search.quantized(F.col("embedding")).alias("vector"))
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 100 == 0)


def _count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _digests(found: Column, kinds: list[str]) -> list[Column]:
    """Counts of the named kinds, a checksum of their positions, and the positions of all kinds."""
    base = F.filter(found, lambda m: m["kind"].isin(kinds))
    return [*[_count(found, k) for k in kinds], F.sha2(spans.labels(base), 256).alias("base_sha256"), spans.labels(found).alias("spans")]


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, found once per distinct text."""
    versions = _read(spark, root, "documents").withColumnRenamed("doc_id", "path")
    found = secret_scan.scan_versions(versions, run_dir(spark, "secret_ledger"))
    return found.select(F.col("path").alias("doc_id"), *_digests(F.col("findings"), ["assign", "access", "hex"]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts, and whether a document is kept by the rules' weighted votes."""
    return quality_votes.judge_quality(_read(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a third of them are held out of training."""
    docs = _read(spark, root, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.fit_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with the score of the least certain span."""
    found = personal_data.find_personal_data(_read(spark, root, "documents").select("doc_id", "text")).select("doc_id", "findings")
    return materialize(found, "personal_data").select(
        "doc_id", *_digests(F.col("findings"), ["email", "ip", "card", "phone"]), F.array_min("findings.score").alias("least_score"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mixture of all sources that favours small ones."""
    return source_mixing.mix_sources(_read(spark, root, "documents").select("doc_id", "source"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.token_counts(_read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the 5 % drawn by it."""
    drawn = target_draw.draw_like_target(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """For every document its number of runs, the one with the most periods, and checksums of all runs
    and of the text with each run cut down to one period."""
    def most_periods(best: Column, run: Column) -> Column:
        more = best["length"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    found = periodic_runs.find_runs(docs)
    none = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("best", F.aggregate("runs", none, most_periods)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of word classes; a seventh is held out of training."""
    held_out = language_id.held_out(F.col("doc_id"), 7, 2)
    return class_model.score_texts(_read(spark, root, "documents"), ~held_out).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
