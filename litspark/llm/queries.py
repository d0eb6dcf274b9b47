"""The operators applied to the whole tables of a data folder."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.llm import (byte_dedup, decontamination, line_dedup, line_quality, merkle, near_dedup, pieces, resampling,
                          rule_anomalies, substring_dedup, token_counts, toxic_neighbours, url_rules)
from litspark.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents hold."""
    cut = substring_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, percent=85)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the rows that no model may learn labels from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _judged(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document, learned from three quarters of the labels."""
    held_out = _held_out(4, 2)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return _judged(line_quality.score_quality(read_table(spark, data_dir, "documents"), labels), held_out)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to its text."""
    return pieces.encode(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of SentencePiece tokens of each document."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document contains, also re-parameterised."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


#: Verdict, host and path: allow or block a site or a part of it.
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of each document, and whether the rules and the forest keep it."""
    judged = rule_anomalies.judge_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from two thirds of the labels."""
    held_out = _held_out(3, 1)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return _judged(toxic_neighbours.score_toxicity(read_table(spark, data_dir, "documents"), labels), held_out)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document's bytes without strings that occur more than once."""
    cut = byte_dedup.drop_repeated_strings(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def merkle_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle proof for each document, checked against copies of which a third lost their capital letters."""
    docs = read_table(spark, data_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return merkle.verified_rows(docs, ["doc_id", "source", "lang", "n_chars", "text"], part="lang", key="doc_id",
                                received={"text": F.when(altered, lowered).otherwise(F.col("text"))})


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents hold."""
    cut = line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents"), least=10)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like those of the benchmark."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
