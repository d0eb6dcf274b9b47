"""Prepare the documents of a data folder for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and read
again before the next one. All stages but the last return the columns of ``documents``.

Rows with the same ``doc_id`` are one document. A row without one is judged like all others, under
an id made from its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litspark.llm.decontamination import contaminated
from litspark.llm.line_quality import score_quality
from litspark.llm.near_dedup import near_duplicates
from litspark.llm.pieces import encode
from litspark.llm.scratch import stored
from litspark.llm.substring_dedup import drop_repeated_passages
from litspark.sources.tables import read_table

#: Quality score from which a document stays. Good documents score close to 1.
GOOD = 0.5


def _id() -> Column:
    """The row's id, or else one beyond 2**62, the same for equal texts."""
    return F.coalesce("doc_id", F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62))


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(_id().alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    dropped = stored(dropped.select(F.col("doc_id").alias("_dropped")).distinct())
    return docs.join(dropped, _id() == F.col("_dropped"), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = score_quality(_named(docs), read_table(spark, data_dir, "labels"))
    return _without(docs, scores.where(F.col("score") < GOOD))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of each repeated one."""
    groups = stored(near_duplicates(_named(docs)).groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")))
    # Only texts of repeated ids are grouped; all others stay where they are.
    repeated = stored(groups.where("kept and n > 1").select(F.col("doc_id").alias("_repeated")))
    once = _without(docs, groups.where("not kept or n > 1"))
    again = docs.join(repeated, _id() == F.col("_repeated"), "left_semi")
    key = F.xxhash64("doc_id", "text").alias("_key")
    return once.unionByName(again.select("*", key).dropDuplicates(["_key"]).drop("_key"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold, and drop documents of which nothing is left.

    Texts without such a passage stay as they are.
    """
    others = [c for c in docs.columns if c != "text"]
    # Packed, so that columns named like the operator's own come back unchanged.
    packed = docs.select(_id().alias("doc_id"), "text", F.struct(*others).alias("others"))
    cut = drop_repeated_passages(packed).where("n_removed = 0 or kept_text <> ''")
    changed = F.col("n_removed") > 0
    columns = {c: F.col("others")[c] for c in others} | {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in others:
        columns["n_chars"] = F.when(changed, F.length("kept_text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return _without(docs, contaminated(_named(docs), read_table(spark, data_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the remaining texts into token ids."""
    return encode(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the encoded corpus."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
