"""A corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes the documents that the one before it kept and
returns a DataFrame; ``run`` writes every result as Parquet and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import decontamination, jaccard_join, jobs, packing, repetition, surrogates
from starweave.operators.lookups import small_side
from starweave.sources.warehouse import scratch_folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves; a null text is too short."""
    return repetition.score_repetition(docs, out="_repetition").where("_repetition.kept").drop("_repetition")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows are told apart by id and text, so repeated ids and missing ones make no difference, and of
    a repeated row one stays.  Texts without words are near-duplicates of nothing.  Only the texts of
    repeated rows are shuffled; the list of rows to leave out goes to the texts.
    """
    keyed, folder = docs.withColumn("_row", F.xxhash64("doc_id", "text")), scratch_folder(spark, "groups")
    members = jaccard_join.link_near_duplicates(keyed, "_row").groupBy("_row").agg((F.first("component_id") == F.col("_row")).alias("first"), F.count("*").alias("n"))
    members.where("NOT first OR n > 1").select("_row", "first").write.parquet(folder)
    others = spark.read.schema("_row long, first boolean").parquet(folder)
    repeated = keyed.join(small_side(others.where("first")), "_row", "left_semi").dropDuplicates(["_row", "doc_id"])
    return keyed.join(small_side(others), "_row", "left_anti").unionByName(repeated).drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; a null text holds none."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets; a null text stays null."""
    replaced = surrogates.replace_entities(docs, jobs.surrogate_key(), count_col="_replaced").drop("_replaced")
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 1024 tokens; a null text is just the token
    that ends it."""
    return packing.pack(docs, jobs.tokenizer(), end_id=0)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
