"""One ``(spark, data_dir) -> DataFrame`` function per operator, over whole landed tables.

``data_dir`` holds ``documents.parquet`` (doc_id, text and more) and ``benchmark.parquet`` (item_id,
text).  The environment variable TOKENIZER_DIR names the folder of tokenizer definitions, and
SURROGATE_KEY holds the secret key of the surrogates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import (
    cleaning,
    collocations,
    decontamination,
    jaccard_join,
    languages,
    licenses,
    packing,
    repetition,
    sharding,
    surrogates,
    token_files,
    token_trees,
)
from starweave.llm.encoding import load_tokenizer
from starweave.sources.warehouse import scratch_folder

#: Text bytes that one shard holds at most.
SHARD_BYTES = 64 << 20


def tokenizer() -> str:
    """The byte-level tokenizer that the jobs encode with."""
    return load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def surrogate_key() -> bytes:
    """The key of the surrogates; without one set, a fixed key that is only good for trials."""
    return os.environ.get("SURROGATE_KEY", "trial key").encode()


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def write_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return each one's place, length and checksum as read
    back from them."""
    folder = scratch_folder(spark, "token_files")
    token_files.write_token_files(_documents(spark, data_dir), folder, tokenizer(), end_id=2)
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard, none over ``SHARD_BYTES``."""
    return sharding.assign_shards(_documents(spark, data_dir), SHARD_BYTES)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.scan_licenses(_documents(spark, data_dir)).select("doc_id", "license.*")


def score_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of each document and whether the quality rules keep it."""
    scored = repetition.score_repetition(_documents(spark, data_dir), keep=["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat"]
    return scored.select("doc_id", *[f"repetition.{c}" for c in counts])


def replace_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text with surrogates for personal data and secrets."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return surrogates.replace_entities(docs, surrogate_key())


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents packed into sequences of at most 1024 tokens."""
    pieces = packing.pack(_documents(spark, data_dir), tokenizer(), end_id=0)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.find_leaks(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates."""
    return jaccard_join.link_near_duplicates(_documents(spark, data_dir))


def recount_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents before and after a cleaning pass that removes repeated lines
    and masks personal data, with only the edited regions encoded again."""
    definition, folder = tokenizer(), scratch_folder(spark, "token_trees")
    token_trees.build_trees(_documents(spark, data_dir).select("doc_id", "text"), definition).write.parquet(folder)
    cleaned = cleaning.with_cleaning_edits(spark.read.parquet(folder)).withColumn("edits", F.col("cleaning.edits")).drop("cleaning")
    before = cleaned.withColumn("tokens_before", token_trees.token_count()).withColumn("n_edits", F.coalesce(F.size("edits"), F.lit(0)))
    after = token_trees.apply_edits(before, definition)
    return after.select("doc_id", "tokens_before", token_trees.token_count().alias("n_tokens"), "n_edits", "encoded_chars")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from labelled documents; a third of all is held out."""
    docs = _documents(spark, data_dir).withColumn("held_out", F.expr("crc32(cast(cast(doc_id AS string) AS binary)) % 3 = 1"))
    trees = languages.fit(docs.where("NOT held_out"))
    found = languages.predict(docs, trees, keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_collocations(_documents(spark, data_dir))
