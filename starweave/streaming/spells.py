"""How long each complaint stood at each company response, kept while the live feed comes in.

The stream's state holds the deliveries of each complaint in the checkpoint: their time, id and response.
A delivery that comes late takes its place among them, and the complaint's spells are then derived anew,
so the result doesn't depend on the order or the split of the input.  Complaints without new deliveries
are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.operators.quality import valid_rows
from starweave.schemas import STAGING_SCHEMA
from starweave.sources.warehouse import scratch_folder
from starweave.streaming.jobs import run_available
from starweave.streaming.sink import EpochSink

FEED_SCHEMA = T.StructType([T.StructField("feed_id", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType()), *STAGING_SCHEMA])
SPELLS = "array<struct<spell_no: int, company_response: string, started_at: timestamp_ntz, ended_at: timestamp_ntz, deliveries: bigint>>"
SPELL_SCHEMA = f"complaint_id bigint, spells {SPELLS}"

# The deliveries that start a spell, with their places; responses are compared by the match rule.
_STARTS = """
filter(
  transform(_sorted, (d, i) -> struct(i AS place, d.company_response AS response, d.arrived_at AS at)),
  d -> d.place = 0 OR NOT lower(rtrim(d.response)) <=> lower(rtrim(get(_sorted, d.place - 1).company_response))
)"""
_SPELLS = """
transform(_starts, (s, i) -> struct(
  i + 1 AS spell_no, s.response AS company_response, s.at AS started_at, get(_starts, i + 1).at AS ended_at,
  CAST(coalesce(get(_starts, i + 1).place, size(_sorted)) - s.place AS bigint) AS deliveries
))"""


def response_spells(feed: DataFrame) -> DataFrame:
    """The spells of each complaint of ``feed`` (valid rows with feed_id and arrived_at; a table or a stream).

    A spell is an unbroken run of deliveries with the same company response, in order of arrived_at and then
    feed_id; a missing response is one of its own.  One row per complaint: complaint_id and the array spells.
    """
    delivery = F.struct("arrived_at", "feed_id", "company_response")
    kept = feed.groupBy("complaint_id").agg(F.collect_list(delivery).alias("_deliveries"))
    placed = kept.withColumn("_sorted", F.array_sort("_deliveries")).withColumn("_starts", F.expr(_STARTS))
    return placed.select("complaint_id", F.expr(_SPELLS).cast(SPELLS).alias("spells"))


def stream_response_spells(spark: SparkSession, data_dir: str, max_files: int | None = None, root: str | None = None) -> DataFrame:
    """Read the feed as a stream up to its end; returns one row per complaint and spell."""
    root = root or scratch_folder(spark, "stream_response_spells")
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    feed = valid_rows(reader.parquet(f"{data_dir.rstrip('/')}/complaint_feed.parque[t]"))
    sink = EpochSink(spark, f"{root}/out", T._parse_datatype_string(SPELL_SCHEMA))
    run_available(response_spells(feed), sink.write, f"{root}/checkpoint")
    return sink.latest(["complaint_id"]).select("complaint_id", F.inline("spells"))
