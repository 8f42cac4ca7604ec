"""Landing readers and staging-side transformations.

Landed files are read with the declared schemas (no inference), so ZIP codes keep their leading
zeros, coordinates stay text and every value arrives exactly as sent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.text import fill_unknown, match_key
from starweave.schemas import SENTINEL, STAGING_COLUMNS, STAGING_SCHEMA, ZIP_COLUMNS, ZIP_SCHEMA
from starweave.sources.warehouse import with_identity

BATCHED_SCHEMA = T.StructType(list(STAGING_SCHEMA.fields) + [T.StructField("batch_no", T.IntegerType())])


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the cluster's default parallelism when it has fewer partitions.

    A landed file that Spark cannot split (a single row group) is read by one task, and every
    per-row step after it would run in that task too.  Input that already has enough
    partitions (many files, splittable row groups) is returned unchanged, so no shuffle is
    added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_complaints(
    spark: SparkSession, path: str, batched: bool = False, identity: bool = False, spread_out: bool = True
) -> DataFrame:
    """A landed Parquet complaint file with the declared staging schema.

    ``batched`` also reads ``batch_no`` (the delta file).  ``identity`` adds the stable row
    identity ``_src_file`` / ``_src_row`` (taken from the scan, before any spreading).
    ``spread_out`` spreads an unsplittable file over the cluster (see :func:`spread`).
    """
    df = spark.read.schema(BATCHED_SCHEMA if batched else STAGING_SCHEMA).parquet(path)
    df = with_identity(df) if identity else df
    return spread(df) if spread_out else df


def read_zip_list(spark: SparkSession, path: str, identity: bool = False) -> DataFrame:
    """The landed ZIP reference list with its declared schema."""
    df = spark.read.schema(ZIP_SCHEMA).parquet(path)
    return with_identity(df) if identity else df


def read_csv(spark: SparkSession, path: str, schema: T.StructType = STAGING_SCHEMA) -> DataFrame:
    """A landed CSV file with a header, read with the declared schema (text stays text).

    Blanks around values are kept, an unquoted empty field is NULL and a quoted empty field
    ("") is the empty text.  A record that does not fit the schema (too few or too many fields, an id
    that is no number) keeps its original text in ``malformed``, and its other columns are NULL."""
    landed = (
        spark.read.schema(T.StructType([*schema, T.StructField("malformed", T.StringType())]))
        .option("columnNameOfCorruptRecord", "malformed")
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        # Only an unquoted empty field is NULL: the parser hands it over as this marker, which
        # then reads as NULL, while a quoted "" stays the empty text.
        .option("nullValue", "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return landed.select(*[F.when(F.col("malformed").isNull(), F.col(c)).alias(c) for c in schema.names], "malformed")


_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def parse_lines(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Parse CSV lines (line_id, line_no, line) into staging columns and ``malformed``.  ``keep`` names the
    columns of the lines to return with them.

    Headers and empty lines are left out, and a final carriage return is no part of a line.  Quoted
    fields may hold commas and doubled quotes; an empty field is NULL and a quoted empty one ''.  A
    record without exactly one field per column, with a broken quote or with an id that is no 64-bit
    number keeps its original line in ``malformed``, and its other columns are NULL.
    """
    n = len(STAGING_COLUMNS)
    records = lines.withColumn("_text", F.concat(F.lit(","), F.regexp_replace("line", r"\r\z", ""))).where("line_no > 1 AND _text != ','")
    whole = F.col("_text").rlike(rf"\A(?:,(?:{_FIELD})){{{n}}}\z")
    parts = F.when(whole, F.regexp_extract_all("_text", F.lit(f",({_FIELD})"), F.lit(1)))
    quoted = F.expr("""transform(_parts, p -> if(startswith(p, '"'), replace(substring(p, 2, length(p) - 2), '""', '"'), nullif(p, '')))""")
    fields = records.withColumn("_parts", parts).withColumn("_fields", quoted)
    number = F.col("_fields")[0]
    good = F.col("_fields").isNotNull() & (number.isNull() | F.coalesce(number.rlike(r"\A[0-9]+\z") & number.try_cast("long").isNotNull(), F.lit(False)))
    types = {f.name: f.dataType for f in STAGING_SCHEMA}
    staged = [F.when(F.col("_good"), F.col("_fields")[i]).try_cast(types[c]).alias(c) for i, c in enumerate(STAGING_COLUMNS)]
    return fields.withColumn("_good", good).select(*keep, *staged, F.when(~F.col("_good"), F.col("line")).alias("malformed"))


def batch_rows(delta: DataFrame, batch_no: int) -> DataFrame:
    """The rows of one delta batch, as staging columns (the batch filter reaches the scan)."""
    extra = [c for c in delta.columns if c.startswith("_src_")]
    return delta.where(F.col("batch_no") == batch_no).select(*STAGING_COLUMNS, *extra)


def with_batch(df: DataFrame, batch_no: int) -> DataFrame:
    return df.withColumn("batch_no", F.lit(batch_no).cast("int"))


def fill_unknown_location(df: DataFrame, cols: tuple[str, ...] = ("state", "zip_code"), sentinel: str = SENTINEL) -> DataFrame:
    """Replace NULL, '' and blank-only values of ``cols`` with the sentinel."""
    return df.select(*[fill_unknown(c, sentinel).alias(c) if c in cols else F.col(c) for c in df.columns])


def reduce_zip_list(zips: DataFrame, fold: bool = True) -> DataFrame:
    """One row per (zip, state) under the match rule: the smallest in (city, county, longitude,
    latitude) order, NULL first.  A partial + final aggregate on the struct, so a ZIP listed many
    times is combined map-side."""
    best = F.min(F.struct("city", "county", "longitude", "latitude")).alias("r")
    return zips.groupBy(match_key("zip", fold).alias("_z"), match_key("state", fold).alias("_st")).agg(best).select(
        "_z", "_st", "r.city", "r.county", "r.longitude", "r.latitude"
    )


def zip_enrich(staged: DataFrame, zips: DataFrame, sentinel: str = SENTINEL, fold: bool = True) -> DataFrame:
    """Each staged row with city, county and coordinates taken from the ZIP list.

    The list is reduced to one row per (zip, state) first, so the join never multiplies rows;
    a NULL or unlisted ZIP gets the sentinel in all four columns.  The reduced list is a fixed
    reference table and is joined by a shuffle-free broadcast when Spark finds it small.
    """
    ref = reduce_zip_list(zips, fold)
    s = staged.select(
        "complaint_id",
        "zip_code",
        "state",
        match_key("zip_code", fold).alias("_z"),
        match_key("state", fold).alias("_st"),
    )
    j = s.join(ref, (s["_z"] == ref["_z"]) & (s["_st"] == ref["_st"]), "left")
    found = ref["_z"].isNotNull()
    return j.select(
        s["complaint_id"],
        s["zip_code"],
        s["state"],
        *[F.when(found, ref[c]).otherwise(F.lit(sentinel)).alias(c) for c in ["city", "county", "longitude", "latitude"]],
    )


__all__ = [
    "BATCHED_SCHEMA",
    "ZIP_COLUMNS",
    "batch_rows",
    "fill_unknown_location",
    "read_complaints",
    "read_csv",
    "read_zip_list",
    "reduce_zip_list",
    "with_batch",
    "zip_enrich",
]
