"""Landing, staging, reset and row-removal behaviour."""

from __future__ import annotations

from pyspark.sql import functions as F

from golden import INITIAL, U, ZIPS, land, staged
from starweave import jobs
from starweave.operators.dimensions import remove_first_rows
from starweave.plans import complaints as cp
from starweave.schemas import STAGING_COLUMNS, STAGING_SCHEMA, ZIP_SCHEMA
from starweave.sources import staging as stg
from starweave.sources.warehouse import scratch_folder, with_identity


def test_csv_landing_keeps_text_exactly(spark, scratch):
    # Made-up landed file: a ZIP with a leading zero, a blank and a padded value.
    rows = [staged(INITIAL[0])[:15] + ("01234", None, None, None, None), staged(INITIAL[1])[:7] + (" Acme ",) + staged(INITIAL[1])[8:15] + ("", None, None, None, None)]
    writer = spark.createDataFrame(rows, STAGING_SCHEMA).coalesce(1).write.option("header", "true")
    writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(f"{scratch}/landed.csv")
    back = stg.read_csv(spark, f"{scratch}/landed.csv")
    assert back.columns == [*STAGING_COLUMNS, "malformed"] and back.drop("malformed").schema == STAGING_SCHEMA
    got = {r.complaint_id: (r.zip_code, r.company, r.city) for r in back.collect()}
    assert got[1][0] == "01234" and got[2][1] == " Acme "
    assert got[2][0] == "" and got[2][2] is None


def test_csv_records_that_do_not_fit_keep_their_text(spark, scratch):
    # Made-up landed file: a good record, one cut short, one with a field too many, one without a number.
    rest = "," * (len(STAGING_COLUMNS) - 2)
    lines = [",".join(STAGING_COLUMNS), f"1,a{rest}", "2,a", f"3,a{rest},b", f"x,a{rest}"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch}/landed.csv")
    got = {(r.complaint_id, r.date_received, r.malformed) for r in stg.read_csv(spark, f"{scratch}/landed.csv").collect()}
    assert got == {(1, "a", None), *((None, None, line) for line in lines[2:])}


def test_reset_twice_leaves_empty_tables(spark, scratch):
    folder = land(spark, scratch)
    wh = cp.open_warehouse(spark, scratch_folder(spark, "reset"))
    cp.initial_load(wh, jobs.initial_rows(spark, folder), jobs.zip_rows(spark, folder))
    wh.reset()
    wh.reset()
    again = cp.open_warehouse(spark, wh.root)
    assert all(n == 0 for n in cp.core_row_counts(again).values())
    for table, schema in cp.CORE_SCHEMAS.items():
        df = again.table(table)
        assert df.count() == 0 and df.schema.fieldNames() == schema.fieldNames()
    assert again.staged("stg_complaints", identity=False).columns == STAGING_COLUMNS
    cp.initial_load(again, jobs.initial_rows(spark, folder), jobs.zip_rows(spark, folder))
    assert cp.open_warehouse(spark, wh.root).rows("fact_complaint") == 6


def test_remove_first_rows_takes_exactly_n_copies(spark, scratch):
    # Made-up list: three identical sentinel rows and one other.
    zips = [(U, U, U, U, U, U)] * 3 + ZIPS[:1]
    spark.createDataFrame(zips, ZIP_SCHEMA).coalesce(1).write.parquet(f"{scratch}/z.parquet")
    df = with_identity(spark.read.schema(ZIP_SCHEMA).parquet(f"{scratch}/z.parquet"))
    left = remove_first_rows(df, F.col("zip") == U, ["zip", "city", "county", "state", "longitude", "latitude"], n=2)
    assert left.count() == 2 and left.where(F.col("zip") == U).count() == 1
    assert cp.remove_sentinel_row(df).where(F.col("zip") == U).count() == 2


def test_csv_lines_keep_every_record(spark):
    from starweave.schemas import STAGING_COLUMNS
    from starweave.sources.staging import parse_lines

    rest = len(STAGING_COLUMNS) - 2
    good = ['7,' + '"a ""b"", c"' + "," * rest + "\r", ',""' + "," * rest]
    bad = ["8,a", "x1,a" + "," * rest, '9,"open' + "," * rest, '9,"a"b' + "," * rest, "9" * 20 + ",a" + "," * rest]
    rows = [(i, i + 1, line) for i, line in enumerate(["header", *good, *bad, "", "\r"])]
    got = parse_lines(spark.createDataFrame(rows, "line_id long, line_no int, line string")).orderBy("line_id").collect()
    assert [(r.complaint_id, r.date_received, r.malformed) for r in got[:2]] == [(7, 'a "b", c', None), (None, "", None)]
    assert [r.malformed for r in got[2:]] == bad and all(r[c] is None for r in got[2:] for c in STAGING_COLUMNS)


def test_zip_form_takes_no_line_break(spark):
    from starweave.plans.profiling import zip_form

    rows = spark.createDataFrame([("12345",), ("12345\n",), ("12345-6789\n",)], "z string")
    assert [r[0] for r in rows.select(zip_form("z")).collect()] == ["five_digit", "other", "other"]
