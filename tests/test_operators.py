"""Operator-level tests: key numbering, text and date rules, constraint checks, plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from golden import land
from starweave import jobs
from starweave.functions.dates import date_form, parse_day
from starweave.functions.text import encode_flag, match_key
from starweave.operators.constraints import check_foreign_key, check_primary_key
from starweave.operators.facts import resolve_facts
from starweave.operators.keys import assign_surrogate_keys


def _skewed(spark, partitions):
    # Made-up rows: a third of them are identical copies of one hot row, plus NULLs and ties.
    rows = [(7, "hot", 1, i) for i in range(400)]
    rows += [(i % 50, None if i % 7 == 0 else f"v{i % 13}", i % 5, 1000 + i) for i in range(800)]
    df = spark.createDataFrame(rows, "a int, b string, c int, ident int")
    return df.repartition(partitions)


def test_distributed_keys_equal_row_number(spark):
    order = ["a", "b", "c", "ident"]
    for partitions in (1, 7):
        df = _skewed(spark, partitions)
        got = assign_surrogate_keys(df, "k", order, start=10, partitions=5)
        w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
        want = df.withColumn("k", (F.row_number().over(w) + 10).cast("long"))
        assert sorted(got.collect(), key=repr) == sorted(want.select(*got.columns).collect(), key=repr)
        keys = sorted(r.k for r in got.collect())
        assert keys == list(range(11, 11 + df.count()))


def test_report_by_any_attributes(spark, scratch):
    folder = land(spark, scratch)
    facts = jobs.publish_wide_table(spark, folder)
    assert facts.count() == facts.select("complaint_id").distinct().count() == jobs.loaded_warehouse(spark, folder).rows("fact_complaint")
    got = {tuple(r) for r in jobs.report_by_attributes(spark, folder, ["sent_year", "product", "company"]).collect()}
    rows = facts.groupBy(F.year("sent_to_company_date"), "product", "company").count().collect()
    assert got == {tuple(r) for r in rows}
    for by in ([], ["product", "price"]):
        with pytest.raises(ValueError):
            jobs.report_by_attributes(spark, folder, by)


def test_issue_excess(spark):
    from starweave.plans import reports

    rows = [("A", "card", "fee"), ("a ", "Card", "fee"), ("B", "card", "fraud"), ("B", "card", None), ("C", None, "fee")]
    got = {(r.company, r.issue): (r.complaints, r.expected, r.ratio) for r in reports.issue_excess_by_company(spark.createDataFrame(rows, "company string, product string, issue string")).collect()}
    assert got == {("A", "fee"): (2, 1.0, 2.0), ("B", "fraud"): (1, 0.5, 2.0), ("B", None): (1, 0.5, 2.0), ("C", "fee"): (1, 1.0, 1.0)}


def test_calendar_coverage(spark, scratch):
    # The first batch covers 25 February to 1 March; the delta rows of 5 and 6 March add two days.
    folder = land(spark, scratch)
    got = {tuple(r) for r in jobs.calendar_coverage_by_batch(spark, folder).select("batch_no", "days_added", "days_missing").collect()}
    assert got == {(0, 4, 1), (1, 2, 0)}


def test_date_forms(spark):
    texts = ["2020-02-29", "2019-02-29", "2/9/2020", "12/31/2019", "20200102", " 2020-01-02 ", "", "   ", None, "2020/01/02", "2020-1-2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = {r.t: (r.day, r.form) for r in df.select("t", parse_day("t").alias("day"), date_form("t").alias("form")).collect()}
    assert out["2020-02-29"] == (dt.date(2020, 2, 29), "iso")
    assert out["2019-02-29"] == (None, "invalid")
    assert out["2/9/2020"] == (dt.date(2020, 2, 9), "mdy")
    assert out["12/31/2019"] == (dt.date(2019, 12, 31), "mdy")
    assert out["20200102"] == (dt.date(2020, 1, 2), "compact")
    assert out[" 2020-01-02 "] == (dt.date(2020, 1, 2), "iso")
    assert out[""] == (None, "absent") and out["   "] == (None, "absent") and out[None] == (None, "absent")
    assert out["2020/01/02"] == (None, "invalid") and out["2020-1-2"] == (None, "invalid")


def test_match_rule_and_flags(spark):
    df = spark.createDataFrame([("Card ",), ("card",), (" card",), (None,), ("YES",), ("No",)], "t string")
    keys = [r.k for r in df.select(match_key("t").alias("k")).collect()]
    assert keys[0] == keys[1] != keys[2]
    assert keys[3] is None
    flags = [r.f for r in df.select(encode_flag("t").alias("f")).collect()]
    assert flags == [False, False, False, False, True, False]


def test_constraint_checks(spark):
    fact = spark.createDataFrame([(1, 10), (2, None), (2, 99)], "id int, fk int")
    dim = spark.createDataFrame([(10,)], "k int")
    dups = check_primary_key(fact, "id").collect()
    assert [(r.id, r.occurrences) for r in dups] == [(2, 2)]
    orphans = check_foreign_key(fact, {"fk": (dim, "k")}).collect()
    assert [(r.fk_column, r.key_value, r.fact_rows) for r in orphans] == [("fk", 99, 1)]


def test_fact_plan_is_broadcast_and_udf_free(spark, data_root):
    data = f"{data_root}/sf0.001"
    wh = jobs.loaded_warehouse(spark, data)
    facts = resolve_facts(jobs.valid_initial(spark, data, identity=True), jobs._initial_dims(wh), extra=["_src_file", "_src_row"])
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 6
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_batch_filter_reaches_the_scan(spark, data_root):
    df = jobs.delta_rows(spark, f"{data_root}/sf0.001").where(F.col("batch_no") == 3)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(batch_no,3)" in plan


def test_reports_by_response(spark):
    from starweave.plans import reports

    rows = [("Web", "Closed", "Yes", "No"), ("web ", "closed", "no", "yes"), ("WEB", "Closed", None, "N/A"), (None, "Closed", "Yes", "Yes"), (None, None, None, None)]
    valid = spark.createDataFrame(rows, "submitted_via string, company_response string, on_time string, consumer_disputed string")
    got = {tuple(r) for r in reports.complaints_by_channel_and_response(valid).collect()}
    assert got == {("WEB", "Closed", 3, 0.5), (None, "Closed", 1, 1.0), (None, None, 1, None)}
    got = {tuple(r) for r in reports.dispute_rate_by_company_response(valid).collect()}
    assert got == {("Closed", 4, 2, 1, 2 / 3), (None, 1, 0, 0, None)}


def test_days_are_parsed_in_three_forms_only(spark):
    texts = {
        "2020-02-29": "2020-02-29", " 3/5/2020 ": "2020-03-05", "12/31/1999": "1999-12-31", "20200105": "2020-01-05",
        "2019-02-29": None, "2/30/2020": None, "20201301": None, "13/1/2020": None, "2020-1-5": None, "2020-01": None, "2020": None,
        "2020-01-01\n": None, "2020-01-01T00:00": None, "2020/01/01": None, "3-5-2020": None, "": None, "x": None,
    }
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    got = {r.t: r.d and str(r.d) for r in df.select("t", parse_day("t").alias("d")).collect()}
    assert got == texts | {None: None}


def test_facts_are_numbered_with_one_shuffle_of_the_staged_rows(spark, monkeypatch):
    from starweave.operators import facts

    monkeypatch.setattr(facts, "TASK_ROWS", 10)
    ids = [None, None, *[i * 7 % 40 for i in range(100)]]  # made up: some ids come three times
    staged = spark.createDataFrame([(i, f"c{n % 3}") for n, i in enumerate(ids)], "complaint_id long, company string")
    copies = F.broadcast(spark.createDataFrame([("c1", 1), ("c1", 2), ("c2", 3)], "name string, product_id int"))

    def resolve(rows):
        found = rows.join(copies, F.col("company") == F.col("name"), "left").withColumnRenamed("complaint_id", "original_id")
        return found.select("*", *[F.lit(None).cast("int").alias(c) for c in facts.FACT_COLUMNS[1:] if c not in found.columns])

    numbered = facts.number_facts(staged, resolve, start=5)
    order = [(r.original_id, r.company, r.product_id) for r in numbered.orderBy("complaint_id").collect()]
    assert order == sorted(order, key=lambda r: tuple((x is not None, x or 0) for x in r))
    assert [r.complaint_id for r in numbered.orderBy("complaint_id").collect()] == list(range(6, 6 + len(order)))
    assert len(order) == sum(2 if n % 3 == 1 else 1 for n in range(len(ids)))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(_range") == 2  # the staged rows, and the counts of the ranges


def test_large_loads_shuffle_codes_for_repeated_texts(spark, monkeypatch):
    from starweave.operators import facts

    texts = [("Loan", None), (None, "Loan"), ("loan ", ""), ("Card", "Gift"), (None, None)]
    rows = [(n, *texts[n % 5], "Web", None if n % 3 else "N/A") for n in range(60)]
    staged = spark.createDataFrame(rows, "complaint_id int, product string, sub_product string, submitted_via string, consumer_consent_status string")

    def resolve(df):
        found = df.withColumnRenamed("complaint_id", "original_id").withColumns({"p": F.col("product"), "s": F.col("sub_product")})
        return found.select("*", *[F.lit(None).cast("int").alias(c) for c in facts.FACT_COLUMNS[1:] if c not in found.columns])

    plain = facts.number_facts(staged, resolve, keep=["p", "s"])
    monkeypatch.setattr(facts, "CODED_ROWS", 10)
    coded = facts.number_facts(staged, resolve, keep=["p", "s"])
    assert sorted(map(str, coded.collect())) == sorted(map(str, plain.collect()))
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (plain, coded)]
    assert ["_code0" in plan for plan in plans] == [False, True]
