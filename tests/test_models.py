"""Quality bounds of the predictive, approximate and sampling jobs against exact answers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from starweave import jobs
from starweave.functions.text import match_key
from starweave.plans import models


def test_dispute_scores_rank_disputes_above_others(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = models.predict_dispute(spark, folder)
    assert scored.where((F.col("p_disputed") < 0) | (F.col("p_disputed") > 1)).count() == 0
    delta = jobs.valid_rows_of_delta(spark, folder)
    assert scored.count() == delta.count()
    labels = delta.select("batch_no", "complaint_id", models.dispute_label().alias("label")).where(F.col("label").isNotNull()).distinct()
    joined = scored.distinct().join(labels, ["batch_no", "complaint_id"])
    auc = models.area_under_roc(joined).first().auc
    assert auc >= 0.58


def test_approximate_counts_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    valid = jobs.report_input(spark, folder)
    exact = {r.k: r.n for r in valid.groupBy(match_key("company").alias("k")).agg(F.countDistinct("complaint_id").alias("n")).collect()}
    est = {r.company.lower().rstrip(" "): r.distinct_ids for r in jobs.approx_distinct_complaints_by_company(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    delays = valid.where(F.col("sent").isNotNull()).select(match_key("product").alias("k"), F.datediff("sent", "received").alias("d"))
    groups: dict[str, list[int]] = {}
    for r in delays.collect():
        groups.setdefault(r.k, []).append(r.d)
    for r in jobs.approx_delay_quantiles(spark, folder).collect():
        values = sorted(groups[r.product.lower().rstrip(" ")])
        n = len(values)
        assert r.n == n
        for p, q in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert positions and min(abs(pos - target) for pos in positions) <= 0.01 * n + 1


def test_heavy_companies_and_sample_sizes(spark, data_root):
    folder = f"{data_root}/sf0.01"
    valid = jobs.report_input(spark, folder)
    total = valid.count()
    counts = {r.k: r.n for r in valid.groupBy(match_key("company").alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()}
    reported = {r.company.lower().rstrip(" "): r.est_complaints for r in jobs.approx_top_companies(spark, folder).collect()}
    assert {k for k, n in counts.items() if n >= 0.011 * total} <= set(reported)
    assert all(counts[k] >= 0.009 * total and abs(reported[k] - counts[k]) <= 0.001 * total for k in reported)

    sample = jobs.sample_by_state(spark, folder)
    per_state = {r.k: r.n for r in valid.groupBy(match_key("state").alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = {r.k: r.n for r in sample.groupBy(match_key("state").alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert drawn == {k: min(n, 50) for k, n in per_state.items()}


def test_distinct_zips_per_state_include_missing_state(spark, data_root):
    folder = f"{data_root}/odd"
    valid = jobs.report_input(spark, folder)
    exact = {r.k: r.n for r in valid.groupBy(match_key("state").alias("k")).agg(F.countDistinct("zip_code").alias("n")).collect()}
    est = {(r.state.lower().rstrip(" ") if r.state is not None else None): r.distinct_zips for r in jobs.approx_distinct_zips_by_state(spark, folder).collect()}
    assert set(est) == set(exact) and None in est
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_volume_anomalies_match_a_brute_force_scan(spark, data_root):
    folder = f"{data_root}/sf0.01"
    valid = jobs.report_input(spark, folder)
    daily: dict[tuple, int] = {}
    for r in valid.select(match_key("company").alias("k"), "received").collect():
        daily[(r.k, r.received)] = daily.get((r.k, r.received), 0) + 1
    first: dict[str, object] = {}
    for (k, day) in daily:
        first[k] = min(first.get(k, day), day)
    want = set()
    for (k, day), n in daily.items():
        history = [daily.get((k, day - dt.timedelta(days=i)), 0) for i in range(1, models.BASELINE_DAYS + 1)]
        mean = sum(history) / models.BASELINE_DAYS
        std = math.sqrt(max(sum(h * h for h in history) / models.BASELINE_DAYS - mean * mean, 0.0))
        z = (n - mean) / max(std, 1.0)
        if n >= models.MIN_COMPLAINTS and (day - first[k]).days >= models.BASELINE_DAYS and z >= models.Z_THRESHOLD:
            want.add((k, day, n))
    got = {(r.company.lower().rstrip(" "), r.day, r.complaints) for r in models.volume_anomalies(spark, folder).collect()}
    assert got == want and want


def test_forecast_covers_the_delta_period_with_actual_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = models.forecast_monthly_volume(spark, folder).collect()
    assert out and all(r.forecast >= 0 for r in out)
    delta = jobs.valid_rows_of_delta(spark, folder)
    actual: dict[tuple, int] = {}
    for r in delta.select(match_key("product").alias("k"), F.trunc("received", "month").alias("m")).collect():
        actual[(r.k, r.m)] = actual.get((r.k, r.m), 0) + 1
    for r in out:
        assert r.actual == actual.get((r.product.lower().rstrip(" "), r.month), 0)
    months = {r.month for r in out}
    last = jobs.valid_initial(spark, folder).agg(F.max(F.trunc("received", "month"))).first()[0]
    first = dt.date(last.year + last.month // 12, last.month % 12 + 1, 1)
    assert min(months) == first and len({r.product for r in out}) * len(months) == len(out)

    # Closer than last year's count of the same month.
    past: dict[tuple, int] = {}
    for r in jobs.valid_initial(spark, folder).select(match_key("product").alias("k"), F.trunc("received", "month").alias("m")).collect():
        past[(r.k, r.m)] = past.get((r.k, r.m), 0) + 1
    known = [(r.forecast, r.actual, past.get((r.product.lower().rstrip(" "), r.month.replace(year=last.year)), 0)) for r in out]
    assert sum(abs(f - n) for f, n, _ in known) < sum(abs(p - n) for _, n, p in known)
