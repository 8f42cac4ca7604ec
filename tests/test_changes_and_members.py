"""Change log, drill-down, delays, nearest places and merge proposals against plain versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from golden import staged
from starweave import jobs
from starweave.plans import delays, members, places, reports
from starweave.schemas import CORE_SCHEMAS, STAGING_COLUMNS


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_drilldown_adds_up(spark):
    draw = random.Random(1)
    calendar = spark.createDataFrame([(20200101, 2020, "1"), (20200401, 2020, "2"), (20210101, 2021, "1")], "date_key int, year smallint, quarter string")
    texts = {1: ("Card", "Store"), 2: ("card ", None), 3: ("Card", "store"), 4: ("Loan", None), 5: ("Loan", "Auto"), None: (None, None)}
    product = spark.createDataFrame([(k, *v) for k, v in texts.items() if k], "product_id int, product string, sub_product string")
    facts = [(draw.randrange(60), draw.choice([20200101, 20200401, 20210101]), draw.choice([1, 2, 3, 5, None])) for _ in range(120)]
    dates = {20200101: (2020, "1"), 20200401: (2020, "2"), 20210101: (2021, "1")}
    want, fold = defaultdict(list), lambda t: None if t is None else t.rstrip().lower()
    for i, day, key in facts:
        for t, time in enumerate(("all", "year", "quarter")):
            for p, kind in enumerate(("all", "product", "sub_product")):
                want[time, *[*dates[day][:t], None, None][:2], kind, *[*map(fold, texts[key][:p]), None, None][:2]].append(i)
    got = reports.drilldown(spark.createDataFrame(facts, "original_id long, received_date_key int, product_id int"), calendar, product).collect()
    assert len(got) == len(want)
    for r in got:
        ids = want[r.time_level, r.year, r.quarter, r.product_level, fold(r["product"]), fold(r.sub_product)]
        assert (r.facts, r.complaints) == (len(ids), len(set(ids))), r
    assert {r["product"] for r in got} == {None, "Card", "Loan"} and {r.sub_product for r in got} == {None, "Store", "Auto"}
    assert reports.drilldown(spark.createDataFrame([], "original_id long, received_date_key int, product_id int"), calendar, product).count() == 0


def test_delays_of_any_range_of_batches(spark, scratch):
    draw = random.Random(3)
    data = [(draw.choice(["Card", "card ", "Loan", None]), b, draw.choice([None, draw.randrange(-5, 30)])) for b in (0, 1, 2, 5) for _ in range(draw.randrange(3, 60))]
    valid = spark.createDataFrame(data, "product string, batch_no int, delay int").selectExpr("*", "date'2020-03-01' AS received", "date_add(date'2020-03-01', delay) AS sent")
    for b in (0, 1, 2, 5):  # each batch is summed up when it is loaded
        delays.store_summaries(valid.where(F.col("batch_no") == b), f"{scratch}/delays")
    want = []
    for first in (0, 1, 2, 5):
        for last in (0, 1, 2, 5):
            for name in ("Card", "Loan", None):
                own = sorted(d for p, b, d in data if d is not None and first <= b <= last and (p and p.strip().title()) == name)
                if own:
                    n = len(own)
                    want.append((first, last, name, n, own[math.ceil(n / 2) - 1], own[-(-9 * n // 10) - 1]))
    assert rows(delays.quantiles_by_period(delays.read_summaries(spark, f"{scratch}/delays"))) == sorted(want, key=repr)


def distance_km(a, b):
    (lon, lat), (lon2, lat2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_places_by_brute_force(spark):
    draw = random.Random(4)
    listed = {60 + i: (round(draw.uniform(-180, 180), 3), round(draw.uniform(-90, 90), 3)) for i in range(150)}
    listed |= {300: (179.99, 10.0), 301: (179.99, 10.0), 302: (0.0, 89.99), 303: (0.0, 0.0)}
    address = [(k, f"z{k}", f"c{k}", "NY", str(lon), str(lat)) for k, (lon, lat) in listed.items()] + [(5, "z", "U", "NY", "1.0", "1.0"), (400, "zz", "c", "NY", None, "n/a")]
    places_df = spark.createDataFrame(address, "zip_code_id int, zip_code string, city string, state string, longitude string, latitude string")
    asked = {i: (round(draw.uniform(-180, 180), 4), round(draw.uniform(-90, 90), 4)) for i in range(300)} | {900: (-179.99, 10.1), 901: (170.0, 89.9), 902: (-75.0, -90.0)}
    feed = [(i, "99999", "NY", f" {lon} ", str(lat)) for i, (lon, lat) in asked.items()]
    feed += [(1000, None, None, "0", "0.0"), (1001, "x", "NY", "200", "10"), (1002, "x", "NY", "1e1", "5"), (1003, "Z60 ", "ny", "1", "1"), (1004, "z60", "NJ", None, "1")]
    got = {r.feed_id: r for r in places.locate(spark.createDataFrame(feed, "feed_id long, zip_code string, state string, longitude string, latitude string"), places_df).collect()}
    assert set(got) == {*asked, 1000, 1001, 1002, 1004} and all(got[i].zip_code_id is None for i in (1000, 1001, 1002, 1004))
    usable = {k: p for k, p in listed.items() if p != (0.0, 0.0)}
    for i, point in asked.items():
        km, key = min((distance_km(point, p), k) for k, p in usable.items())
        assert got[i].distance_km == pytest.approx(km) and got[i].zip_code_id == key and got[i].city == f"c{key}"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_merge_proposals_by_brute_force(spark):
    draw, values = random.Random(5), ["", "a", "ab", "Bank", "Bank ", "Ünion Bank"]
    for base in ("Mortgage lender", "Credit card", "été", "First Bank of Y"):
        for _ in range(25):
            text = list(base)
            for _ in range(draw.randrange(4)):
                at = draw.randrange(len(text) + 1)
                text[at : at + draw.randrange(2)] = draw.choice(["", "x", "é", "B"])
            values.append("".join(text))
    data = [(draw.choice(values), draw.choice([*values, None])) for _ in range(300)]
    got = rows(members.propose_merges(spark.createDataFrame(data, "company string, issue string"), ["company", "issue"]))
    want = []
    for column, name in enumerate(["company", "issue"]):
        groups = defaultdict(list)
        for r in data:
            if r[column] is not None:
                groups[r[column].rstrip(" ").lower()].append(r[column])
        keys = sorted(groups)
        for i, a in enumerate(keys):
            for b in keys[i + 1 :]:
                if 1 <= (d := edits(a, b)) <= 2:
                    less, more = sorted(((len(groups[k]), min(groups[k])) for k in (a, b)), key=lambda g: (g[0], [-ord(c) for c in g[1]] + [1]))
                    want.append((name, less[1], more[1], d, less[0], more[0]))
    assert got == sorted(want, key=repr) and len(got) > 200


def test_new_jobs_run_over_landed_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    log = jobs.complaint_change_log(spark, folder)
    assert log.count() == log.select("line_id", "column_name").distinct().count() > 0
    assert set(r[0] for r in log.select("column_name").distinct().collect()) <= set(STAGING_COLUMNS)
    named = jobs.publish_named_tables(spark, folder)
    assert named.columns == ["table_name", "position", "column_name", "data_type", "row_count", "filled"]
    assert named.count() == sum(len(schema) for t, schema in CORE_SCHEMAS.items() if t != "quarantine")
    total = jobs.drilldown_report(spark, folder).where("time_level = 'all' AND product_level = 'all'").first()
    assert total.facts == spark.table("fact_complaint").count()
    assert jobs.locate_complaints(spark, folder).where("distance_km IS NOT NULL").count() > 0
    assert jobs.propose_member_merges(spark, folder).count() > 0
    assert jobs.delay_quantiles_by_period(spark, folder).where("first_batch = 0 AND last_batch = 8").count() > 0
    assert jobs.repair_response_keys(spark, folder).count() > 0
    assert jobs.repair_product_and_issue_keys(spark, folder).where("facts > 0").count() > 0
    assert jobs.address_fallback_to_placeholder(spark, folder).where("zip_code_id IS NULL").count() == 0
