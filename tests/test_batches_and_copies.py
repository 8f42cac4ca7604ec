"""Withdrawn batches, compared stars, landed files and response spells, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from golden import DELTA, INITIAL, land
from starweave import jobs
from starweave.plans import complaints as cp
from starweave.plans.withdrawals import withdraw_batch
from starweave.schemas import CORE_SCHEMAS
from starweave.sources.warehouse import scratch_folder
from starweave.streaming.spells import FEED_SCHEMA, response_spells, stream_response_spells

# Batch 1 brings a loan that only it has, a lease that batch 2 has too, a pair without a second part, a row
# without a day, and a complaint that batch 2 sends again.
BATCHES = [
    (1, (6, "2020-03-05", "2020-03-06", "Loan", "Auto", "Billing", "Fees", "Closed", "No", "No", "No", "NY", "10001")),
    (1, (7, "2021-03-05", None, "Lease", "Car", "Fraud", None, "Closed", "No", "No", "No", "NY", "10001")),
    (1, (8, None, None, "Lease", "Car", "Fraud", None, "Closed", "No", "No", "No", "NY", "10001")),
    (2, (7, "2021-03-06", None, "lease ", "Car", "Fraud", None, "Closed", "No", "No", "No", "NY", "10001")),
    (2, (9, "2022-03-06", None, "Card", "Store", "Billing", "Fees", "Closed", "No", "No", "No", "IL", "60601")),
]


@pytest.fixture()
def landed(spark, scratch):
    return land(spark, scratch, delta=[r for _, r in BATCHES], delta_batches=[b for b, _ in BATCHES])


@pytest.fixture()
def wh(spark, landed):
    store = cp.open_warehouse(spark, scratch_folder(spark, "changes"))
    cp.initial_load(store, jobs.initial_rows(spark, landed), jobs.zip_rows(spark, landed))
    cp.delta_load(store, jobs.delta_rows(spark, landed))
    return store


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def counts(wh):
    stored = {t: wh.table(t).count() for t in CORE_SCHEMAS}
    assert stored == {t: wh.rows(t) for t in CORE_SCHEMAS}
    return stored


def test_the_first_batch_cannot_be_withdrawn(wh):
    with pytest.raises(cp.LoadRejected):
        withdraw_batch(wh, 0)
    assert all(r[1] == 0 for r in withdraw_batch(wh, 99).collect())


HEADER = "complaint_id," * 20
LINES = "line_id long, file_name string, line_no int, landed_at timestamp_ntz, line string"


def record(cid, product="Card", received="2026-01-05"):
    return f'{cid},{received},{product},Store,Billing,Fees,No,"Acme, Inc",,Web,{received},Yes,No,Closed,NY,10001,,,,'


def as_lines(spark, files):
    out = []
    for name, day, records in files:
        for i, line in enumerate([HEADER, *records], 1):
            out.append((len(out) + 1000 * day, name, i, dt.datetime(2026, 1, day, 12), line))
    random.Random(1).shuffle(out)
    return spark.createDataFrame(out, LINES)


def delivery(feed_id, minute, cid, response):
    values = dict.fromkeys(FEED_SCHEMA.names)
    values |= {"feed_id": feed_id, "arrived_at": dt.datetime(2026, 4, 1, 0, minute), "complaint_id": cid, "company_response": response}
    values |= {"date_received": "2026-04-01", "product": "Card", "issue": "Fraud", "company": "Acme"}
    return tuple(values[c] for c in FEED_SCHEMA.names)


def expected_spells(deliveries):
    """The spells by a plain loop over all deliveries in order."""
    at, cid, response = (FEED_SCHEMA.names.index(c) for c in ("arrived_at", "complaint_id", "company_response"))
    fold = lambda text: None if text is None else text.rstrip(" ").lower()
    found = {}
    for d in sorted(deliveries, key=lambda d: (d[at], d[0])):
        spells = found.setdefault(d[cid], [])
        if spells and fold(spells[-1][2]) == fold(d[response]):
            spells[-1][5] += 1
            continue
        if spells:
            spells[-1][4] = d[at]
        spells.append([d[cid], len(spells) + 1, d[response], d[at], None, 1])
    return sorted((tuple(s) for spells in found.values() for s in spells), key=repr)


def test_spells_do_not_depend_on_the_order_of_deliveries(spark, scratch):
    chance = random.Random(7)
    texts = ["In progress", "in progress ", "Closed", None]
    deliveries = [delivery(i, chance.randrange(20), chance.randrange(4), chance.choice(texts)) for i in range(60)]
    want = expected_spells(deliveries)
    table = response_spells(spark.createDataFrame(deliveries, FEED_SCHEMA))
    assert rows(table.selectExpr("complaint_id", "inline(spells)")) == want
    chance.shuffle(deliveries)
    for part in (deliveries[:20], deliveries[20:25], deliveries[25:]):
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/complaint_feed.parquet")
        got = stream_response_spells(spark, scratch, max_files=1, root=f"{scratch}/state")
    # A delivery without a response is no valid row and takes no part in the stream.
    assert rows(got) == expected_spells([d for d in deliveries if d[FEED_SCHEMA.names.index("company_response")]])
    assert response_spells(spark.createDataFrame([], FEED_SCHEMA)).count() == 0
