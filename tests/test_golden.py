"""The two-batch example worked out by hand, and one-change variations of it."""

from __future__ import annotations

import pytest

from golden import DELTA, INITIAL, U, ZIPS, land
from starweave import jobs
from starweave.plans import complaints as cp
from starweave.sources.warehouse import scratch_folder


def _load(spark, folder, options=cp.LoadOptions(), delta=True):
    wh = cp.open_warehouse(spark, scratch_folder(spark, "golden"))
    cp.initial_load(wh, jobs.initial_rows(spark, folder), jobs.zip_rows(spark, folder), options)
    if delta:
        cp.delta_load(wh, jobs.delta_rows(spark, folder), options=options)
    return wh


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_initial_and_delta_tables(spark, scratch):
    folder = land(spark, scratch)
    wh = _load(spark, folder, delta=False)
    assert _rows(wh.table("dim_product"), "product_id", "product", "sub_product") == [
        (1, "Card", "Store"),
        (2, "Mortgage", None),
        (3, "Mortgage", "FHA"),
    ]
    assert _rows(wh.table("dim_issue"), "issue_id", "issue", "sub_issue") == [(1, "Billing", "Fees"), (2, "Fraud", None)]
    assert wh.table("dim_response").count() == 24
    cal = _rows(wh.table("dim_date"), "date_key", "day_of_week", "month", "month_num", "quarter", "year")
    assert [c[0] for c in cal] == [20200227, 20200228, 20200229, 20200301]
    assert cal[2] == (20200229, "Saturday", "February", 2, "1", 2020)
    assert cal[3][1:3] == ("Sunday", "March")
    address = wh.table("dim_address")
    assert address.count() == 56
    listed = _rows(address.where("zip_code_id > 53"), "zip_code_id", "zip_code", "city")
    assert listed == [(54, "10001", "New York"), (55, "60601", "Chicago"), (56, "60601", "Loop")]

    fact = _rows(wh.table("fact_complaint"), "complaint_id", "original_id", "received_date_key", "sent_to_company_date_key", "product_id", "issue_id", "zip_code_id")
    ny = address.where(f"state = 'NY' AND zip_code = '{U}'").first().zip_code_id
    assert fact == [
        (1, 1, 20200227, 20200301, 3, 1, 54),
        (2, 2, 20200228, None, None, 1, ny),
        (3, 3, 20200229, None, 1, None, 55),
        (4, 3, 20200229, None, 1, None, 56),
        (5, 4, 20200229, 20200229, 1, 1, None),
        (6, 5, 20200227, 20200228, 1, 1, 53),
    ]
    responses = {r.complaint_id: r.response_id for r in wh.table("fact_complaint").collect()}
    assert responses[5] is None and all(responses[k] is not None for k in (1, 2, 3, 4, 6))

    cp.delta_load(wh, jobs.delta_rows(spark, folder))
    assert _rows(wh.table("dim_product"), "product_id", "product", "sub_product")[3:] == [(4, "Loan", "Auto"), (5, "Mortgage", None)]
    assert _rows(wh.table("dim_issue"), "issue_id", "issue", "sub_issue")[2:] == [(3, "Fraud", "Identity")]
    assert wh.table("dim_response").count() == 24
    days = [r.date_key for r in wh.table("dim_date").orderBy("date_key").collect()]
    assert days == [20200227, 20200228, 20200229, 20200301, 20200305, 20200306]
    assert wh.table("dim_address").count() == 56
    new = _rows(wh.table("fact_complaint").where("complaint_id > 6"), "complaint_id", "original_id", "product_id", "issue_id", "response_id", "zip_code_id")
    assert [r[:4] for r in new] == [(7, 1, 3, 1), (8, 6, 4, 1), (9, 7, None, 3)]
    assert new[1][4:] == (None, None)
    assert new[2][4] is not None and new[2][5] == 54


def test_unknown_on_time_doubles_flags(spark, scratch):
    initial = list(INITIAL)
    initial[0] = initial[0][:9] + (None,) + initial[0][10:]
    wh = _load(spark, land(spark, scratch, initial=initial), delta=False)
    assert wh.table("dim_response").count() == 36
    fact = wh.table("fact_complaint")
    assert fact.where("original_id = 1").first().response_id is None
    assert fact.where("original_id = 3").count() == 4


def test_all_sent_dates_missing_still_loads(spark, scratch):
    initial = [r[:2] + (None,) + r[3:] for r in INITIAL]
    wh = _load(spark, land(spark, scratch, initial=initial), delta=False)
    assert wh.table("dim_date").count() == 3


def test_second_sentinel_zip_row_stays(spark, scratch):
    wh = _load(spark, land(spark, scratch, zips=ZIPS + [(U, U, U, U, U, U)]), delta=False)
    assert wh.table("dim_address").count() == 57
    assert wh.table("fact_complaint").where("original_id = 5").count() == 2


def test_case_and_trailing_blank_fold(spark, scratch):
    initial = list(INITIAL)
    initial[4] = initial[4][:3] + ("card ",) + initial[4][4:]
    folder = land(spark, scratch, initial=initial)
    assert _load(spark, folder, delta=False).table("dim_product").count() == 3
    assert _load(spark, folder, cp.LoadOptions(fold=False), delta=False).table("dim_product").count() == 4


@pytest.mark.parametrize("received", ["2/27/2020", "20200227", " 2020-02-27 "])
def test_other_date_forms_load_alike(spark, scratch, received):
    initial = list(INITIAL)
    initial[0] = (1, received) + initial[0][2:]
    wh = _load(spark, land(spark, scratch, initial=initial), delta=False)
    assert wh.table("fact_complaint").where("original_id = 1").first().received_date_key == 20200227


def test_impossible_sent_date_is_quarantined(spark, scratch):
    initial = list(INITIAL)
    initial[0] = initial[0][:2] + ("2020-02-30",) + initial[0][3:]
    wh = _load(spark, land(spark, scratch, initial=initial), delta=False)
    q = wh.table("quarantine").collect()
    assert [(r.complaint_id, r.reason) for r in q] == [(1, "bad_sent_date")]
    assert wh.table("fact_complaint").where("original_id = 1").count() == 0


def test_blank_sent_date_is_absent(spark, scratch):
    initial = list(INITIAL)
    initial[1] = initial[1][:2] + ("",) + initial[1][3:]
    wh = _load(spark, land(spark, scratch, initial=initial), delta=False)
    assert wh.table("quarantine").count() == 0
    assert wh.table("fact_complaint").where("original_id = 2").first().sent_to_company_date_key is None


def test_keys_do_not_depend_on_input_order(spark, scratch):
    folder = land(spark, scratch)
    base = _rows(_load(spark, folder).table("fact_complaint"), *cp.CORE_SCHEMAS["fact_complaint"].fieldNames())
    shuffled = f"{scratch}/shuffled"
    land(spark, shuffled, initial=list(reversed(INITIAL)), delta=list(reversed(DELTA)))
    again = _rows(_load(spark, shuffled).table("fact_complaint"), *cp.CORE_SCHEMAS["fact_complaint"].fieldNames())
    assert base == again


def test_second_initial_load_is_refused(spark, scratch):
    folder = land(spark, scratch)
    wh = _load(spark, folder, delta=False)
    before = cp.core_row_counts(wh)
    with pytest.raises(cp.LoadRejected):
        cp.initial_load(wh, jobs.initial_rows(spark, folder), jobs.zip_rows(spark, folder))
    assert cp.core_row_counts(cp.open_warehouse(spark, wh.root)) == before


@pytest.mark.parametrize(
    "change, reason",
    [
        (lambda r: r[:7] + (None,) + r[8:], "missing_required"),  # product NULL
        (lambda r: r[:3] + ("P" * 151,) + r[4:], "too_wide"),
    ],
)
def test_bad_rows_are_set_aside(spark, scratch, change, reason):
    initial = list(INITIAL)
    initial[0] = change(initial[0]) if reason == "too_wide" else initial[0][:3] + (None,) + initial[0][4:]
    wh = _load(spark, land(spark, scratch, initial=initial), delta=False)
    assert [(r.complaint_id, r.reason) for r in wh.table("quarantine").collect()] == [(1, reason)]


def test_empty_batch(spark, scratch):
    wh = _load(spark, land(spark, scratch, initial=[], delta=[]), delta=False)
    counts = cp.core_row_counts(wh)
    assert counts["dim_address"] == 56
    assert all(counts[t] == 0 for t in ("dim_product", "dim_issue", "dim_response", "dim_date", "fact_complaint"))


def test_null_safe_and_unique_options(spark, scratch):
    folder = land(spark, scratch)
    wh = _load(spark, folder, cp.LoadOptions(null_safe=("sub_product", "sub_issue"), unique_keys=True))
    assert wh.table("dim_product").count() == 4  # Mortgage/NULL is not added again
    fact = wh.table("fact_complaint")
    assert fact.count() == 8  # one fact per valid staged row
    assert fact.where("original_id = 2").first().product_id == 2


def test_skip_loaded_complaints(spark, scratch):
    wh = _load(spark, land(spark, scratch), cp.LoadOptions(skip_loaded=True))
    rec = [r for r in wh.loads() if r["batch_no"] == 1][0]
    assert rec["added"]["skipped"] == 1
    assert wh.table("fact_complaint").where("complaint_id > 6").count() == 2
