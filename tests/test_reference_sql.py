"""Every job with a SQL statement of its result is compared with DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from starweave import jobs
from starweave.operators import quality
from starweave.plans import complaints, profiling, reports
from starweave.streaming import jobs as stream_jobs

CASES = {
    "quarantine_staging": (jobs.quarantine_staging, quality.QUARANTINE_STAGING_SQL),
    "quarantine_summary": (jobs.quarantine_summary, quality.QUARANTINE_SUMMARY_SQL),
    "validate_staging": (jobs.validate_staging, quality.VALIDATE_STAGING_SQL),
    "dim_product": (jobs.dim_product, complaints.DIM_PRODUCT_SQL),
    "dim_issue": (jobs.dim_issue, complaints.DIM_ISSUE_SQL),
    "dim_response": (jobs.dim_response, complaints.DIM_RESPONSE_SQL),
    "date_bounds": (jobs.date_bounds, complaints.DATE_BOUNDS_SQL),
    "date_spine": (jobs.date_spine, complaints.DATE_SPINE_SQL),
    "dim_date": (jobs.dim_date, complaints.DIM_DATE_SQL),
    "remove_sentinel_row": (jobs.remove_sentinel_row, complaints.REMOVE_SENTINEL_ROW_SQL),
    "dim_address": (jobs.dim_address, complaints.DIM_ADDRESS_SQL),
    "dim_product_delta": (jobs.dim_product_delta, complaints.DIM_PRODUCT_DELTA_SQL),
    "dim_issue_delta": (jobs.dim_issue_delta, complaints.DIM_ISSUE_DELTA_SQL),
    "null_safe_product_dimension": (jobs.null_safe_product_dimension, complaints.NULL_SAFE_PRODUCT_DIMENSION_SQL),
    "dim_date_delta": (jobs.dim_date_delta, complaints.DIM_DATE_DELTA_SQL),
    "stage_complaints": (jobs.stage_complaints, complaints.STAGE_COMPLAINTS_SQL),
    "stage_zip_list": (jobs.stage_zip_list, complaints.STAGE_ZIP_LIST_SQL),
    "fill_unknown": (jobs.fill_unknown_locations, complaints.FILL_UNKNOWN_SQL),
    "zip_enrich": (jobs.zip_enrich, complaints.ZIP_ENRICH_SQL),
    "surrogate_keys": (jobs.surrogate_keys, complaints.SURROGATE_KEYS_SQL),
    "current_complaints": (jobs.current_complaints, complaints.CURRENT_COMPLAINTS_SQL),
    "address_resolution_by_state": (jobs.address_resolution_by_state, complaints.ADDRESS_RESOLUTION_BY_STATE_SQL),
    "complaints_by_state_month": (jobs.complaints_by_state_month, reports.COMPLAINTS_BY_STATE_MONTH_SQL),
    "company_timeliness": (jobs.company_timeliness, reports.COMPANY_TIMELINESS_SQL),
    "dispute_rate_by_product": (jobs.dispute_rate_by_product, reports.DISPUTE_RATE_BY_PRODUCT_SQL),
    "response_mix_by_company": (jobs.response_mix_by_company, reports.RESPONSE_MIX_BY_COMPANY_SQL),
    "channel_share_by_year": (jobs.channel_share_by_year, reports.CHANNEL_SHARE_BY_YEAR_SQL),
    "top_companies_by_year": (jobs.top_companies_by_year, reports.TOP_COMPANIES_BY_YEAR_SQL),
    "forward_delay_by_product": (jobs.forward_delay_by_product, reports.FORWARD_DELAY_BY_PRODUCT_SQL),
    "monthly_trend_yoy": (jobs.monthly_trend_yoy, reports.MONTHLY_TREND_YOY_SQL),
    "rolling_30day_volume": (jobs.rolling_30day_volume, reports.ROLLING_30DAY_VOLUME_SQL),
    "product_rank_within_state": (jobs.product_rank_within_state, reports.PRODUCT_RANK_WITHIN_STATE_SQL),
    "resent_complaints": (jobs.resent_complaints, reports.RESENT_COMPLAINTS_SQL),
    "late_arrivals": (jobs.late_arrivals, reports.LATE_ARRIVALS_SQL),
    "parse_dates": (jobs.parse_dates, profiling.PARSE_DATES_SQL),
    "duplicate_staged_rows": (jobs.duplicate_staged_rows, profiling.DUPLICATE_STAGED_ROWS_SQL),
    "spelling_variants": (jobs.spelling_variants, profiling.SPELLING_VARIANTS_SQL),
    "state_code_status": (jobs.state_code_status, profiling.STATE_CODE_STATUS_SQL),
    "zip_format_status": (jobs.zip_format_status, profiling.ZIP_FORMAT_STATUS_SQL),
    "zip_conflicts": (jobs.zip_conflicts, profiling.ZIP_CONFLICTS_SQL),
    "check_primary_key": (jobs.check_primary_key, profiling.CHECK_PRIMARY_KEY_SQL),
    "stream_daily_counts": (stream_jobs.stream_daily_counts, stream_jobs.STREAM_DAILY_COUNTS_SQL),
    "stream_dedupe_complaints": (stream_jobs.stream_dedupe_complaints, stream_jobs.STREAM_DEDUPE_COMPLAINTS_SQL),
    "stream_new_members": (stream_jobs.stream_new_members, stream_jobs.STREAM_NEW_MEMBERS_SQL),
}

# Jobs that run a whole separate load of their own; compared on one folder only.
SEPARATE_LOADS = {"resume_delta_load", "skip_loaded_complaints", "stream_delta_load"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ("complaints_initial", "complaints_delta", "zip_directory"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    if folder == "odd" and name in SEPARATE_LOADS:
        pytest.skip("separate load checked on the sf0.001 tables")
    fn, sql = CASES[name]
    path = f"{data_root}/{folder}"
    got = _rows(fn(spark, path).collect())
    want = _rows(_duck(path).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
