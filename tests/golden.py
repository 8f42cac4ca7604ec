"""The hand-worked two-batch example used by the golden and edge-case tests.

All rows are made up for the tests: a five-row first batch, a three-row delta batch and a
six-row ZIP list with a duplicate, a ZIP under two cities, a state outside the allowed codes and
one sentinel row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starweave.schemas import STAGING_COLUMNS, ZIP_SCHEMA
from starweave.sources.staging import BATCHED_SCHEMA

U = "Unknown/Undisclosed"

ZIPS = [
    ("10001", "New York", "New York", "NY", None, None),
    ("10001", "New York", "New York", "NY", None, None),
    ("60601", "Chicago", "Cook", "IL", None, None),
    ("60601", "Loop", "Cook", "IL", None, None),
    ("96910", "Hagatna", "Guam", "GU", None, None),
    (U, U, U, U, U, U),
]

# id, received, sent, product, sub_product, issue, sub_issue, response, public, on_time, disputed, state, zip
INITIAL = [
    (1, "2020-02-27", "2020-03-01", "Mortgage", "FHA", "Billing", "Fees", "Closed", "Yes", "Yes", "No", "NY", "10001"),
    (2, "2020-02-28", None, "Mortgage", None, "Billing", "Fees", "Closed", "No", "Yes", "No", "NY", U),
    (3, "2020-02-29", "2020-02-25", "Card", "Store", "Fraud", None, "Relief", "No", "No", "Yes", "IL", "60601"),
    (4, "2020-02-29", "2020-02-29", "Card", "Store", "Billing", "Fees", "Closed", "No", "Yes", None, "GU", "96910"),
    (5, "2020-02-27", "2020-02-28", "Card", "Store", "Billing", "Fees", "Closed", "No", "Yes", "No", U, U),
]
DELTA = [
    (1, "2020-03-06", "2020-03-06", "Mortgage", "FHA", "Billing", "Fees", "Closed", "Yes", "Yes", "No", "NY", "10001"),
    (6, "2020-03-05", "2020-03-06", "Loan", "Auto", "Billing", "Fees", "Untimely", "No", "No", "No", "NY", "99999"),
    (7, "2020-03-05", "2020-03-05", "Mortgage", None, "Fraud", "Identity", "Closed", "Yes", "No", "Yes", "NY", "10001"),
]


def staged(row: tuple, batch_no: int | None = None) -> tuple:
    """A full staging row (company Acme, channel Web, other columns NULL)."""
    cid, rec, sent, prod, sub, issue, subi, resp, public, on_time, disputed, state, zip_code = row
    values = {
        "complaint_id": cid,
        "date_received": rec,
        "product": prod,
        "sub_product": sub,
        "issue": issue,
        "sub_issue": subi,
        "public_response": public,
        "company": "Acme",
        "consumer_consent_status": None,
        "submitted_via": "Web",
        "date_sent_to_company": sent,
        "on_time": on_time,
        "consumer_disputed": disputed,
        "company_response": resp,
        "state": state,
        "zip_code": zip_code,
        "city": None,
        "county": None,
        "longitude": None,
        "latitude": None,
    }
    out = tuple(values[c] for c in STAGING_COLUMNS)
    return out + (batch_no,) if batch_no is not None else out


def land(spark: SparkSession, folder: str, initial=INITIAL, delta=DELTA, zips=ZIPS, delta_batches=None) -> str:
    """Write the three landed tables into ``folder`` and return it."""
    from starweave.schemas import STAGING_SCHEMA

    spark.createDataFrame([staged(r) for r in initial], STAGING_SCHEMA).coalesce(1).write.parquet(f"{folder}/complaints_initial.parquet")
    batches = delta_batches or [1] * len(delta)
    rows = [staged(r, b) for r, b in zip(delta, batches)]
    spark.createDataFrame(rows, BATCHED_SCHEMA).coalesce(1).write.parquet(f"{folder}/complaints_delta.parquet")
    spark.createDataFrame(zips, ZIP_SCHEMA).coalesce(1).write.parquet(f"{folder}/zip_directory.parquet")
    return folder
