"""Declared schemas, widths and reference values of the complaints warehouse.

Nothing here is inferred from data: staging and core tables have fixed, declared schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Placeholder text used wherever a location or value is unknown.
SENTINEL = "Unknown/Undisclosed"

# The 53 state codes the address dimension accepts, in the order their placeholder members
# are numbered (zip_code_id 1 to 53): the 50 states, DC and PR, then the sentinel itself.
STATE_CODES = (
    "AL,AK,AZ,AR,CA,CO,CT,DE,DC,FL,GA,HI,ID,IL,IN,IA,KS,KY,LA,ME,MD,MA,MI,MN,MS,MO,MT,NE,NV,"
    "NH,NJ,NM,NY,NC,ND,OH,OK,OR,PA,PR,RI,SC,SD,TN,TX,UT,VT,VA,WA,WV,WI,WY,Unknown/Undisclosed"
).split(",")

STAGING_TEXT_COLUMNS = [
    "date_received",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "public_response",
    "company",
    "consumer_consent_status",
    "submitted_via",
    "date_sent_to_company",
    "on_time",
    "consumer_disputed",
    "company_response",
    "state",
    "zip_code",
    "city",
    "county",
    "longitude",
    "latitude",
]
STAGING_COLUMNS = ["complaint_id"] + STAGING_TEXT_COLUMNS

STAGING_SCHEMA = T.StructType(
    [T.StructField("complaint_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in STAGING_TEXT_COLUMNS]
)

# Declared varchar widths of the staging columns.
STAGING_WIDTHS = {
    "date_received": 30,
    "product": 150,
    "sub_product": 150,
    "issue": 150,
    "sub_issue": 150,
    "public_response": 30,
    "company": 150,
    "consumer_consent_status": 50,
    "submitted_via": 30,
    "date_sent_to_company": 30,
    "on_time": 30,
    "consumer_disputed": 30,
    "company_response": 50,
    "state": 50,
    "zip_code": 30,
    "city": 50,
    "county": 50,
    "longitude": 50,
    "latitude": 50,
}

# Staging columns a loadable complaint must carry (not NULL, not blank).
REQUIRED_TEXT = ["company", "product", "issue", "company_response"]

ZIP_COLUMNS = ["zip", "city", "county", "state", "longitude", "latitude"]
ZIP_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ZIP_COLUMNS])

QUARANTINE_SCHEMA = T.StructType(
    list(STAGING_SCHEMA.fields)
    + [T.StructField("reason", T.StringType()), T.StructField("batch_no", T.IntegerType())]
)

DIM_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("sub_product", T.StringType()),
    ]
)
DIM_ISSUE_SCHEMA = T.StructType(
    [
        T.StructField("issue_id", T.IntegerType()),
        T.StructField("issue", T.StringType()),
        T.StructField("sub_issue", T.StringType()),
    ]
)
DIM_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.IntegerType()),
        T.StructField("response", T.StringType()),
        T.StructField("public_response", T.BooleanType()),
        T.StructField("on_time", T.BooleanType()),
        T.StructField("consumer_disputed", T.StringType()),
    ]
)
DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("month_num", T.ByteType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("year", T.ShortType()),
    ]
)
DIM_ADDRESS_SCHEMA = T.StructType(
    [
        T.StructField("zip_code_id", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("latitude", T.StringType()),
    ]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("complaint_id", T.LongType()),
        T.StructField("original_id", T.LongType()),
        T.StructField("received_date_key", T.IntegerType()),
        T.StructField("sent_to_company_date_key", T.IntegerType()),
        T.StructField("company", T.StringType()),
        T.StructField("submitted_via", T.StringType()),
        T.StructField("consumer_consent_status", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("issue_id", T.IntegerType()),
        T.StructField("response_id", T.IntegerType()),
        T.StructField("zip_code_id", T.IntegerType()),
    ]
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

# Staged texts by which a fact's keys are looked up.  Each stored fact keeps its own, as columns that
# the star doesn't show, so that keys can be explained and repaired later.
LOOKUP_TEXTS = [
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company_response",
    "public_response",
    "on_time",
    "consumer_disputed",
    "state",
    "zip_code",
]
LOOKUP_FIELDS = [T.StructField(f"staged_{c}", T.StringType()) for c in LOOKUP_TEXTS]

CORE_SCHEMAS = {
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_issue": DIM_ISSUE_SCHEMA,
    "dim_response": DIM_RESPONSE_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "dim_address": DIM_ADDRESS_SCHEMA,
    "fact_complaint": FACT_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
}
CORE_TABLES = list(CORE_SCHEMAS)

# What is known about landed CSV files: the files already loaded, and their malformed lines.
LANDING_SCHEMAS = {
    "landed_files": T.StructType(
        [
            T.StructField("landed_on", T.DateType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("records", T.LongType()),
            T.StructField("malformed", T.LongType()),
        ]
    ),
    "malformed_lines": T.StructType(
        [
            T.StructField("landed_on", T.DateType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("line_id", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
}

# Primary key of each core table.
PRIMARY_KEYS = {
    "dim_product": "product_id",
    "dim_issue": "issue_id",
    "dim_response": "response_id",
    "dim_date": "date_key",
    "dim_address": "zip_code_id",
    "fact_complaint": "complaint_id",
}

# Foreign keys of the fact: column -> (dimension, dimension key).
FOREIGN_KEYS = {
    "received_date_key": ("dim_date", "date_key"),
    "sent_to_company_date_key": ("dim_date", "date_key"),
    "product_id": ("dim_product", "product_id"),
    "issue_id": ("dim_issue", "issue_id"),
    "response_id": ("dim_response", "response_id"),
    "zip_code_id": ("dim_address", "zip_code_id"),
}

# Required (NOT NULL) columns of the star, keys included.
NOT_NULL_COLUMNS = {
    "dim_product": ["product_id", "product"],
    "dim_date": ["date_key", "date", "day_of_week", "month", "month_num", "quarter", "year"],
    "dim_issue": ["issue_id", "issue"],
    "dim_response": ["response_id", "response", "public_response", "on_time"],
    "dim_address": ["zip_code_id", "city", "county", "state"],
    "fact_complaint": ["complaint_id", "original_id", "received_date_key", "company"],
}

# Declared widths of the text columns of the star.
CORE_WIDTHS = {
    "dim_product": {"product": 150, "sub_product": 150},
    "dim_issue": {"issue": 150, "sub_issue": 150},
    "dim_response": {"response": 50, "consumer_disputed": 30},
    "dim_date": {"day_of_week": 20, "month": 20, "quarter": 5},
    "dim_address": {
        "zip_code": 30,
        "city": 50,
        "county": 50,
        "state": 50,
        "longitude": 50,
        "latitude": 50,
    },
    "fact_complaint": {"company": 150, "submitted_via": 30, "consumer_consent_status": 50},
}
