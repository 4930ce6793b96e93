"""Column names and schemas of every layer of the sales mart.

The raw export carries 21 text fields. Their header names, the raw column
names used in split-record tables, and the staged names are listed here once,
so every job binds to the same vocabulary.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header fields of a sales export, in their usual order. A text export may put
# them in any order; the loader binds by name.
EXPORT_HEADER = [
    "Reference ID",
    "Country",
    "Product Code",
    "Product Name",
    "Subscription Start Date",
    "Subscription Deactivation Date",
    "Subscription Duration Months",
    "Order Date Kyiv",
    "Return Date Kyiv",
    "Last Rebill Date Kyiv",
    "Has Chargeback",
    "Has Refund",
    "Sales Agent Name",
    "Source",
    "Campaign Name",
    "Total Amount ($)",
    "Discount Amount ($)",
    "Number Of Rebills",
    "Original Amount ($)",
    "Returned Amount ($)",
    "Total Rebill Amount",
]


def raw_name(header_field: str) -> str:
    """Raw column name of a header field: lower case, ' ($)' as '_usd', spaces as '_'."""
    return header_field.lower().replace(" ($)", "_usd").replace(" ", "_")


RAW_COLUMNS = [raw_name(h) for h in EXPORT_HEADER]
RECORD_KEY = ["file_id", "line_no"]

RAW_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)

# Raw column -> staged column, per kind of cleaning.
TEXT_COLUMNS = {
    "country": "country",
    "product_code": "product_code",
    "product_name": "product_name",
    "sales_agent_name": "sales_agent_name",
    "source": "source",
    "campaign_name": "campaign_name",
}
UPPER_TEXT_COLUMNS = {"source"}
MONEY_COLUMNS = {
    "total_amount_usd": "total_amount",
    "discount_amount_usd": "discount_amount",
    "original_amount_usd": "original_amount",
    "returned_amount_usd": "returned_amount",
    "total_rebill_amount": "total_rebill_amount",
}
INTEGER_COLUMNS = {
    "subscription_duration_months": "subscription_duration_months",
    "number_of_rebills": "number_of_rebills",
}
FLAG_COLUMNS = {"has_chargeback": "has_chargeback", "has_refund": "has_refund"}
DATE_COLUMNS = {
    "subscription_start_date": "subscription_start_ts_kyiv",
    "subscription_deactivation_date": "subscription_end_ts_kyiv",
    "order_date_kyiv": "order_ts_kyiv",
    "return_date_kyiv": "return_ts_kyiv",
    "last_rebill_date_kyiv": "last_rebill_ts_kyiv",
}
# Only the order date is ever written with Russian month names.
RUSSIAN_DATE_COLUMNS = {"order_date_kyiv"}

MONEY_TYPE = T.DecimalType(20, 4)
SUM_TYPE = T.DecimalType(38, 4)

STAGED_COLUMNS = [
    "file_id",
    "line_no",
    "reference_id",
    "country",
    "product_code",
    "product_name",
    "subscription_start_ts_kyiv",
    "subscription_end_ts_kyiv",
    "subscription_duration_months",
    "order_ts_kyiv",
    "return_ts_kyiv",
    "last_rebill_ts_kyiv",
    "has_chargeback",
    "has_refund",
    "sales_agent_name",
    "source",
    "campaign_name",
    "total_amount",
    "discount_amount",
    "number_of_rebills",
    "original_amount",
    "returned_amount",
    "total_rebill_amount",
]

# Per-sale merge: which staged columns take a maximum and which an any-true.
SALE_MAX_COLUMNS = [
    "product_name",
    "product_code",
    "country",
    "campaign_name",
    "source",
    "order_ts_kyiv",
    "return_ts_kyiv",
    "last_rebill_ts_kyiv",
    "subscription_start_ts_kyiv",
    "subscription_end_ts_kyiv",
    "subscription_duration_months",
]
SALE_ANY_COLUMNS = ["has_chargeback", "has_refund"]
SALE_MONEY_MAX_COLUMNS = [
    "total_amount",
    "discount_amount",
    "number_of_rebills",
    "original_amount",
    "returned_amount",
    "total_rebill_amount",
]
SALE_COLUMNS = (
    ["reference_id"]
    + SALE_MAX_COLUMNS
    + SALE_ANY_COLUMNS
    + SALE_MONEY_MAX_COLUMNS
    + ["sales_agent_list"]
)

FACT_COLUMNS = [
    "reference_id",
    "product_name",
    "product_code",
    "country",
    "campaign_name",
    "source",
    "sales_agent_list",
    "order_ts_kyiv",
    "order_ts_utc",
    "order_ts_ny",
    "return_ts_kyiv",
    "return_ts_utc",
    "return_ts_ny",
    "days_to_refund",
    "subscription_start_ts_kyiv",
    "subscription_end_ts_kyiv",
    "subscription_duration_months",
    "has_chargeback",
    "has_refund",
    "original_amount",
    "discount_amount",
    "total_amount",
    "number_of_rebills",
    "total_rebill_amount",
    "returned_amount",
    "revenue_total",
    "revenue_rebills_only",
]

KYIV = "Europe/Kyiv"
NEW_YORK = "America/New_York"
UTC = "UTC"
