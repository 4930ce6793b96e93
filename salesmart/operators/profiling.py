"""Profiles of the raw and staged records: repeats, skew, variants and anomalies.

Counting jobs reduce in stages (line, then file, then sale) so that a hot
sale key never sends its records to one task: every stage combines partial
counts on the map side before its shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions import zones
from salesmart.operators import parsing, ranking, sales
from salesmart.operators.sales import FACT_CTES as _F
from salesmart.operators.sales import with_ctes as _with
from salesmart.session import materialise
from salesmart.schema import RECORD_KEY, STAGED_COLUMNS

# Unicode white space at either end of a text (Java regex class).
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def duplicate_record_profile(staged: DataFrame) -> DataFrame:
    """Per sale: staged rows, distinct source lines, files, and copies (reloads of a line)."""
    per_line = staged.groupBy("reference_id", "file_id", "line_no").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_file = per_line.groupBy("reference_id", "file_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("lines")
    )
    per_sale = per_file.groupBy("reference_id").agg(
        F.sum("rows").cast("bigint").alias("staged_rows"),
        F.sum("lines").cast("bigint").alias("distinct_lines"),
        F.count(F.lit(1)).alias("files"),
    )
    return per_sale.withColumn("copies", F.col("staged_rows") - F.col("distinct_lines"))


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Source lines (file_id, line_no) present in more than one raw record."""
    return (
        raw.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


CONFLICT_COLUMNS = [
    c for c in STAGED_COLUMNS if c not in ("file_id", "line_no", "reference_id", "sales_agent_name")
]


def sale_value_conflicts(staged: DataFrame, many_records: int = sales.MANY_RECORDS) -> DataFrame:
    """(sale, staged column) pairs whose records hold two or more distinct non-NULL values.

    Values are compared through their canonical text (decimals carry a fixed
    scale, so 1234.5 and 1234.50 are equal). The records of a sale are brought
    together whole, which moves far less than a row for each value. Only the
    few sales with over ``many_records`` are spread by value instead.
    """
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in CONFLICT_COLUMNS
        ]
    )

    def distinct_values(records: DataFrame) -> DataFrame:
        values = records.select("reference_id", F.inline(cells)).filter(F.col("value").isNotNull()).distinct()
        return values.groupBy("reference_id", "column_name").agg(F.count(F.lit(1)).alias("distinct_values"))

    records = staged.select("reference_id", *CONFLICT_COLUMNS)
    small, large = sales.by_size(records, many_records)
    counted = distinct_values(small).unionByName(distinct_values(large))
    return counted.filter(F.col("distinct_values") >= 2)


def hot_key_report(staged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sale keys with the most staged records and their share of all records."""
    # Per-key counts feed both the top-k and the total; written once, read twice.
    per_key = materialise(
        staged.groupBy("reference_id").agg(F.count(F.lit(1)).alias("rows")), "hot_keys"
    )
    total = per_key.agg(F.sum("rows")).scalar()
    top = per_key.orderBy(F.col("rows").desc(), F.col("reference_id").asc()).limit(k)
    return top.select("reference_id", "rows", (F.col("rows") / total).alias("share"))


def reference_id_variants(raw: DataFrame) -> DataFrame:
    """Keys that differ only by surrounding white space, with their exact variants and rows."""
    keyed = raw.filter(F.col("reference_id").isNotNull() & (F.col("reference_id") != ""))
    per_value = keyed.groupBy("reference_id").agg(F.count(F.lit(1)).alias("n"))
    keyed_values = per_value.withColumn(
        "trimmed_id", F.regexp_replace("reference_id", _EDGE_SPACE, "")
    )
    grouped = keyed_values.groupBy("trimmed_id").agg(
        F.array_sort(F.collect_list("reference_id")).alias("variants"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return grouped.filter(F.size("variants") >= 2)


@F.pandas_udf(T.StringType())
def agent_name_key(names: pd.Series) -> pd.Series:
    """Trim white space, normalise to NFC and lower-case, by Unicode rules."""
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower()
    )


def agent_name_variants(staged: DataFrame) -> DataFrame:
    """Agent names equal after trimming, NFC normalisation and lower-casing.

    Names are first reduced to distinct values with row counts; only those
    distinct names pass through the (vectorised) normalisation.
    """
    per_name = staged.groupBy("sales_agent_name").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_name.withColumn("name_key", agent_name_key(F.col("sales_agent_name")))
    grouped = keyed.groupBy("name_key").agg(
        F.array_sort(F.collect_list("sales_agent_name")).alias("variants"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return grouped.filter(F.size("variants") >= 2)


def amount_consistency_check(fact: DataFrame) -> DataFrame:
    """Sales whose original amount differs from total plus discount, with the exact gap."""
    gap = (F.col("original_amount") - F.col("total_amount") - F.col("discount_amount")).cast(
        "decimal(22,4)"
    )
    return fact.filter(
        F.col("original_amount").isNotNull()
        & F.col("total_amount").isNotNull()
        & F.col("discount_amount").isNotNull()
        & (gap != 0)
    ).select("reference_id", "original_amount", "total_amount", "discount_amount", gap.alias("gap"))


def sale_date_anomalies(fact: DataFrame) -> DataFrame:
    """Sales returned before they were ordered, or whose subscription ends before it starts."""
    rbo = F.coalesce(F.col("return_ts_kyiv") < F.col("order_ts_kyiv"), F.lit(False))
    ebs = F.coalesce(
        F.col("subscription_end_ts_kyiv") < F.col("subscription_start_ts_kyiv"), F.lit(False)
    )
    return fact.select(
        "reference_id", rbo.alias("return_before_order"), ebs.alias("end_before_start")
    ).filter(F.col("return_before_order") | F.col("end_before_start"))


def unparsed_date_values_top(raw: DataFrame, k: int = 10) -> DataFrame:
    """Per date column, the ``k`` most frequent trimmed raw values of keyed records left unparsed."""
    keyed = raw.filter(F.col("reference_id").isNotNull() & (F.col("reference_id") != ""))
    cells = parsing.date_cells(keyed)
    unparsed = cells.select(
        "column_name", F.trim(F.col("raw_value")).alias("value"), "ts"
    ).filter((F.col("value") != "") & F.col("ts").isNull())
    counts = unparsed.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    top = ranking.top_per_group(
        counts, ["column_name"], [F.col("rows").desc(), F.col("value").asc()], k, out="rank"
    )
    return top.select("column_name", "value", "rows", F.col("rank").cast("int").alias("rank"))


def _seconds_between(start, end):
    iv = end - start
    return (
        F.extract(F.lit("DAY"), iv).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), iv).cast("decimal(20,6)") * 3600
        + F.extract(F.lit("MINUTE"), iv).cast("decimal(20,6)") * 60
        + F.extract(F.lit("SECOND"), iv).cast("decimal(20,6)")
    )


def order_export_lag_histogram(staged: DataFrame, files: DataFrame) -> DataFrame:
    """Staged records per whole days (floored) from the order instant to their file's export."""
    orders = staged.filter(F.col("order_ts_kyiv").isNotNull()).select(
        "file_id", zones.kyiv_to_utc(F.col("order_ts_kyiv")).alias("order_utc")
    )
    exported = files.select("file_id", F.col("exported_at").cast("timestamp_ntz").alias("exported_at"))
    lag = F.floor(_seconds_between(F.col("order_utc"), F.col("exported_at")) / 86400).cast("int")
    return (
        orders.join(exported, "file_id")
        .groupBy(lag.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the project tables.
# ---------------------------------------------------------------------------

_STAGED = _F["staged"]

# Per sale: staged rows, distinct lines, files and copies.
DUPLICATE_RECORD_PROFILE_SQL = _with(
    "SELECT reference_id, count(*) AS staged_rows, count(DISTINCT (file_id, line_no)) AS distinct_lines, "
    "count(DISTINCT file_id) AS files, count(*) - count(DISTINCT (file_id, line_no)) AS copies "
    "FROM staged GROUP BY reference_id",
    staged=_STAGED,
)

# Source lines loaded more than once.
EXACT_DUPLICATE_ROWS_SQL = (
    "SELECT file_id, line_no, count(*) AS copies FROM sale_rows GROUP BY 1, 2 HAVING count(*) > 1"
)

# (sale, column) pairs holding two or more distinct values.
SALE_VALUE_CONFLICTS_SQL = _with(
    "SELECT reference_id, column_name, count(DISTINCT value) AS distinct_values FROM ("
    + " UNION ALL ".join(
        f"SELECT reference_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM staged"
        for c in CONFLICT_COLUMNS
    )
    + ") WHERE value IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2",
    staged=_STAGED,
)

# The twenty keys with the most staged records.
HOT_KEY_REPORT_SQL = _with(
    "SELECT reference_id, count(*) AS rows, count(*) / (SELECT count(*) FROM staged) AS share "
    "FROM staged GROUP BY reference_id ORDER BY rows DESC, reference_id LIMIT 20",
    staged=_STAGED,
)

# Keys differing only by surrounding white space.
REFERENCE_ID_VARIANTS_SQL = (
    "SELECT trimmed_id, list_sort(list(DISTINCT reference_id)) AS variants, count(*) AS rows FROM ("
    r"SELECT reference_id, regexp_replace(reference_id, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g') AS trimmed_id "
    "FROM sale_rows WHERE reference_id IS NOT NULL AND reference_id <> '') "
    "GROUP BY trimmed_id HAVING count(DISTINCT reference_id) >= 2"
)

# Agent names equal after trimming, NFC and lower-casing.
AGENT_NAME_VARIANTS_SQL = _with(
    "SELECT name_key, list_sort(list(DISTINCT sales_agent_name)) AS variants, count(*) AS rows FROM ("
    r"SELECT sales_agent_name, lower(nfc_normalize(regexp_replace(sales_agent_name, '^[\s\pZ\x{85}\x{0B}]+|[\s\pZ\x{85}\x{0B}]+$', '', 'g'))) AS name_key "
    "FROM staged) GROUP BY name_key HAVING count(DISTINCT sales_agent_name) >= 2",
    staged=_STAGED,
)

# Sales whose original amount is not total plus discount.
AMOUNT_CONSISTENCY_CHECK_SQL = _with(
    "SELECT reference_id, original_amount, total_amount, discount_amount, "
    "CAST(original_amount - total_amount - discount_amount AS DECIMAL(22,4)) AS gap FROM fact "
    "WHERE original_amount IS NOT NULL AND total_amount IS NOT NULL AND discount_amount IS NOT NULL "
    "AND original_amount <> total_amount + discount_amount",
    **_F,
)

# Sales returned before ordered or ending before they start.
SALE_DATE_ANOMALIES_SQL = _with(
    "SELECT reference_id, coalesce(return_ts_kyiv < order_ts_kyiv, false) AS return_before_order, "
    "coalesce(subscription_end_ts_kyiv < subscription_start_ts_kyiv, false) AS end_before_start FROM fact "
    "WHERE coalesce(return_ts_kyiv < order_ts_kyiv, false) OR coalesce(subscription_end_ts_kyiv < subscription_start_ts_kyiv, false)",
    **_F,
)

# The ten most frequent unparsed trimmed values per date column.
UNPARSED_DATE_VALUES_TOP_SQL = (
    "SELECT column_name, value, rows, CAST(rank AS INTEGER) AS rank FROM ("
    "SELECT column_name, value, rows, row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS rank FROM ("
    "SELECT column_name, trim(raw_value, ' ') AS value, count(*) AS rows FROM ("
    + parsing._date_cells_sql("WHERE reference_id IS NOT NULL AND reference_id <> ''")
    + ") WHERE trim(raw_value, ' ') <> '' AND ts IS NULL GROUP BY 1, 2)) WHERE rank <= 10"
)

# Staged records per whole days from the order instant to the export.
ORDER_EXPORT_LAG_HISTOGRAM_SQL = _with(
    "SELECT CAST(floor(date_diff('second', timezone('UTC', s.order_ts_kyiv AT TIME ZONE 'Europe/Kyiv'), "
    "CAST(f.exported_at AS TIMESTAMP)) / 86400) AS INTEGER) AS lag_days, count(*) AS rows "
    "FROM staged s JOIN export_files f USING (file_id) WHERE s.order_ts_kyiv IS NOT NULL GROUP BY 1",
    staged=_STAGED,
)
