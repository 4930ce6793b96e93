"""Checks of delivered export files: completeness against their manifests, and late orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.history import with_earlier_max
from salesmart.operators.sales import with_ctes
from salesmart.operators.staging import STAGED_SALES_SQL

LATENESS_DAYS = 30


def delivery_completeness(files: DataFrame, manifests: DataFrame, rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: records declared by its sender, records delivered, and what that says about the delivery.

    Reloaded copies of a record count once; text lines count whether or not they parse.
    """
    split = rows.select("file_id", "line_no").distinct().groupBy("file_id").agg(F.count("line_no").alias("_rows"))
    filled = lines.filter((F.col("line_no") > 1) & ~F.col("line").isin("", "\r"))
    text = filled.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"))
    listed = files.join(split, "file_id", "left").join(text, "file_id", "left")
    delivered = F.coalesce(F.when(F.col("layout") == "rows", F.col("_rows")).otherwise(F.col("_lines")), F.lit(0).cast("long"))
    found = listed.select("file_id", delivered.alias("delivered_records")).join(
        manifests.select("file_id", F.col("record_count").alias("declared_records")), "file_id", "full"
    )
    status = (
        F.when(F.col("delivered_records").isNull(), "missing")
        .when(F.col("declared_records").isNull(), "undeclared")
        .when(F.col("delivered_records") < F.col("declared_records"), "truncated")
        .when(F.col("delivered_records") > F.col("declared_records"), "excess")
        .otherwise("complete")
    )
    return found.select("file_id", "declared_records", "delivered_records", status.alias("status"))


def daily_orders_by_lateness(staged: DataFrame, files: DataFrame, days: int = LATENESS_DAYS) -> DataFrame:
    """Per order day: records in time, and records more than ``days`` behind the newest order of earlier files.

    This is what the stream of daily orders must end with once all files have arrived.
    """
    orders = staged.filter("order_ts_kyiv IS NOT NULL").groupBy("file_id", "order_ts_kyiv").count()
    newest = orders.groupBy("file_id").agg(F.max("order_ts_kyiv").alias("newest")).join(files.select("file_id", "exported_at"), "file_id")
    limit = F.col("before_newest") - F.make_dt_interval(F.lit(days))
    limits = with_earlier_max(newest, [], ["exported_at", "file_id"], ["newest"]).select("file_id", limit.alias("limit"))
    late = F.coalesce(F.col("order_ts_kyiv") < F.col("limit"), F.lit(False))
    count = lambda wanted: F.sum(F.when(wanted, F.col("count")).otherwise(0))
    return orders.join(limits, "file_id").groupBy(F.col("order_ts_kyiv").cast("date").alias("order_day")).agg(
        count(~late).alias("accepted_rows"), count(late).alias("late_rows")
    )


# Declared against delivered records of each file.
DELIVERY_COMPLETENESS_SQL = """
SELECT file_id, m.record_count AS declared_records, d.n AS delivered_records,
  CASE WHEN d.n IS NULL THEN 'missing' WHEN m.record_count IS NULL THEN 'undeclared'
       WHEN d.n < m.record_count THEN 'truncated' WHEN d.n > m.record_count THEN 'excess' ELSE 'complete' END AS status
FROM export_manifests m FULL JOIN (
  SELECT file_id, CASE layout
    WHEN 'rows' THEN (SELECT count(DISTINCT line_no) FROM sale_rows r WHERE r.file_id = f.file_id)
    ELSE (SELECT count(*) FROM export_lines l WHERE l.file_id = f.file_id AND line_no > 1 AND regexp_replace(line, '\\r$', '') <> '')
  END AS n FROM export_files f) d USING (file_id)
"""

# Orders per day, judged against the newest order of all earlier files.
DAILY_ORDERS_BY_LATENESS_SQL = with_ctes(
    "SELECT CAST(order_ts_kyiv AS DATE) AS order_day, count(*) FILTER (coalesce(order_ts_kyiv >= seen - INTERVAL 30 DAY, true)) AS accepted_rows, "
    "count(*) FILTER (order_ts_kyiv < seen - INTERVAL 30 DAY) AS late_rows "
    "FROM staged JOIN marks USING (file_id) WHERE order_ts_kyiv IS NOT NULL GROUP BY 1",
    staged=STAGED_SALES_SQL,
    marks="SELECT file_id, max(newest) OVER (ORDER BY exported_at, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen "
    "FROM export_files LEFT JOIN (SELECT file_id, max(order_ts_kyiv) AS newest FROM staged GROUP BY 1) USING (file_id)",
)
