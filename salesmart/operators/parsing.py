"""Per-column views of the raw cleaners: what each raw cell of a kind parses to.

These jobs audit one cleaner at a time over every raw record. Records are
projected first and deduplicated on their source position
(``file_id, line_no``), so reloaded copies of a line appear once and the
shuffle carries only the projected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import cleaning, dates
from salesmart.operators import staging
from salesmart.schema import (
    DATE_COLUMNS,
    FLAG_COLUMNS,
    INTEGER_COLUMNS,
    MONEY_COLUMNS,
    RECORD_KEY,
    RUSSIAN_DATE_COLUMNS,
    TEXT_COLUMNS,
    UPPER_TEXT_COLUMNS,
)


def _per_line(df: DataFrame, *keys: str) -> DataFrame:
    return df.dropDuplicates(list(RECORD_KEY) + list(keys))


def _count_true(flags: list) -> F.Column:
    total = F.lit(0)
    for f in flags:
        total = total + f.cast("int")
    return total.cast("int")


def money_columns(raw: DataFrame) -> DataFrame:
    """The five amounts as exact decimals, with the number of malformed cells per line."""
    values, bad = [], []
    for raw_col, staged in MONEY_COLUMNS.items():
        v, b = cleaning.money(F.col(raw_col))
        values.append(v.alias(staged))
        bad.append(b)
    return _per_line(
        raw.select(*RECORD_KEY, *values, _count_true(bad).alias("malformed_cells"))
    )


def money_any_space(raw: DataFrame) -> DataFrame:
    """Each raw amount read with every white-space character removed, one row per cell."""
    cells = []
    for raw_col in MONEY_COLUMNS:
        v, b = cleaning.money_any_space(F.col(raw_col))
        cells.append(
            F.struct(F.lit(raw_col).alias("column_name"), v.alias("amount"), b.alias("malformed"))
        )
    return _per_line(raw.select(*RECORD_KEY, F.inline(F.array(*cells))), "column_name")


def integer_columns(raw: DataFrame) -> DataFrame:
    """Subscription length and rebill count as integers, with the malformed cells per line."""
    values, bad = [], []
    for raw_col, staged in INTEGER_COLUMNS.items():
        v, b = cleaning.integer(F.col(raw_col))
        values.append(v.alias(staged))
        bad.append(b)
    return _per_line(
        raw.select(*RECORD_KEY, *values, _count_true(bad).alias("malformed_cells"))
    )


def flag_columns(raw: DataFrame) -> DataFrame:
    """Chargeback and refund flags as booleans."""
    return _per_line(
        raw.select(
            *RECORD_KEY, *[cleaning.flag(F.col(r)).alias(s) for r, s in FLAG_COLUMNS.items()]
        )
    )


def text_columns(raw: DataFrame) -> DataFrame:
    """The six descriptive columns with blanks filled and the source upper-cased."""
    cols = []
    for raw_col, staged in TEXT_COLUMNS.items():
        if raw_col in UPPER_TEXT_COLUMNS:
            cols.append(cleaning.normalize_category(F.col(raw_col)).alias(staged))
        else:
            cols.append(cleaning.fill_blank(F.col(raw_col)).alias(staged))
    return _per_line(raw.select(*RECORD_KEY, *cols))


def date_cells(raw: DataFrame, russian: bool = True) -> DataFrame:
    """One row per record and raw date column: ``column_name, raw_value, shape, ts, malformed``."""
    parsed = dates.with_parsed_dates(
        raw.select(*RECORD_KEY, "reference_id", *DATE_COLUMNS),
        {c: f"__ts_{c}" for c in DATE_COLUMNS},
        russian=set(RUSSIAN_DATE_COLUMNS) if russian else set(),
        shape_prefix="__shape_",
    )
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("raw_value"),
            F.col(f"__shape_{c}").alias("shape"),
            F.col(f"__ts_{c}").alias("ts"),
            (dates.is_known_shape(F.col(f"__shape_{c}")) & F.col(f"__ts_{c}").isNull()).alias(
                "malformed"
            ),
        )
        for c in DATE_COLUMNS
    ]
    return parsed.select(*RECORD_KEY, "reference_id", F.inline(F.array(*cells)))


def dates_of_shapes(raw: DataFrame, shapes: list[str]) -> DataFrame:
    """Date cells whose shape is one of ``shapes``: ``file_id, line_no, column_name, shape, ts, malformed``."""
    cells = date_cells(raw).filter(F.col("shape").isin(shapes))
    return _per_line(
        cells.select(*RECORD_KEY, "column_name", "shape", "ts", "malformed"), "column_name"
    )


def russian_order_dates(raw: DataFrame) -> DataFrame:
    return dates_of_shapes(raw, [dates.RU])


def iso_dates(raw: DataFrame) -> DataFrame:
    return dates_of_shapes(raw, dates.ISO_SHAPES)


def us_dates(raw: DataFrame) -> DataFrame:
    return dates_of_shapes(raw, dates.US_SHAPES)


def eu_dates(raw: DataFrame) -> DataFrame:
    return dates_of_shapes(raw, dates.EU_SHAPES)


def plain_timestamps(raw: DataFrame) -> DataFrame:
    """Every non-empty date cell read as a plain ISO timestamp (no zone, no other style)."""
    cells = []
    for c in DATE_COLUMNS:
        ts, bad = dates.parse_plain_timestamp(F.col(c))
        cells.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw"),
                ts.alias("ts"),
                bad.alias("malformed"),
            )
        )
    out = raw.select(*RECORD_KEY, F.inline(F.array(*cells))).filter(
        F.col("raw").isNotNull() & (F.col("raw") != "")
    )
    return _per_line(out.select(*RECORD_KEY, "column_name", "ts", "malformed"), "column_name")


def date_shape_profile(raw: DataFrame) -> DataFrame:
    """Cells per (raw date column, shape) over every record, keyless and repeated ones included."""
    cols = {
        c: F.expr(dates.date_shape_sql(f"trim(`{c}`)", russian=c in RUSSIAN_DATE_COLUMNS))
        for c in DATE_COLUMNS
    }
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), s.alias("shape")) for c, s in cols.items()]
    )
    return (
        raw.select(F.inline(cells))
        .groupBy("column_name", "shape")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def validate_raw_values(raw: DataFrame, on_error: str = staging.ON_ERROR_NULL) -> DataFrame:
    """Per typed raw column: empty, malformed and unrecognised cells of keyed records.

    With ``on_error='raise'`` the job fails when any cell is malformed.
    """
    flagged = staging.flag_records(raw)
    cells = staging.unpivot_cells(flagged, staging.TYPED_RAW_COLUMNS, "shape", "parsed")
    is_date = F.col("column_name").isin(list(DATE_COLUMNS))
    is_flag = F.col("column_name").isin(list(FLAG_COLUMNS))
    empty = F.when(is_date, F.col("shape") == dates.EMPTY).otherwise(
        F.col("raw_value").isNull() | (F.col("raw_value") == "")
    )
    unrecognised = (
        ~empty
        & ~F.col("malformed")
        & (is_date | is_flag)
        & ~F.col("parsed")
    )
    out = cells.groupBy("column_name").agg(
        F.count_if(empty).alias("empty_cells"),
        F.count_if(F.col("malformed")).alias("malformed_cells"),
        F.count_if(unrecognised).alias("unrecognised_cells"),
    )
    if on_error == staging.ON_ERROR_RAISE:
        out = out.withColumn(
            "malformed_cells",
            F.when(
                F.col("malformed_cells") > 0,
                F.raise_error(
                    F.concat(
                        F.lit("malformed cells in "),
                        F.col("column_name"),
                        F.lit(": "),
                        F.col("malformed_cells").cast("string"),
                    )
                ).cast("bigint"),
            ).otherwise(F.col("malformed_cells")),
        )
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over ``sale_rows``.
# ---------------------------------------------------------------------------


def _date_cells_sql(where: str = "") -> str:
    parts = []
    for c in DATE_COLUMNS:
        ru = c in RUSSIAN_DATE_COLUMNS
        parts.append(
            f"SELECT file_id, line_no, reference_id, '{c}' AS column_name, {c} AS raw_value, "
            f"{staging.sql_date_shape(c, ru)} AS shape, {staging.sql_date_value(c, ru)} AS ts FROM sale_rows {where}"
        )
    return " UNION ALL ".join(parts)


def _shapes_sql(shapes: list[str]) -> str:
    names = ", ".join(f"'{s}'" for s in shapes)
    return (
        "SELECT DISTINCT file_id, line_no, column_name, shape, ts, ts IS NULL AS malformed "
        f"FROM ({_date_cells_sql()}) WHERE shape IN ({names})"
    )


# The five amounts as decimals with malformed cells per line.
MONEY_COLUMNS_SQL = (
    "SELECT DISTINCT file_id, line_no, "
    + ", ".join(f"{staging.sql_money(r)} AS {s}" for r, s in MONEY_COLUMNS.items())
    + ", CAST("
    + " + ".join(f"CAST({staging.sql_money_bad(r)} AS INTEGER)" for r in MONEY_COLUMNS)
    + " AS INTEGER) AS malformed_cells FROM sale_rows"
)

# Each amount with every white-space character removed.
MONEY_ANY_SPACE_SQL = " UNION ".join(
    f"SELECT DISTINCT file_id, line_no, '{r}' AS column_name, {staging.sql_money(r, True)} AS amount, "
    f"{staging.sql_money_bad(r, True)} AS malformed FROM sale_rows"
    for r in MONEY_COLUMNS
)

# Subscription length and rebill count as integers.
INTEGER_COLUMNS_SQL = (
    "SELECT DISTINCT file_id, line_no, "
    + ", ".join(f"{staging.sql_integer(r)} AS {s}" for r, s in INTEGER_COLUMNS.items())
    + ", CAST("
    + " + ".join(f"CAST({staging.sql_integer_bad(r)} AS INTEGER)" for r in INTEGER_COLUMNS)
    + " AS INTEGER) AS malformed_cells FROM sale_rows"
)

# Chargeback and refund flags.
FLAG_COLUMNS_SQL = (
    "SELECT DISTINCT file_id, line_no, "
    + ", ".join(f"{staging.sql_flag(r)} AS {s}" for r, s in FLAG_COLUMNS.items())
    + " FROM sale_rows"
)

# Descriptive text columns with blanks filled.
TEXT_COLUMNS_SQL = (
    "SELECT DISTINCT file_id, line_no, "
    + ", ".join(
        (f"upper(coalesce(nullif({r}, ''), 'N/A'))" if r in UPPER_TEXT_COLUMNS else f"coalesce(nullif({r}, ''), 'N/A')")
        + f" AS {s}"
        for r, s in TEXT_COLUMNS.items()
    )
    + " FROM sale_rows"
)

# Date cells per recognised style.
RUSSIAN_ORDER_DATES_SQL = _shapes_sql([dates.RU])
ISO_DATES_SQL = _shapes_sql(dates.ISO_SHAPES)
US_DATES_SQL = _shapes_sql(dates.US_SHAPES)
EU_DATES_SQL = _shapes_sql(dates.EU_SHAPES)

# Every non-empty date cell read as a plain ISO timestamp.
PLAIN_TIMESTAMPS_SQL = " UNION ".join(
    f"SELECT DISTINCT file_id, line_no, '{c}' AS column_name, ts, ts IS NULL AS malformed FROM ("
    f"SELECT file_id, line_no, CASE WHEN regexp_full_match(trim({c}, ' '), "
    r"'\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') "
    f"THEN try_strptime(replace(trim({c}, ' '), 'T', ' '), "
    "['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END AS ts "
    f"FROM sale_rows WHERE {c} IS NOT NULL AND {c} <> '')"
    for c in DATE_COLUMNS
)

# Cells per (date column, shape) over every record.
DATE_SHAPE_PROFILE_SQL = (
    f"SELECT column_name, shape, count(*) AS rows FROM ({_date_cells_sql()}) GROUP BY 1, 2"
)

_KEYED = "WHERE reference_id IS NOT NULL AND reference_id <> ''"


def _typed_cells_sql() -> str:
    parts = []
    for r in MONEY_COLUMNS:
        parts.append(
            f"SELECT file_id, line_no, '{r}' AS column_name, {r} AS raw_value, "
            f"coalesce({r}, '') = '' AS empty, {staging.sql_money_bad(r)} AS malformed, false AS unrecognised "
            f"FROM sale_rows {_KEYED}"
        )
    for r in INTEGER_COLUMNS:
        parts.append(
            f"SELECT file_id, line_no, '{r}', {r}, coalesce({r}, '') = '', {staging.sql_integer_bad(r)}, false "
            f"FROM sale_rows {_KEYED}"
        )
    for r in FLAG_COLUMNS:
        parts.append(
            f"SELECT file_id, line_no, '{r}', {r}, coalesce({r}, '') = '', false, "
            f"coalesce({r}, '') <> '' AND ({staging.sql_flag(r)}) IS NULL FROM sale_rows {_KEYED}"
        )
    parts.append(
        "SELECT file_id, line_no, column_name, raw_value, shape = 'empty', "
        "shape NOT IN ('empty', 'unmatched') AND ts IS NULL, shape = 'unmatched' "
        f"FROM ({_date_cells_sql(_KEYED)})"
    )
    return " UNION ALL ".join(parts)


# Empty, malformed and unrecognised cells per typed column of keyed records.
VALIDATE_RAW_VALUES_SQL = (
    "SELECT column_name, count(*) FILTER (WHERE empty) AS empty_cells, "
    "count(*) FILTER (WHERE malformed) AS malformed_cells, "
    "count(*) FILTER (WHERE unrecognised) AS unrecognised_cells "
    f"FROM ({_typed_cells_sql()}) GROUP BY column_name"
)

# Malformed cells of keyed records.
MALFORMED_CELLS_SQL = (
    "SELECT DISTINCT file_id, line_no, column_name, raw_value "
    f"FROM ({_typed_cells_sql()}) WHERE malformed"
)
