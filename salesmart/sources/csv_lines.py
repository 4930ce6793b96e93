"""Sales exports delivered as raw CSV text lines, parsed with Spark expressions.

Input rows are ``(file_id, line_no, line)``. Line 1 of a file is its
header; fields are separated by ';' and a field starting with '"' is quoted
('""' inside stands for one '"'). Header fields name the 21 export columns
in any order, and every data field is bound to the column its header
position names.

Tokenising is one ``regexp_extract_all`` per line plus a higher-order
``transform`` to unquote, so parsing stays in the JVM. Each file's header is
reduced to 21 positions and joined back by ``file_id``; the header table has
one row per file, far smaller than the lines.

Rejected lines are kept, with a reason, by :func:`rejected_lines`:

* ``bad_quoting``: an unterminated quote or text after a closing quote;
* ``field_count``: a field count other than the header's;
* ``bad_header``: the file's header does not name the 21 columns exactly once;
* ``no_header``: the file has no line 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schema import EXPORT_HEADER, RAW_COLUMNS

SEPARATOR = ";"
BOM = "\ufeff"

# Possessive repeats don't backtrack, so the length of a field or line is no limit.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED = r'[^";][^;]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED}|)"
# A whole line of well-formed fields.
_LINE_PATTERN = f"^{_FIELD}(?:;{_FIELD})*+\\z"
# One field with the ';' before it; the line is prefixed with ';' so every match is non-empty.
_TOKEN_PATTERN = f';({_QUOTED}|[^;]*)'

REASON_QUOTING = "bad_quoting"
REASON_FIELD_COUNT = "field_count"
REASON_HEADER = "bad_header"
REASON_NO_HEADER = "no_header"


def strip_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def well_formed(line: Column) -> Column:
    return line.rlike(_LINE_PATTERN)


def split_fields(line: Column) -> Column:
    """Fields of a well-formed line, unquoted; empty fields are NULL."""
    tokens = F.regexp_extract_all(F.concat(F.lit(SEPARATOR), line), F.lit(_TOKEN_PATTERN), 1)

    def unquote(tok: Column) -> Column:
        inner = F.substr(tok, F.lit(2), F.length(tok) - 2)
        value = F.when(tok.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(tok)
        return F.nullif(value, F.lit(""))

    return F.transform(tokens, unquote)


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file: whether its header names the 21 columns exactly once, and where each one is.

    Reads only line 1 of each file, so it can run on any slice of lines
    that holds the headers (all lines, or just newly arrived ones).
    """
    header = lines.filter(F.col("line_no") == 1).select(
        "file_id",
        F.regexp_replace(strip_line(F.col("line")), f"^{BOM}", "").alias("text"),
    )
    fields = split_fields(F.col("text"))
    header = header.select(
        "file_id",
        F.when(well_formed(F.col("text")), fields).alias("names"),
    )
    positions = [
        F.array_position(F.col("names"), name).cast("int").alias(f"__pos_{raw}")
        for name, raw in zip(EXPORT_HEADER, RAW_COLUMNS)
    ]
    expected = F.array_sort(F.array(*[F.lit(n) for n in EXPORT_HEADER]))
    valid = F.coalesce(F.array_sort(F.col("names")) == expected, F.lit(False))
    return header.select(
        "file_id", valid.alias("__header_ok"), F.size("names").alias("__width"), *positions
    )


def _classified(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines with their fields, the file's header positions and a rejection reason (or NULL).

    ``headers`` (from :func:`header_positions`) defaults to the headers among ``lines``.
    """
    data = lines.filter(F.col("line_no") > 1).select(
        "file_id", "line_no", "line", strip_line(F.col("line")).alias("text")
    ).filter(F.col("text") != "")
    data = data.select(
        "file_id",
        "line_no",
        "line",
        F.when(well_formed(F.col("text")), split_fields(F.col("text"))).alias("__fields"),
    )
    headers = header_positions(lines) if headers is None else headers
    joined = data.join(headers, "file_id", "left")
    reason = (
        F.when(F.col("__header_ok").isNull(), F.lit(REASON_NO_HEADER))
        .when(~F.col("__header_ok"), F.lit(REASON_HEADER))
        .when(F.col("__fields").isNull(), F.lit(REASON_QUOTING))
        .when(F.size("__fields") != F.col("__width"), F.lit(REASON_FIELD_COUNT))
    )
    return joined.withColumn("reason", reason)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """One all-text record per accepted data line: ``file_id, line_no`` and the 21 raw columns."""
    return parse_with_quarantine(lines)[0]


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: every data line that was not loaded, with ``file_id, line_no, line, reason``."""
    return (
        _classified(lines)
        .filter(F.col("reason").isNotNull())
        .select("file_id", "line_no", "line", "reason")
    )


def parse_with_quarantine(
    lines: DataFrame, headers: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Accepted records and rejected lines from one classification of the lines."""
    classified = _classified(lines, headers)
    ok = classified.filter(F.col("reason").isNull()).select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.col("line_no").cast("int").alias("line_no"),
        *[
            F.try_element_at(F.col("__fields"), F.col(f"__pos_{raw}")).alias(raw)
            for raw in RAW_COLUMNS
        ],
    )
    bad = classified.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")
    return ok, bad


def line_audit(lines: DataFrame) -> DataFrame:
    """Per file of text lines: ``data_rows`` (non-empty lines after the header),
    ``rejected_lines`` and ``keyless_rows`` (loaded records without a key)."""
    classified = _classified(lines)
    key = F.try_element_at(F.col("__fields"), F.col("__pos_reference_id"))
    loaded = F.col("reason").isNull()
    return classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(~loaded).alias("rejected_lines"),
        F.count_if(loaded & (key.isNull() | (key == ""))).alias("keyless_rows"),
    )
