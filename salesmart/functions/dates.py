"""Date text recognition and parsing for exports written in many styles.

A raw date cell is first trimmed of ASCII spaces and given a *shape*: the
first whole-text pattern it matches. Shapes are checked in this order:

=============  ======================================================  ==============
shape          pattern (``\\d`` ASCII digit, ``\\s`` ASCII white space)  meaning
=============  ======================================================  ==============
ru             starts with a Russian month stem (order date only)      Kyiv wall time
iso_offset     ``YYYY-MM-DD[ T]HH:MM[:SS]±HH[:MM]``                      instant, shown in Kyiv
iso_local      ``YYYY-MM-DD[\\s+HH:MM[:SS]]``                             as written
iso_z          ``YYYY-MM-DDTHH:MM[:SS]Z``                                 Z dropped, as written
us_seconds     ``M/D/YYYY\\s+h:mm:ss\\s?(AM|PM)``                          12-hour clock
us_minutes     ``M/D/YYYY\\s+h:mm\\s?(AM|PM)``                             12-hour clock
us_date        ``M/D/YYYY``                                              midnight
eu             ``DD.MM.YYYY[\\s+HH:MM[:SS]]``                             24-hour clock
=============  ======================================================  ==============

A cell of a known shape whose date or time does not exist (February 30,
hour 24, hour 13 on a 12-hour clock) is *malformed*; a cell of no shape is
*unmatched*. Both parse to NULL.

Parsing rewrites a cell of a known shape as ``YYYY-M-D h:mm[:ss]`` with one
regular expression and casts that text. AM, PM and the offset then shift the
time. All work runs as JVM expressions without Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schema import KYIV, UTC

EMPTY = "empty"
UNMATCHED = "unmatched"
RU = "ru"

# Whole-text patterns of the shapes, in matching order after the Russian one.
SHAPE_PATTERNS = {
    "iso_offset": r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?[+-]\d{2}(:\d{2})?\z",
    "iso_local": r"^\d{4}-\d{2}-\d{2}(\s+\d{2}:\d{2}(:\d{2})?)?\z",
    "iso_z": r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?Z\z",
    "us_seconds": r"^\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{2}:\d{2}\s?(AM|PM)\z",
    "us_minutes": r"^\d{1,2}/\d{1,2}/\d{4}\s+\d{1,2}:\d{2}\s?(AM|PM)\z",
    "us_date": r"^\d{1,2}/\d{1,2}/\d{4}\z",
    "eu": r"^\d{2}\.\d{2}\.\d{4}(\s+\d{2}:\d{2}(:\d{2})?)?\z",
}
ISO_SHAPES = ["iso_offset", "iso_local", "iso_z"]
US_SHAPES = ["us_seconds", "us_minutes", "us_date"]
EU_SHAPES = ["eu"]
ALL_SHAPES = [RU] + ISO_SHAPES + US_SHAPES + EU_SHAPES

# Russian month names, nominative and genitive, with their month numbers.
RUSSIAN_MONTHS = {
    "январь": 1, "января": 1,
    "февраль": 2, "февраля": 2,
    "март": 3, "марта": 3,
    "апрель": 4, "апреля": 4,
    "май": 5, "мая": 5,
    "июнь": 6, "июня": 6,
    "июль": 7, "июля": 7,
    "август": 8, "августа": 8,
    "сентябрь": 9, "сентября": 9,
    "октябрь": 10, "октября": 10,
    "ноябрь": 11, "ноября": 11,
    "декабрь": 12, "декабря": 12,
}
# A lower-cased value starting with one of these stems is written in Russian.
RUSSIAN_STEM_PATTERN = (
    "^(январ|феврал|март|апрел|май|мая|июн|июл|август|сентябр|октябр|ноябр|декабр)"
)


def _raw(pattern: str) -> str:
    """A Spark SQL raw string literal holding a regular expression."""
    assert "'" not in pattern
    return f"r'{pattern}'"


def _in(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing ASCII spaces only; tabs and other white space stay."""
    return F.trim(c)


# The expressions below are generated as Spark SQL text and handed to the JVM
# in one call each: building them from Column objects costs a round trip per
# operator, which dominated planning for the five date columns.


def date_shape_sql(t: str, russian: bool = False) -> str:
    """SQL for the shape name of the trimmed text ``t`` (see the module table).

    Each family of patterns needs one fixed character (ISO a '-' fifth, US a
    '/', European a '.' third), which is tested first so a cell meets only
    the few regular expressions of its own family.
    """

    def family(names: list[str]) -> str:
        whens = " ".join(f"WHEN {t} RLIKE {_raw(SHAPE_PATTERNS[n])} THEN '{n}'" for n in names)
        return f"CASE {whens} ELSE '{UNMATCHED}' END"

    ru = f"WHEN lower({t}) RLIKE {_raw(RUSSIAN_STEM_PATTERN)} THEN '{RU}' " if russian else ""
    return (
        f"CASE WHEN {t} IS NULL OR {t} = '' THEN '{EMPTY}' {ru}"
        f"WHEN substring({t}, 5, 1) = '-' THEN {family(ISO_SHAPES)} "
        f"WHEN instr({t}, '/') > 0 THEN {family(US_SHAPES)} "
        f"WHEN substring({t}, 3, 1) = '.' THEN {family(EU_SHAPES)} "
        f"ELSE '{UNMATCHED}' END"
    )


# Texts of a known shape, but Russian ones, as written after a '#', and what makes ``YYYY-M-D h:mm[:ss]`` of them.
_TIME = r"\d{2}:\d{2}(?::\d{2})?"
_WALL_REWRITES = {
    "iso": (rf"^#(\d{{4}}-\d{{2}}-\d{{2}})(?:\s+({_TIME})|T({_TIME})Z|[ T]({_TIME})[+-]\d{{2}}(?::\d{{2}})?)?\z", "$1 $2$3$4"),
    "us": (r"^#(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}:\d{2}(?::\d{2})?)\s?[AP]M)?\z", "$3-$1-$2 $4"),
    "eu": (rf"^#(\d{{2}})\.(\d{{2}})\.(\d{{4}})(?:\s+({_TIME}))?\z", "$3-$2-$1 $4"),
    # The one valid Russian layout: month word, day, year, then an optional 12-hour time.
    RU: (r"^#([а-яё]+) (\d{1,2}), (\d{4})(?:, (\d{1,2}:\d{2}(?::\d{2})?)(?: *[ap]m)?)?\z", "$3-$1-$2 $4"),
}


def _rewrite_sql(t: str, family: str) -> str:
    """SQL that rewrites ``t``; a text of no shape keeps its '#', which no cast accepts."""
    pattern, wall = _WALL_REWRITES[family]
    return f"regexp_replace(concat('#', {t}), {_raw(pattern)}, '{wall}')"


def wall_sql(t: str) -> str:
    """SQL for the time that the trimmed text ``t`` shows, without AM, PM and offset; NULL if it has no shape or doesn't exist."""
    return (
        f"TRY_CAST(CASE WHEN substring({t}, 5, 1) = '-' THEN {_rewrite_sql(t, 'iso')} "
        f"WHEN instr({t}, '/') > 0 THEN {_rewrite_sql(t, 'us')} "
        f"WHEN substring({t}, 3, 1) = '.' THEN {_rewrite_sql(t, 'eu')} END AS TIMESTAMP_NTZ)"
    )


def russian_wall_sql(t: str) -> str:
    """:func:`wall_sql` for dates with a Russian month name."""
    low = f"lower({t})"
    month = f"substring_index({low}, ' ', 1)"
    months = ", ".join(f"'{name}', '{num}'" for name, num in RUSSIAN_MONTHS.items())
    return (
        f"TRY_CAST(CASE WHEN ascii({t}) > 127 THEN "
        f"replace({_rewrite_sql(low, RU)}, {month}, try_element_at(map({months}), {month})) END AS TIMESTAMP_NTZ)"
    )


def _clock_12_sql(wall: str, pm: str) -> str:
    """SQL for ``wall`` read on a 12-hour clock; NULL for hours outside 1-12."""
    return (
        f"CASE WHEN hour({wall}) BETWEEN 1 AND 12 THEN "
        f"timestampadd(HOUR, CASE WHEN {pm} THEN 12 ELSE 0 END - CASE WHEN hour({wall}) = 12 THEN 12 ELSE 0 END, {wall}) END"
    )


def timestamp_sql(t: str, wall: str) -> str:
    """SQL for the Kyiv wall-clock ``timestamp_ntz`` of the trimmed text ``t``, which shows the time ``wall``."""
    offset = f"substring({t}, CASE WHEN substring({t}, 17, 1) = ':' THEN 20 ELSE 17 END)"
    # Of an offset without minutes, the '0' remains.
    hours, minutes = f"TRY_CAST(substring({offset}, 2, 2) AS INT)", f"TRY_CAST(concat('0', substring({offset}, 5, 2)) AS INT)"
    east = f"CASE WHEN {hours} <= 18 AND {minutes} <= 59 THEN ({hours} * 60 + {minutes}) * CASE WHEN left({offset}, 1) = '-' THEN -1 ELSE 1 END END"
    return (
        f"CASE WHEN {wall} IS NULL THEN NULL "
        f"WHEN endswith({t}, 'M') THEN {_clock_12_sql(wall, f'endswith({t}, {chr(39)}PM{chr(39)})')} "
        f"WHEN left({offset}, 1) IN ('+', '-') THEN convert_timezone('{UTC}', '{KYIV}', timestampadd(MINUTE, -({east}), {wall})) "
        f"ELSE {wall} END"
    )


def russian_timestamp_sql(t: str, wall: str) -> str:
    """:func:`timestamp_sql` for dates with a Russian month name. Times without AM or PM are before noon."""
    return f"CASE WHEN instr({t}, ':') > 0 THEN {_clock_12_sql(wall, f'endswith(lower({t}), {chr(39)}pm{chr(39)})')} ELSE {wall} END"


def date_shape(trimmed: str, russian: bool = False) -> Column:
    """Shape of the trimmed date text in column ``trimmed``."""
    return F.expr(date_shape_sql(f"`{trimmed}`", russian))


def is_known_shape(shape: Column) -> Column:
    return shape.isin(ALL_SHAPES)


def parse_date(raw: str, russian: bool = False) -> tuple[Column, Column, Column]:
    """Trim, classify and parse the raw date text in column ``raw``.

    Returns ``(shape, ts, malformed)`` where ``malformed`` is true for a
    recognised shape whose value does not exist.
    """
    t = f"trim(`{raw}`)"
    shape_col, ts_col = F.expr(date_shape_sql(t, russian)), F.expr(timestamp_sql(t, wall_sql(t)))
    if russian:
        ts_col = F.coalesce(ts_col, F.expr(russian_timestamp_sql(t, russian_wall_sql(t))))
    return shape_col, ts_col, is_known_shape(shape_col) & ts_col.isNull()


def with_parsed_dates(df: DataFrame, columns: dict[str, str], russian: set[str] = frozenset(),
                      shape_prefix: str = "_shape_") -> DataFrame:
    """Add a parsed Kyiv timestamp and a shape column for each raw date column.

    ``columns`` maps raw column to output column; ``russian`` names the raw
    columns that may hold Russian month names. Times don't depend on the
    shapes, so these cost nothing where nobody reads them. All cells of a
    record are parsed by the same expression: with one for each column, the
    code would be too long to be compiled.
    """
    keep = df.columns
    t = {c: f"__t_{c}" for c in columns}
    out = df.select("*", *[F.trim(F.col(c)).alias(t[c]) for c in columns])

    def times(cells: list[str], wall: Callable[[str], str], time: Callable[[str, str], str]) -> Column:
        walls = f"transform(array({', '.join(f'`{t[c]}`' for c in cells)}), t -> named_struct('t', t, 'wall', {wall('t')}))"
        return F.expr(f"transform({walls}, c -> {time('c.t', 'c.wall')})")

    named = [c for c in columns if c in russian]
    parsed = [times(list(columns), wall_sql, timestamp_sql).alias("__times")]
    if named:
        parsed.append(times(named, russian_wall_sql, russian_timestamp_sql).alias("__named_times"))
    out = out.select("*", *parsed)
    found = {c: F.col("__times")[at] for at, c in enumerate(columns)}
    found |= {c: F.coalesce(found[c], F.col("__named_times")[at]) for at, c in enumerate(named)}
    shapes = [date_shape(t[c], c in russian).alias(shape_prefix + c) for c in columns]
    return out.select(*keep, *shapes, *[found[c].alias(target) for c, target in columns.items()])


def parse_plain_timestamp(raw: Column) -> tuple[Column, Column]:
    """Strict ISO timestamp reader: ``YYYY-MM-DD[( |T)HH:MM[:SS[.ffffff]]]``, no zone.

    Surrounding ASCII spaces are dropped first. Returns ``(ts, malformed)``;
    NULL or empty input gives ``(NULL, false)``.
    """
    text = F.nullif(raw, F.lit(""))
    trimmed = F.trim(text)
    pattern = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?\z"
    shaped = trimmed.rlike(pattern)
    digits = F.regexp_extract_all(trimmed, F.lit(r"(\d+)"), 1)

    def d(i: int) -> Column:
        return F.try_element_at(digits, F.lit(i)).cast("int")

    fraction = F.try_element_at(digits, F.lit(7))
    seconds = F.coalesce(d(6), F.lit(0)).cast("decimal(8,6)") + F.coalesce(
        F.concat(F.lit("0."), fraction).cast("decimal(8,6)"), F.lit(0).cast("decimal(8,6)")
    )
    ts = F.when(
        shaped & (F.coalesce(d(6), F.lit(0)) <= 59),
        F.try_make_timestamp_ntz(
            d(1), d(2), d(3), F.coalesce(d(4), F.lit(0)), F.coalesce(d(5), F.lit(0)), seconds
        ),
    )
    malformed = text.isNotNull() & ts.isNull()
    return ts, malformed


def month_start(*cols: Column) -> Column:
    """First day, 00:00, of the month of the first non-NULL timestamp, as ``timestamp_ntz``."""
    return F.trunc(F.coalesce(*cols).cast("date"), "month").cast("timestamp_ntz")
