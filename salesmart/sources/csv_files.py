"""Sales exports delivered as CSV files: ``;``-separated, ``"``-quoted, with a header.

Spark splits large files between lines, but a quoted field may span lines, so
a task can't tell alone whether its part begins inside quotes:

1. Every part is read once for both cases: does it end inside quotes, and how
   many records begin in it? The answers, one row per part, are put in order per file.
2. Every part is read again with its true beginning and gives numbered
   records. One that spans parts is joined from its pieces.

So one large file is shared by all workers. The records are then parsed like
lines of text exports. Files may order their columns differently: each file's
own header says where a column is. ``file_id`` is a stable hash of the file
path, ``line_no`` the number of the record in its file, the header being 1.
Empty lines between records don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import materialise
from salesmart.sources import csv_lines

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'  # without its closing quote
# From the start of a field: whole fields up to a quoted one that the line doesn't close.
_OPEN = re.compile(rf'(?:{_QUOTED}"[^;]*+;|[^";][^;]*+;|;)*+{_QUOTED}\Z')
# From within quotes: up to the start of the next field.
_CLOSE = re.compile(r'[^"]*+(?:""[^"]*+)*+"[^;]*+;?')


def ends_in_quotes(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was before it."""
    if '"' not in line:
        return inside
    at = 0
    if inside:
        closed = _CLOSE.match(line)
        if not closed:
            return True
        at = closed.end()
    return _OPEN.match(line, at) is not None


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, file_id, part, line``: the lines of all files; ``part`` is where in its file the part begins that a task reads."""
    lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(path)
    name = F.col("_metadata.file_path")
    return lines.select(name.alias("path"), F.xxhash64(name).alias("file_id"), F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("line"))


PARTS = "path string, file_id bigint, part bigint, open_after_outside boolean, open_after_inside boolean, begun_outside bigint, begun_inside bigint"


def read_parts(lines: DataFrame) -> DataFrame:
    """One row per part: for either beginning, whether it ends inside quotes and how many records begin in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, state, begun = None, [False, True], [0, 0]
        result = lambda: pa.RecordBatch.from_pylist([dict(zip(names, (*part, *state, *begun), strict=True))], schema)
        for batch in batches:
            for *key, line in zip(*(batch[c].to_pylist() for c in ("path", "file_id", "part", "line")), strict=True):
                if key != part:
                    if part:
                        yield result()
                    part, state, begun = key, [False, True], [0, 0]
                filled = line not in ("", "\r")
                begun = [n + (filled and not inside) for n, inside in zip(begun, state, strict=True)]
                # The first line with quotes usually settles the state, whatever it was before.
                first = ends_in_quotes(line, state[0])
                state = [first, first if state[0] == state[1] else ends_in_quotes(line, state[1])]
        if part:
            yield result()

    names = [c.split()[0] for c in PARTS.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64()]
    schema = pa.schema(list(zip(names, types, strict=True)))
    return lines.mapInArrow(run, PARTS)


def beginnings(parts: DataFrame) -> DataFrame:
    """``file_id, part, inside, before``: whether a part begins inside quotes, and the records that begin before it."""

    def run(table: pa.Table) -> pa.Table:
        found, inside, before = [], False, 0
        for row in sorted(table.to_pylist(), key=lambda r: r["part"]):
            found.append({"file_id": row["file_id"], "part": row["part"], "inside": inside, "before": before})
            before += row["begun_inside" if inside else "begun_outside"]
            inside = row["open_after_inside" if inside else "open_after_outside"]
        return pa.Table.from_pylist(found)

    return parts.groupBy("file_id").applyInArrow(run, "file_id bigint, part bigint, inside boolean, before bigint")


PIECES = "file_id bigint, line_no bigint, part bigint, whole boolean, line string"


def read_pieces(lines: DataFrame, starts: dict[tuple[int, int], tuple[bool, int]]) -> DataFrame:
    """The records of every part, numbered; one that spans parts gives a piece in each, all with its number.

    ``starts`` holds the beginning of each part but the first of a file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, inside, number, held, whole = None, False, 0, [], True
        for batch in batches:
            rows = []
            for *key, line in zip(*(batch[c].to_pylist() for c in ("file_id", "part", "line")), strict=True):
                if key != part:
                    if held:
                        rows.append((part[0], number, part[1], False, "\n".join(held)))
                    part, held = key, []
                    inside, number = starts[tuple(key)] if key[1] else (False, 0)
                    whole = not inside
                if not inside:
                    if line in ("", "\r"):
                        continue
                    number, whole = number + 1, True
                held.append(line)
                inside = ends_in_quotes(line, inside)
                if not inside:
                    rows.append((part[0], number, part[1], whole, "\n".join(held)))
                    held = []
            yield pack(rows)
        if held:
            yield pack([(part[0], number, part[1], False, "\n".join(held))])

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string())
        columns = zip(*rows, strict=True) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [c.split()[0] for c in PIECES.split(", ")])

    return lines.select("file_id", "part", "line").mapInArrow(run, PIECES)


def read_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``file_id, line_no, line`` of every record under ``path``, headers included, and ``file_id, path`` of the files."""
    lines = read_lines(spark, path)
    parts = materialise(read_parts(lines), "csv-parts")
    # Two numbers and a flag for each split of a large file: some ten bytes for every 128 MB.
    later = beginnings(parts).filter("part > 0").collect()
    pieces = materialise(read_pieces(lines, {(r.file_id, r.part): (r.inside, r.before) for r in later}), "csv-records")
    in_order = F.array_sort(F.collect_list(F.struct("part", "line")))
    spanning = pieces.filter("NOT whole").groupBy("file_id", "line_no").agg(F.array_join(in_order["line"], "\n").alias("line"))
    records = pieces.filter("whole").select("file_id", "line_no", "line").unionByName(spanning)
    return records, parts.select("file_id", "path").distinct()


def read_sales_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """All-text records of the CSV exports under ``path``, and what was rejected with the reason.

    A file whose header doesn't name each of the 21 columns once is rejected
    whole (one row, ``line_no`` 1); other records are rejected for their quoting or number of fields.
    """
    lines, files = read_records(spark, path)
    headers = materialise(csv_lines.header_positions(lines), "csv-headers")
    records, bad = csv_lines.parse_with_quarantine(lines, headers)
    broken = headers.filter("NOT __header_ok").select("file_id")
    whole = lines.filter("line_no = 1").join(broken, "file_id", "left_semi").withColumn("reason", F.lit(csv_lines.REASON_HEADER))
    rejected = bad.filter(F.col("reason") != csv_lines.REASON_HEADER).unionByName(whole)
    return records, rejected.join(files, "file_id").select("file_id", F.col("line_no").cast("int").alias("line_no"), "line", "reason", "path")
