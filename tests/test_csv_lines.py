"""The CSV line loader against a brute-force reading with Python's csv module."""

from __future__ import annotations

import csv
import io
import os

import pyarrow.parquet as pq
import pytest

from salesmart import jobs
from salesmart.schema import EXPORT_HEADER, RAW_COLUMNS


def brute_force(table_dir: str):
    table = pq.read_table(os.path.join(table_dir, "export_lines.parquet")).to_pylist()
    files: dict[int, dict[int, str]] = {}
    for r in table:
        files.setdefault(r["file_id"], {})[r["line_no"]] = r["line"]
    accepted, rejected = {}, set()
    for fid, lines in files.items():
        header_line = lines.get(1)
        header = None
        if header_line is not None:
            text = header_line[:-1] if header_line.endswith("\r") else header_line
            text = text.lstrip("\ufeff") if text.startswith("\ufeff") else text
            try:
                header = next(csv.reader(io.StringIO(text), delimiter=";", quotechar='"', strict=True))
            except (csv.Error, StopIteration):
                header = None
            if header is not None and sorted(header) != sorted(EXPORT_HEADER):
                header = None
        for no, line in lines.items():
            if no == 1:
                continue
            text = line[:-1] if line.endswith("\r") else line
            if text == "":
                continue
            if header is None:
                rejected.add((fid, no))
                continue
            try:
                rows = list(csv.reader(io.StringIO(text), delimiter=";", quotechar='"', strict=True))
            except csv.Error:
                rejected.add((fid, no))
                continue
            if len(rows) != 1 or len(rows[0]) != len(header):
                rejected.add((fid, no))
                continue
            by_name = dict(zip(header, rows[0]))
            accepted[(fid, no)] = tuple(by_name[h] or None for h in EXPORT_HEADER)
    return accepted, rejected


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_loader_matches_csv_module(spark, data_root, table_set):
    table_dir = f"{data_root}/{table_set}"
    want_ok, want_bad = brute_force(table_dir)
    got = {
        (r.file_id, r.line_no): tuple(r[c] for c in RAW_COLUMNS)
        for r in jobs.load_sales_csv(spark, table_dir).collect()
    }
    got_bad = {(r.file_id, r.line_no) for r in jobs.rejected_export_lines(spark, table_dir).collect()}
    assert got == want_ok
    assert got_bad == want_bad


def test_loader_edge_cases(spark):
    # Made-up lines covering quoting, a byte-order mark, carriage returns and bad lines.
    header = ";".join(reversed(EXPORT_HEADER))
    rows = [
        (1, 1, "\ufeff" + header + "\r"),
        (1, 2, '"R1"' + ";" * 19 + ';"a;""b"""\r'),
        (1, 3, ""),
        (1, 4, '"R2' + ";" * 20),
        (1, 5, 'R3;"x"y' + ";" * 19),
        (1, 6, "R4;too;few"),
        (2, 2, "no header here"),
        (3, 1, "Reference ID;Country"),
        (3, 2, "R5;X"),
    ]
    lines = spark.createDataFrame(rows, "file_id bigint, line_no int, line string")
    from salesmart.sources import csv_lines

    ok, bad = csv_lines.parse_with_quarantine(lines)
    got = {(r.file_id, r.line_no): (r.total_rebill_amount, r.reference_id) for r in ok.collect()}
    # Columns are reversed in this header, so the first field is the last column.
    assert got == {(1, 2): ("R1", 'a;"b"')}
    reasons = {(r.file_id, r.line_no): r.reason for r in bad.collect()}
    assert reasons == {
        (1, 4): "bad_quoting",
        (1, 5): "bad_quoting",
        (1, 6): "field_count",
        (2, 2): "no_header",
        (3, 2): "bad_header",
    }
