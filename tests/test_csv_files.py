"""CSV files round trip: records written as export files read back unchanged."""

from __future__ import annotations

import csv
import os
import random

from salesmart.operators import reports
from salesmart.schema import EXPORT_HEADER, RAW_COLUMNS
from salesmart.sources import csv_files, sinks


def _quote(v):
    if v is None:
        return ""
    if ";" in v or '"' in v:
        return '"' + v.replace('"', '""') + '"'
    return v


def test_csv_files_round_trip(spark, work_dir):
    # Made-up export records, one with a ';' and a '"' inside a field.
    records = [
        ("R1", "Canada", 'Studio "Pro"; yearly', "январь 26, 2022, 8:11 PM", "$1,000.00"),
        ("R2", None, "Notes;\nand more", "2022-02-10 23:00:00", "600"),
    ]
    fields = ["reference_id", "country", "product_name", "order_date_kyiv", "total_amount_usd"]
    header = list(reversed(EXPORT_HEADER))
    raw_of = dict(zip(EXPORT_HEADER, RAW_COLUMNS))
    folder = os.path.join(work_dir, "csv_in")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "export_1.csv"), "w", encoding="utf-8") as fh:
        fh.write("﻿" + ";".join(header) + "\r\n")
        for rec in records:
            cells = dict(zip(fields, rec))
            fh.write(";".join(_quote(cells.get(raw_of[h])) for h in header) + "\r\n")
        fh.write("R3;cut short\r\n")
    with open(os.path.join(folder, "export_2.csv"), "w", encoding="utf-8") as fh:
        fh.write(";".join([*header[:-1], header[0]]) + "\nR4" + ";" * 20 + "\n")
    ok, bad = csv_files.read_sales_csv(spark, folder)
    got = sorted(tuple(r[c] for c in fields) for r in ok.collect())
    assert got == sorted(records)
    assert [(r.line_no, r.reason) for r in bad.orderBy("path").collect()] == [(4, "field_count"), (1, "bad_header")]


def test_large_file_is_shared_by_many_tasks(spark, work_dir):
    """Fields with line breaks, quotes and separators, whatever the places where the file is split."""
    draw = random.Random(4)
    # Made-up cells; some look like the end of a field or of a record.
    cells = ["", "plain", "a;b", 'say "hi"', "two\nlines", '"', '";"', "\n\n", 'x";\n"y', "end\r\nmore", ";", "very " * 30, "é\n漢字"]
    records = [[f"R{k}", *draw.choices(cells, k=len(EXPORT_HEADER) - 1)] for k in range(400)]
    path = os.path.join(work_dir, "one_large_file.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        writer = csv.writer(fh, delimiter=";", lineterminator="\n")
        writer.writerow(EXPORT_HEADER)
        for k, record in enumerate(records):
            writer.writerow(record)
            fh.write("\n" * (k % 50 == 0))
    options = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        ok, bad = csv_files.read_sales_csv(spark, path)
        got = {r.line_no: [r[c] for c in RAW_COLUMNS] for r in ok.collect()}
        assert csv_files.read_lines(spark, path).select("part").distinct().count() > 100
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {k: [c or None for c in record] for k, record in enumerate(records, 2)}
    assert bad.count() == 0


def test_quotes_never_closed(spark, work_dir):
    # Made-up file: the last record opens a quote and never closes it.
    path = os.path.join(work_dir, "cut_off.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(";".join(EXPORT_HEADER) + "\nR1" + ";" * 20 + '\nR2;"cut\noff')
    ok, bad = csv_files.read_sales_csv(spark, path)
    assert [(r.line_no, r.reference_id) for r in ok.collect()] == [(2, "R1")]
    assert [(r.line_no, r.line, r.reason) for r in bad.collect()] == [(3, 'R2;"cut\noff', "bad_quoting")]


def test_export_csv_round_trip(spark, work_dir):
    from decimal import Decimal
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.datetime(2022, 1, 1), Decimal("1200.5000"), None, None), (dt.datetime(2022, 2, 1), Decimal("0.0000"), Decimal("1200.5000"), -100.0)],
        "month_kyiv timestamp_ntz, revenue_total decimal(38,4), prev_rev decimal(38,4), mom_growth_pct double",
    )
    path = os.path.join(work_dir, "csv_out")
    assert sinks.export_csv(df, path) == 2
    back = spark.read.option("header", True).csv(path)
    assert back.columns == df.columns
    rows = sorted(tuple(r) for r in back.collect())
    assert rows == [("2022-01-01 00:00:00", "1200.5000", None, None), ("2022-02-01 00:00:00", "0.0000", "1200.5000", "-100.0")]
