"""Rules between columns: planted ones are found, with their exceptions, and nothing else."""

from __future__ import annotations

from salesmart.operators.dependencies import column_dependencies

SCHEMA = "code string, name string, region string, size int"


def rules(records, **options):
    return sorted(map(tuple, column_dependencies(records, ("code", "name", "region", "size"), **options).collect()))


def test_planted_rules(spark):
    # code gives name, but for one record; name and region together give size
    rows = [(f"c{i % 6}", f"n{i % 6 // 2}", f"r{i // 6 % 5}", (i % 6 // 2 + i // 6 % 5) % 5) for i in range(300)]
    rows[7] = ("c1", "n2", "r1", 3)
    rows += [("c1", "N/A", None, None), (None, "n1", None, None)] * 50  # not checked by rules between code and name
    records = spark.createDataFrame(rows, SCHEMA)
    assert rules(records) == [
        ("code", "name", 300, 1),
        ("code,region", "size", 300, 1),
        ("code,size", "region", 300, 1),
        ("name,region", "size", 300, 0),
        ("name,size", "region", 300, 0),
        ("region,size", "name", 300, 0),
    ]
    assert rules(records, most_determinants=1) == [("code", "name", 300, 1)]
    assert rules(records, most_breaking_pct=0) == [
        ("name,region", "size", 300, 0),
        ("name,size", "region", 300, 0),
        ("region,size", "name", 300, 0),
    ]


def test_odd_tables(spark):
    assert rules(spark.createDataFrame([], SCHEMA)) == []
    assert rules(spark.createDataFrame([(None, "N/A", None, None)] * 3, SCHEMA)) == []
    one = rules(spark.createDataFrame([("a", "b", None, 1)], SCHEMA))
    assert one == [(a, b, 1, 0) for a in ("code", "name", "size") for b in ("code", "name", "size") if a != b]
