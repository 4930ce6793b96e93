"""Records delivered again are dropped, also after a restart. All records are made up for the test."""

from __future__ import annotations

import os
import tempfile

from salesmart.schema import RAW_SCHEMA
from salesmart.streaming import reload_filter


def record(file_id: int, line_no: int, **cells: str) -> tuple:
    return tuple({"file_id": file_id, "line_no": line_no, **cells}.get(f.name) for f in RAW_SCHEMA)


def test_lines_pass_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="reloads-")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    first = [record(1, 2, country=" a "), record(1, 2, country=" a "), record(1, 3, country=" a "), record(2, 2, country="")]
    again = [record(1, 3, country=" a "), record(2, 2, country=""), record(2, 3), record(3, 2, reference_id="R")]
    for rows in (first, again, again):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        reload_filter.run_reload_filter(spark, landing, out, max_files_per_trigger=1).awaitTermination()
    got = [tuple(r) for r in reload_filter.accepted_records(spark, out).collect()]
    assert len(got) == 5 and set(got) == {*first, *again}
