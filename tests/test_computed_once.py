"""Jobs that read the sales fact several times compute it once."""

import pytest

from salesmart import jobs
from salesmart.operators import sales
from salesmart.plans import mart


@pytest.fixture
def counted_fact(spark, sf001):
    """The fact, and how many of its rows have been computed so far."""
    stored = sales.sales_fact_with_agents(jobs.staged_sales(spark, sf001)).limit(2000).localCheckpoint()
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return stored.mapInArrow(count, stored.schema), seen


def test_exported_reports(counted_fact, tmp_path):
    fact, seen = counted_fact
    assert mart.export_reports(fact, f"{tmp_path}/reports").count() == 3 and seen.value == 2000
