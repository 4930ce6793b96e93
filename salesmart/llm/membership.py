"""Tell most rows that are surely not in a list from those that may be, without a join.

A join of long texts with a list of keys shuffles every text, though the list
names few of them. The keys set bits in a bitmap of fixed size, which every
task can hold. Rows whose bit isn't set are surely not listed and stay where
they are; only the others need the join. A longer list lets more rows
through to it, so the result is the same at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 8 MB: up to some ten million listed keys, nearly all other rows stay out of the join.
BITS = 1 << 26


def split_listed(rows: DataFrame, key: Column, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` (bigint, never null) may be among the values of ``listed``, a table of one column, and those where it can't."""
    slot = lambda value: F.pmod(F.xxhash64(value), F.lit(BITS)) + 1
    keys = listed.select(slot(F.col(listed.columns[0])).alias("slot"))
    page, position = F.bitmap_bucket_number("slot"), F.bitmap_bit_position("slot")
    pages = keys.groupBy(page.alias("_page")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    placed = rows.withColumn("_slot", slot(key)).join(F.broadcast(pages), F.bitmap_bucket_number("_slot") == F.col("_page"), "left")
    at = F.bitmap_bit_position("_slot")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return placed.filter(held).select(*rows.columns), placed.filter(~held).select(*rows.columns)
