"""Spans found in texts by regular expressions, as JVM-side column expressions.

A span is ``struct<start int, end int, value string, before string>``:
``start`` and ``end`` count code points from 0, ``end`` is exclusive, and
``before`` holds the last characters between the previous match and this one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string,before:string>"
NO_SPANS = f"cast(array() as array<{SPAN}>)"
BLOCK = "(?s).{1,4096}"


def running(items: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each item joined with all before it, by an associative ``join``; the first ones are joined with null.

    Every pass doubles how far back an item reaches, so ``n`` items take about ``log2(n)`` passes.
    """

    def reach(done: Column, distance: Column) -> Column:
        further = F.transform(done, lambda item, at: join(F.get(done, at - distance), item))
        return F.when(distance < F.size(done), further).otherwise(done)

    return F.aggregate(F.lit([1 << k for k in range(31)]), items, reach)


def find_all(text: Column, pattern: str, context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, in order.

    Splitting at the pattern gives the gaps between the matches, so adding up
    lengths gives the positions. Null text has no matches.
    """

    def measured(gap: Column, value: Column) -> Column:
        size = F.length(value)
        return F.struct((F.length(gap) + size).alias("end"), size.alias("size"), value.alias("value"), F.right(gap, F.lit(context)).alias("before"))

    def add(earlier: Column, item: Column) -> Column:
        end = item["end"] + F.coalesce(earlier["end"], F.lit(0))
        return F.struct(end.alias("end"), *(item[name].alias(name) for name in ("size", "value", "before")))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # There is one gap more than there are matches.
    items = F.filter(F.zip_with(F.split(text, pattern, -1), values, measured), lambda item: item["value"].isNotNull())
    found = F.transform(
        running(items, add),
        lambda item: F.struct((item["end"] - item["size"]).alias("start"), item["end"].alias("end"), item["value"].alias("value"), item["before"].alias("before")),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.expr(NO_SPANS))


def of_kind(spans: Column, kind: str, order: int) -> Column:
    """Label spans with their kind; sorting the result orders by start, then ``order``."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("rank"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), s["value"].alias("value"),
        ),
    )


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def without_overlaps(spans: Column, first: int) -> Column:
    """``spans`` without those of rank ``first`` or higher that overlap one of a lower rank.

    ``spans`` is a column sorted by start, then rank.
    """
    fixed = lambda name: F.transform(spans, lambda s: F.when(s["rank"] < first, s[name]))
    ends_before = running(fixed("end"), F.greatest)
    starts_after = F.reverse(running(F.reverse(fixed("start")), F.least))
    placed = F.arrays_zip(spans.alias("span"), ends_before.alias("reached"), starts_after.alias("next"))

    def free(item: Column) -> Column:
        span = item["span"]
        apart = F.coalesce(item["reached"] <= span["start"], F.lit(True)) & F.coalesce(item["next"] >= span["end"], F.lit(True))
        return (span["rank"] < first) | apart

    kept = F.transform(F.filter(placed, free), lambda item: item["span"])
    return F.when(F.exists(spans, lambda s: s["rank"] >= first), kept).otherwise(spans)


def redact(text: Column, spans: Column, mask: str) -> Column:
    """The text with every span replaced by ``mask``; spans sorted by start may overlap.

    A plan as long as the text says what becomes of each character: ``k`` is kept,
    ``m`` becomes the mask and ``d`` is dropped. Blocks without a span stay as they are.
    """
    reached = F.concat(F.array(F.lit(0)), running(F.transform(spans, lambda s: s["end"]), F.greatest))

    def part(span: Column, at: Column) -> Column:
        fresh = F.concat(F.repeat(F.lit("k"), span["start"] - at), F.lit("m"), F.repeat(F.lit("d"), span["end"] - span["start"] - 1))
        rest = F.when(span.isNull(), F.repeat(F.lit("k"), F.length(text) - at)).otherwise(F.repeat(F.lit("d"), span["end"] - at))
        return F.when(span["start"] >= at, fresh).otherwise(rest)

    def apply(block: Column, plan: Column) -> Column:
        each = F.zip_with(F.split(block, ""), F.split(plan, ""), lambda c, what: F.when(what == "k", c).when(what == "m", mask).otherwise(""))
        return F.when(plan.rlike("[md]"), F.array_join(each, "")).otherwise(block)

    blocks = lambda whole: F.regexp_extract_all(whole, F.lit(BLOCK), F.lit(0))
    return F.array_join(F.zip_with(blocks(text), blocks(F.array_join(F.zip_with(spans, reached, part), "")), apply), "")
