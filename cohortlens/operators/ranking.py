"""Exact ranks over all rows, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.intermediate import Intermediates


def numbered(rows: DataFrame, order: Sequence[Column], store: Intermediates, by: str | None = None) -> DataFrame:
    """``rows`` with their ``position`` from 0 in the given order and their number, ``total``, within each value of ``by`` if it is named.

    The rows are dealt to tasks by ranges of the order and sorted there; a row's position is then its place in
    the task plus the number of rows in the ranges before it.  Only those numbers, one per task and group, meet in a
    window, so a group of any size is ranked by many tasks.  ``order`` must leave no ties that matter; ``by`` must not be NULL.
    """
    keys = [by] if by else []
    full = [*(F.col(k).asc() for k in keys), *order]
    # The place counts up within a task; its upper bits number the tasks in the order of their ranges.
    placed = store.save(rows.repartitionByRange(*full).sortWithinPartitions(*full).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33).alias("_part")
    ranges = placed.groupBy(*keys, part).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")
    starts = ranges.select(*keys, "_part", shift.alias("_shift"), F.sum("_rows").over(Window.partitionBy(*keys)).alias("total"))
    joined = placed.withColumn("_part", part).join(starts, [*keys, "_part"])
    return joined.select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("position"), "total")
