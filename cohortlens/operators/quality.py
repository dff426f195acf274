"""Input validation: repeated deliveries, conflicting keys, orphans and NULLs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cohortlens.sources import KEYS, PURCHASES, RETENTION, USERS


def split_conflicts(df: DataFrame, key: Sequence[str], conflicts: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Collapse identical rows, then separate keys that occur with different rows.

    Returns ``(clean, quarantine)``: ``clean`` holds one row per key whose rows all
    agree; ``quarantine`` holds every distinct row of the keys that disagree.  Rows
    of a key disagree when their least and greatest 64-bit hashes do.  NULL keys compare equal.

    ``clean`` takes one pass, aggregated before it is shuffled.  When it is written, that pass
    also counts the keys that disagree, as ``keys`` of ``conflicts``: with none, ``quarantine`` is
    empty and need not be computed.
    """
    row = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in df.columns])
    hashes = [F.min(row).alias("_least"), F.max(row).alias("_greatest")]
    rows = df.groupBy(*key).agg(*hashes, *[F.first(c).alias(c) for c in df.columns if c not in key])
    if conflicts is not None:
        rows = rows.observe(conflicts, F.count_if(F.col("_least") != F.col("_greatest")).alias("keys"))
    clean = rows.where("_least = _greatest").select(*df.columns)

    keys = [f"_key{i}" for i in range(len(key))]
    conflicting = df.groupBy(*[F.col(c).alias(k) for c, k in zip(key, keys)]).agg(*hashes).where("_least <> _greatest").select(*keys)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(key, keys)])
    return clean, df.join(conflicting, same, "left_semi").distinct()


def orphans(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct rows of ``facts`` whose ``user_id`` is missing from ``users``.

    The unknown ids are found first, from distinct ids alone, so only their rows are de-duplicated.
    """
    unknown = facts.select(F.col("user_id").alias("_unknown")).distinct()
    unknown = unknown.join(users.select("user_id").distinct(), F.col("_unknown") == F.col("user_id"), "left_anti")
    return facts.join(unknown, facts["user_id"].eqNullSafe(F.col("_unknown")), "left_semi").distinct()


def _table_checks(
    name: str, df: DataFrame, key: Sequence[str], known_users: DataFrame | None
) -> DataFrame:
    """Checks of one table as rows ``[table_name, check, value]``.

    One pipeline gives stored rows, distinct rows, NULL counts and orphans: the
    distinct rows (each carrying its number of copies) are summed per user, each
    user meets the known user ids once, and a global aggregation adds it all up.
    Summing per user first means a user with a large share of the rows is one
    row by the time it reaches the join.  Distinct keys are a separate scalar
    subquery over the key columns alone.
    """
    cols = df.columns
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_user = distinct_rows.groupBy("user_id").agg(
        F.sum("_copies").alias("_stored"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.count_if(F.col(c).isNull()).alias(f"null:{c}") for c in cols],
    )
    if known_users is not None:
        per_user = per_user.join(known_users.withColumn("_known", F.lit(True)), "user_id", "left")
    zero = F.lit(0).cast("long")
    aggs = [
        F.coalesce(F.sum("_stored"), zero).alias("rows"),
        F.coalesce(F.sum("_distinct"), zero).alias("distinct_rows"),
        *[F.coalesce(F.sum(f"`null:{c}`"), zero).alias(f"null:{c}") for c in cols],
    ]
    if known_users is not None:
        aggs.append(F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_distinct"))), zero).alias("orphan_rows"))
    totals = per_user.agg(*aggs)
    distinct_keys = df.select(*key).distinct().agg(F.count(F.lit(1))).scalar()
    checks = [
        F.col("rows"),
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        distinct_keys.alias("distinct_keys"),
        *[F.col(f"`null:{c}`") for c in cols],
    ]
    if known_users is not None:
        checks.append(F.col("orphan_rows"))
    row = totals.select(*checks)
    return row.unpivot([], row.columns, "check", "value").select(
        F.lit(name).alias("table_name"), "check", F.col("value").cast("long").alias("value")
    )


def input_quality_report(users: DataFrame, purchases: DataFrame, retention: DataFrame) -> DataFrame:
    """Stored rows, repeated rows, distinct keys, NULLs per column and orphan rows
    (purchases and panel only) of the three inputs, as ``[table_name, check, value]``."""
    known = users.select("user_id").distinct()
    return (
        _table_checks(USERS, users, KEYS[USERS], None)
        .unionByName(_table_checks(PURCHASES, purchases, KEYS[PURCHASES], known))
        .unionByName(_table_checks(RETENTION, retention, KEYS[RETENTION], known))
    )
