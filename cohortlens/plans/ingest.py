"""Ingest jobs: read a raw export by column name, validate it, write the clean table.

Each job binds the export's columns by name and casts them to the declared types,
collapses identical repeated rows, sends every row of a key that occurs with two
different rows to a quarantine table, and writes the clean table.  Outputs are
replaced on every run, so a rerun after a stop never leaves two copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from cohortlens.operators.quality import split_conflicts
from cohortlens.plans.output import output_root, write_table
from cohortlens.sources import (
    KEYS,
    PURCHASES,
    RETENTION,
    USERS,
    load_purchases,
    load_retention,
    load_users,
    stored_table,
)


def _clean_rows_sql(table: str, key: str) -> str:
    """Distinct rows of the keys whose rows all agree."""
    return f"""
WITH d AS (SELECT DISTINCT * FROM {table}),
     ok AS (SELECT {key} FROM d GROUP BY {key} HAVING count(*) = 1)
SELECT d.* FROM d SEMI JOIN ok USING ({key})
"""


USERS_INGEST_SQL = _clean_rows_sql("app_users", "user_id")
PURCHASES_INGEST_SQL = _clean_rows_sql("purchases", "transaction_id")
RETENTION_INGEST_SQL = _clean_rows_sql("retention_panel", "user_id, week")


def ingest(raw: DataFrame, key: tuple[str, ...], clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate ``raw`` on ``key``, write clean and quarantine tables, return the clean one.

    An export without conflicts is read once.
    """
    conflicts = Observation()
    clean, quarantine = split_conflicts(raw, key, conflicts)
    written = write_table(clean, clean_path)
    write_table(quarantine if conflicts.get["keys"] else raw.limit(0), quarantine_path)
    return written


def users_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean user table ``app_users``, one row per user; conflicts to ``app_users_quarantine``."""
    root = output_root(spark, source_dir, output_dir)
    raw = load_users(spark, stored_table(spark, source_dir, USERS))
    return ingest(raw, KEYS[USERS], f"{root}/{USERS}", f"{root}/{USERS}_quarantine")


def purchases_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean purchase table ``purchases``, one row per transaction; conflicts to
    ``purchases_quarantine``.  Unknown users, NULLs, refunds and late rows are kept."""
    root = output_root(spark, source_dir, output_dir)
    raw = load_purchases(spark, stored_table(spark, source_dir, PURCHASES))
    return ingest(raw, KEYS[PURCHASES], f"{root}/{PURCHASES}", f"{root}/{PURCHASES}_quarantine")


def retention_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean activity panel ``retention_panel``, one row per user and week; conflicts
    to ``retention_panel_quarantine``.  Missing weeks are not filled in."""
    root = output_root(spark, source_dir, output_dir)
    raw = load_retention(spark, stored_table(spark, source_dir, RETENTION))
    return ingest(raw, KEYS[RETENTION], f"{root}/{RETENTION}", f"{root}/{RETENTION}_quarantine")
