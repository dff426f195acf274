"""Spelling variants of user attributes brought to one value."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.sources import distinct_users

ATTRIBUTES = ("acquisition_channel", "device_type", "user_segment", "country")


def _spellings(values: pd.Series) -> pd.DataFrame:
    spelling = [unicodedata.normalize("NFC", v.strip()) for v in values]
    return pd.DataFrame({"spelling": spelling, "folded": [v.lower() for v in spelling]})


def attribute_mapping(users: DataFrame, columns: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Every stored value of the columns with its users and the ``standard_value`` that stands for it.

    A value's spelling is the value without outer white space, in Unicode form NFC.  Values whose spellings differ in case
    only belong together; accents matter.  The spelling that most users have becomes the standard, the first by
    code point of equals.  NULL has no row.  Only distinct values pass through Python, which has the Unicode tables.
    """
    columns = list(columns)
    long = distinct_users(users, *columns).unpivot(["user_id"], columns, "column_name", "stored_value")
    values = long.where("stored_value IS NOT NULL").groupBy("column_name", "stored_value").agg(F.count(F.lit(1)).alias("users"))
    spelled = values.withColumn("_s", F.pandas_udf(_spellings, "spelling string, folded string")("stored_value")).select("*", "_s.spelling", "_s.folded").drop("_s")
    spellings = spelled.groupBy("column_name", "folded", "spelling").agg(F.sum("users").alias("_users"))
    # One row per spelling of a value.
    most = Window.partitionBy("column_name", "folded").orderBy(F.desc("_users"), "spelling")
    standards = spellings.withColumn("_rank", F.row_number().over(most)).where("_rank = 1").select("column_name", "folded", F.col("spelling").alias("standard_value"))
    return spelled.join(standards, ["column_name", "folded"]).select("column_name", "stored_value", "standard_value", "users")


def with_standard_values(users: DataFrame, mapping: DataFrame, columns: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per user, with the columns replaced by their standard values and all else as stored.

    Only values that change are looked up; the common ones are standard already and need no join partner.
    """
    changed = mapping.where("stored_value <> standard_value")
    rows = users.distinct()
    for c in columns:
        own = changed.where(F.col("column_name") == c).select(F.col("stored_value").alias(c), F.col("standard_value").alias("_standard"))
        rows = rows.join(own, c, "left").withColumn(c, F.coalesce("_standard", c)).drop("_standard")
    return rows.select(users.columns)
