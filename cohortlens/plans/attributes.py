"""Clean-up of user attributes over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.attributes import attribute_mapping, with_standard_values
from cohortlens.plans.output import output_root, write_table
from cohortlens.sources import Tables

ATTRIBUTE_CLEANUP_SQL = r"""
WITH u AS (SELECT DISTINCT * FROM app_users),
     l AS (SELECT unnest(['acquisition_channel', 'device_type', 'user_segment', 'country']) AS column_name,
                  unnest([acquisition_channel, device_type, user_segment, country]) AS stored_value FROM u),
     v AS (SELECT column_name, stored_value, nfc_normalize(regexp_replace(stored_value, '^\s+|\s+$', '', 'g')) AS s, count(*) AS users
           FROM l WHERE stored_value IS NOT NULL GROUP BY ALL),
     t AS (SELECT column_name, lower(s) AS f, s, sum(users) AS n FROM v GROUP BY ALL),
     b AS (SELECT column_name, f, s AS standard_value FROM t QUALIFY row_number() OVER (PARTITION BY column_name, f ORDER BY n DESC, s) = 1)
SELECT v.column_name, stored_value, standard_value, users FROM v JOIN b ON v.column_name = b.column_name AND lower(v.s) = b.f
"""


def user_attribute_cleanup(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean-up job: write ``attribute_mapping`` and the user table with standard values, ``app_users_standard``; return the mapping."""
    users = Tables(spark, source_dir).users
    root = output_root(spark, source_dir, output_dir)
    mapping = write_table(attribute_mapping(users), f"{root}/attribute_mapping")
    write_table(with_standard_values(users, mapping), f"{root}/app_users_standard")
    return mapping
