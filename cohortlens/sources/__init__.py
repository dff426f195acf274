"""Readers for the user table, the purchase log and the activity panel."""

from cohortlens.sources.tables import (
    KEYS,
    PURCHASES,
    PURCHASES_SCHEMA,
    RETENTION,
    RETENTION_SCHEMA,
    SCHEMAS,
    USERS,
    USERS_SCHEMA,
    Tables,
    bind_by_name,
    distinct_panel,
    distinct_purchases,
    distinct_users,
    load_purchases,
    load_retention,
    load_users,
    read_table,
    stored_table,
    table_path,
    write_csv,
)
from cohortlens.sources.views import register_views, sql_over_views

__all__ = [
    "KEYS",
    "PURCHASES",
    "PURCHASES_SCHEMA",
    "RETENTION",
    "RETENTION_SCHEMA",
    "SCHEMAS",
    "USERS",
    "USERS_SCHEMA",
    "Tables",
    "bind_by_name",
    "distinct_panel",
    "distinct_purchases",
    "distinct_users",
    "load_purchases",
    "load_retention",
    "load_users",
    "read_table",
    "register_views",
    "sql_over_views",
    "stored_table",
    "table_path",
    "write_csv",
]
