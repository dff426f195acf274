"""The three input tables: their declared schemas and how to read them.

Columns are always bound by *name* and then cast to the declared type.  The column
order of an export is not something the jobs rely on, and handing a ``StructType`` to the
CSV reader would bind it by position and silently mislabel columns.  Columns that
are not declared are ignored, so an export may grow new columns without breaking
the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USERS = "app_users"
PURCHASES = "purchases"
RETENTION = "retention_panel"

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("activated", T.BooleanType()),
        T.StructField("experiment_group", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("revenue", T.DecimalType(18, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RETENTION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("is_active", T.IntegerType()),
    ]
)

SCHEMAS = {USERS: USERS_SCHEMA, PURCHASES: PURCHASES_SCHEMA, RETENTION: RETENTION_SCHEMA}

# The key that identifies a row of each table.  The exports promise that two rows
# sharing a key are copies of each other, so de-duplicating on the key and on the
# whole row give the same table.
KEYS = {USERS: ("user_id",), PURCHASES: ("transaction_id",), RETENTION: ("user_id", "week")}


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast each one to its declared type.

    Matching is case-insensitive, as Spark's resolver is by default; undeclared
    columns are dropped.  A missing declared column raises ``ValueError``.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"input lacks declared columns {missing}; it has {df.columns}")
    return df.select(
        [F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


# A quote within a quoted value is doubled, and white space belongs to the value.
CSV = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What stands for NULL while reading: an empty field becomes this text, a quoted empty one stays empty.
_CSV_NULL = "\ue000"


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Read one table from ``path`` and bind it to ``schema`` by column name.

    ``fmt`` is a Spark data source name; by default it is taken from the file
    extension and falls back to parquet.  CSV files must have a header row; all
    their fields are read as strings and cast afterwards.  An empty field is NULL and ``""`` an empty text.
    A value may hold quotes and commas, but no line break, so that large files can be split.
    """
    fmt = fmt or _format_of(path)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV, inferSchema="false", nullValue=_CSV_NULL, emptyValue="")
    return bind_by_name(reader.load(path), schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a CSV export that ``read_table`` reads back without loss.

    Timestamps are written to the microsecond, with their offset from UTC.  A text with a line break raises an error.
    """
    columns = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            column = F.date_format(column, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        elif isinstance(field.dataType, T.StringType):
            broken = F.raise_error(F.lit(f"{field.name} holds a line break, which a CSV export cannot keep"))
            column = F.when(column.rlike("[\r\n]"), broken).otherwise(column)
        columns.append(column.cast("string").alias(field.name))
    df.select(columns).write.options(**CSV, nullValue="", emptyValue='""').csv(path)


def _format_of(path: str) -> str:
    lower = path.rstrip("/").lower()
    for ext in ("csv", "json", "orc", "parquet"):
        if lower.endswith("." + ext):
            return ext
    return "parquet"


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of exports: its parquet copy, else the CSV one."""
    parquet = table_path(source_dir, name)
    for path in (parquet, f"{source_dir.rstrip('/')}/{name}.csv"):
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
            return path
    return parquet


def load_users(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The user dimension: one row per user, possibly with repeated deliveries."""
    return read_table(spark, path, USERS_SCHEMA, fmt)


def load_purchases(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The purchase log: one row per purchase or refund, possibly repeated."""
    return read_table(spark, path, PURCHASES_SCHEMA, fmt)


def load_retention(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The weekly activity panel: one row per user and week since signup."""
    return read_table(spark, path, RETENTION_SCHEMA, fmt)


class Tables:
    """The three inputs of a folder of parquet or CSV tables, read lazily by name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @property
    def users(self) -> DataFrame:
        return load_users(self.spark, stored_table(self.spark, self.source_dir, USERS))

    @property
    def purchases(self) -> DataFrame:
        return load_purchases(self.spark, stored_table(self.spark, self.source_dir, PURCHASES))

    @property
    def retention(self) -> DataFrame:
        return load_retention(self.spark, stored_table(self.spark, self.source_dir, RETENTION))


def distinct_users(users: DataFrame, *columns: str) -> DataFrame:
    """One row per user, with ``user_id`` and the requested attribute columns.

    Only the needed columns are carried, so the scan reads nothing else.  Copies
    are removed with a full-row ``distinct``: it aggregates on the map side first,
    so a user delivered many times never lands in one task as a hot key.
    """
    return users.select("user_id", *[c for c in columns if c != "user_id"]).distinct()


def distinct_purchases(purchases: DataFrame, *columns: str) -> DataFrame:
    """One row per purchase (``transaction_id``) with the requested columns."""
    return purchases.select("transaction_id", *[c for c in columns if c != "transaction_id"]).distinct()


def distinct_panel(retention: DataFrame) -> DataFrame:
    """One row per (user_id, week) of the activity panel."""
    return retention.select("user_id", "week", "is_active").distinct()
