"""Structured Streaming versions of the purchase and activity jobs.

Every job reads its table as a file stream with the declared schema and removes
repeated deliveries with streaming de-duplication (``dropDuplicates`` on the key;
the state store remembers every key seen, so a copy arriving many batches later
is still dropped).  Each micro-batch is then reduced to small partial aggregates
that are written under ``parts/batch_id=<n>``, replacing that folder if the batch
is replayed after a failure; the result is the sum of the parts.  Because a row
is counted in exactly one batch and the parts are additive, the result does not
depend on batch boundaries, arrival order or restarts.  Stream progress (offsets,
commits and de-duplication state) lives in the checkpoint folder.

Each ``*_stream`` function runs the stream until the files present have been
processed (``availableNow``) and returns the current result.  Run it again, on a
schedule or after a stop, to pick up newly arrived files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.plans.output import output_root, stream_checkpoint
from cohortlens.sources import PURCHASES, PURCHASES_SCHEMA, RETENTION, RETENTION_SCHEMA, USERS
from cohortlens.sources.tables import distinct_users, load_users, table_path

MONEY = "decimal(38,2)"

# By default a file dated a week before the newest one seen would be skipped.
NEVER = "36500d"
# A first run over a long log takes several batches of bounded size.
FILES_PER_BATCH = 100

STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream of parquet rows with ``schema`` (columns bound by name).

    ``path`` is a folder that receives new files, or a single file, in which case
    the stream watches that file's folder for files of the same name.  New files are
    read whatever their date, at most ``max_files_per_trigger`` in one batch.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", NEVER).option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = spark.read.schema(schema).parquet(path).inputFiles()
    folder, name = path.rstrip("/").rsplit("/", 1)
    if len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name:
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _use_rocksdb_state(spark: SparkSession) -> None:
    # De-duplication state holds every key ever seen; keep it off the JVM heap
    # unless the session has chosen a state store already.
    if not spark.conf.get(STATE_STORE_PROVIDER, None):
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], outputs: int = 1) -> None:
    """Run ``handler`` on every micro-batch until the files present are processed.

    A handler that writes several ``outputs`` finds its batch persisted, so that the
    batch (and its de-duplication) is computed once.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if outputs == 1:
            handler(batch, batch_id)
            return
        batch = batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    _use_rocksdb_state(stream.sparkSession)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(each_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_part(df: DataFrame, parts: str, batch_id: int) -> None:
    """Write one micro-batch's partial result, replacing it if the batch is replayed."""
    df.write.mode("overwrite").parquet(f"{parts}/batch_id={batch_id}")


def read_parts(spark: SparkSession, parts: str, schema: T.StructType) -> DataFrame:
    """All partial results written so far (empty before the first batch)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", parts).parquet(f"{parts}/batch_id=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def _paths(spark: SparkSession, source_dir: str, name: str, output_dir: str | None, checkpoint_dir: str | None):
    out = f"{output_root(spark, source_dir, output_dir)}/{name}"
    return out, stream_checkpoint(spark, source_dir, out, checkpoint_dir)


def purchase_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Purchases as a stream with repeated deliveries removed across batches.

    Every transaction id ever seen is remembered, which is exact for any arrival order.
    """
    return read_stream(spark, source, PURCHASES_SCHEMA, max_files_per_trigger).dropDuplicates(["transaction_id"])


def purchases_stream_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the purchase log into the clean purchase table, once per transaction.

    The file sink commits each batch's files in its own log together with the
    stream's checkpoint, so a replayed batch never leaves a second copy; reading
    the table back sees committed files only.
    """
    out, cp = _paths(spark, source_dir, "purchases_stream", output_dir, checkpoint_dir)
    stream = purchase_stream(spark, table_path(source_dir, PURCHASES), max_files_per_trigger)
    _use_rocksdb_state(spark)
    query = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", cp)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(PURCHASES_SCHEMA).parquet(out)


USER_REVENUE_PART = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
        T.StructField("purchases", T.LongType()),
    ]
)


def _revenue_per_user(spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files_per_trigger: int) -> DataFrame:
    """Add new purchases to the sums per buyer, and return those over all batches.

    Each batch leaves one row for every user that bought in it; a replayed batch replaces its own.
    """
    parts = f"{out}/parts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_user = batch.groupBy("user_id").agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("purchases"))
        write_part(per_user, parts, batch_id)

    _run(purchase_stream(spark, table_path(source_dir, PURCHASES), max_files_per_trigger), checkpoint, handle)
    sums = read_parts(spark, parts, USER_REVENUE_PART).groupBy("user_id")
    return sums.agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("purchases").cast("long").alias("purchases"))


def user_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Running revenue to date and purchase count per buying user, unknown users
    and the house account included."""
    out, cp = _paths(spark, source_dir, "user_revenue_stream", output_dir, checkpoint_dir)
    return _revenue_per_user(spark, source_dir, out, cp, max_files_per_trigger).select(
        "user_id", F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)).cast(MONEY).alias("total_revenue"), "purchases"
    )


DAILY_PART = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
        T.StructField("late_purchases", T.LongType()),
    ]
)


def on_time(days: int = 7):
    """True when a row was loaded before 00:00 UTC of ``transaction_date + days + 1``.

    Both sides are compared as microseconds since the epoch, so the session
    time zone cannot move the cut-off.
    """
    cutoff = F.unix_date(F.date_add(F.col("transaction_date"), days + 1)).cast("long") * F.lit(86_400_000_000)
    return F.unix_micros(F.col("loaded_at")) < cutoff


def daily_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
    allowed_days: int = 7,
) -> DataFrame:
    """Daily purchases and revenue counting rows loaded within ``allowed_days`` of
    their purchase day; later rows go to ``late_rows`` and rows without a date to
    ``quarantine``, and the daily table counts the late ones separately."""
    out, cp = _paths(spark, source_dir, "daily_revenue_stream", output_dir, checkpoint_dir)
    parts = f"{out}/parts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_on_time", on_time(allowed_days))
        write_part(rows.where(F.col("transaction_date").isNull()).drop("_on_time"), f"{out}/quarantine", batch_id)
        write_part(rows.where(F.col("transaction_date").isNotNull() & ~F.col("_on_time")).drop("_on_time"),
                   f"{out}/late_rows", batch_id)
        daily = (
            rows.where(F.col("transaction_date").isNotNull())
            .groupBy("transaction_date")
            .agg(
                F.count_if(F.col("_on_time")).alias("purchases"),
                F.sum(F.when(F.col("_on_time"), F.col("revenue"))).cast(MONEY).alias("revenue"),
                F.count_if(~F.col("_on_time")).alias("late_purchases"),
            )
        )
        write_part(daily, parts, batch_id)

    _run(purchase_stream(spark, table_path(source_dir, PURCHASES), max_files_per_trigger), cp, handle, outputs=3)
    return (
        read_parts(spark, parts, DAILY_PART)
        .groupBy("transaction_date")
        .agg(
            F.sum("purchases").cast("long").alias("purchases"),
            F.coalesce(F.sum("revenue"), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
            F.sum("late_purchases").cast("long").alias("late_purchases"),
        )
        .orderBy("transaction_date")
    )


def arm_purchasers_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Live purchasers, purchases and revenue per experiment arm.

    The stream keeps sums per buyer.  Arms are looked up when the result is read, so a
    purchase counts for its user's present arm even if it came before the user did.
    """
    out, cp = _paths(spark, source_dir, "arm_purchasers_stream", output_dir, checkpoint_dir)
    per_user = _revenue_per_user(spark, source_dir, out, cp, max_files_per_trigger)
    arms = distinct_users(load_users(spark, table_path(source_dir, USERS)), "experiment_group")
    return (
        per_user.join(arms, "user_id")
        .groupBy("experiment_group")
        .agg(
            F.count(F.lit(1)).alias("purchasers"),
            F.sum("purchases").cast("long").alias("purchases"),
            F.coalesce(F.sum("revenue"), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
        )
        .orderBy(F.col("experiment_group").asc_nulls_first())
    )


CURVE_PART = T.StructType(
    [
        T.StructField("week", T.IntegerType()),
        T.StructField("rows", T.LongType()),
        T.StructField("known", T.LongType()),
        T.StructField("active", T.LongType()),
    ]
)


def retention_curve_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Overall weekly retention kept current as panel rows stream in: distinct
    rows per week and the mean of their known flags."""
    out, cp = _paths(spark, source_dir, "retention_curve_stream", output_dir, checkpoint_dir)
    parts = f"{out}/parts"
    stream = read_stream(spark, table_path(source_dir, RETENTION), RETENTION_SCHEMA, max_files_per_trigger)
    stream = stream.dropDuplicates(["user_id", "week"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        weekly = batch.groupBy("week").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("is_active").alias("known"),
            F.sum("is_active").cast("long").alias("active"),
        )
        write_part(weekly, parts, batch_id)

    _run(stream, cp, handle)
    return (
        read_parts(spark, parts, CURVE_PART)
        .groupBy("week")
        .agg(F.sum("rows").alias("rows"), F.sum("known").alias("known"), F.sum("active").alias("active"))
        .select(
            "week",
            F.col("rows").cast("long").alias("panel_rows"),
            F.try_divide(F.col("active").cast("double"), F.nullif(F.col("known"), F.lit(0)).cast("double"))
            .alias("retention_rate"),
        )
        .orderBy("week")
    )
