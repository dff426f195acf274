"""Where jobs write their tables and stream checkpoints.

A job writes to the folder it is given.  Without one it writes under the session's
warehouse folder (``spark.sql.warehouse.dir``), the shared place a cluster keeps
its tables, in a sub-folder named after the source folder so that jobs over two
sources never share an output.  A stream keeps its progress beside its output
unless the session names a root for stream checkpoints.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession

PACKAGE_FOLDER = "cohortlens"


def source_key(source_dir: str) -> str:
    """Short stable name of a source folder, used to keep outputs apart."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_root(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> str:
    """The folder a job over ``source_dir`` writes its tables to."""
    if output_dir:
        return output_dir.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{PACKAGE_FOLDER}/{source_key(source_dir)}"


def stream_checkpoint(spark: SparkSession, source_dir: str, output_path: str, checkpoint_dir: str | None = None) -> str:
    """The folder that keeps a stream's progress.

    Taken from the argument, else from the session's stream checkpoint root
    (``spark.sql.streaming.checkpointLocation``), else kept beside the stream's
    output.  Below a shared root the folder is named after the output, so that every
    output has its own progress.
    """
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    name = f"{output_path.rstrip('/').rsplit('/', 1)[-1]}-{source_key(output_path)}"
    root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if root:
        return f"{root.rstrip('/')}/{PACKAGE_FOLDER}/{source_key(source_dir)}/{name}"
    return f"{output_path.rstrip('/')}/_checkpoint"


def write_table(df: DataFrame, path: str, order_by: list[Column] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path``, replacing the table a previous run left
    there, and return the written table.

    A rerun after a stop therefore replaces its output instead of appending a
    second copy.  Reading the table back means callers see exactly what was
    written, and their lineage starts at the files.  Files do not keep a row
    order, so a result that has one passes it as ``order_by``.
    """
    df.write.mode("overwrite").parquet(path)
    written = df.sparkSession.read.parquet(path)
    return written.orderBy(*order_by) if order_by else written
