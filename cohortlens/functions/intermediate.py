"""Intermediate tables of a job, kept on storage that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediates: the session's ``spark.checkpoint.dir``.

    A local session without one gets a new temporary folder.  On a cluster executors would not
    share that, so there the setting is required.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


class Intermediates:
    """Tables that one run writes and reads back, in a folder of its own.

    Writing a table computes it once, cuts its lineage and makes it survive a lost executor.  ``free`` deletes
    a table that nothing reads any more; only tables of this object can be freed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/tables-{uuid.uuid4().hex}"
        self.tables: list[tuple[DataFrame, str, str | None]] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.folder}/{len(self.tables)}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((saved, path, None))
        return saved

    def save_by(self, df: DataFrame, column: str) -> DataFrame:
        """Like ``save``, with the rows dealt to buckets by ``column``: joins on it then move only the other side.

        Spark knows buckets of named tables only, so the catalog lists the table until it is freed.
        """
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        path, name = f"{self.folder}/{len(self.tables)}", f"intermediate_{uuid.uuid4().hex}"
        df.repartition(buckets, column).write.format("parquet").bucketBy(buckets, column).option("path", path).saveAsTable(name)
        saved = self.spark.table(name)
        self.tables.append((saved, path, name))
        return saved

    def free(self, *saved: DataFrame) -> None:
        """Delete the given tables of this object, or all if none is given."""
        for table, written, name in self.tables:
            if not saved or any(table is df for df in saved):
                if name:
                    self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                path = self.spark._jvm.org.apache.hadoop.fs.Path(written)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
