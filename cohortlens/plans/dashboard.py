"""All pages in one run, published together.

Every run writes its tables to a folder of its own.  Only when all of them are complete does it leave a marker, and readers
take the folder of the newest marker.  So they see one whole run, also while others write, and a run that
fails changes nothing.  Folders of earlier runs stay until someone deletes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.plans.churn import churn_refresh
from cohortlens.plans.experiments import experiment_refresh
from cohortlens.plans.funnel import funnel_refresh
from cohortlens.plans.output import output_root, write_table
from cohortlens.plans.overview import overview_refresh
from cohortlens.plans.retention import retention_refresh
from cohortlens.plans.revenue import revenue_refresh

HEADLINE = "users bigint, activation_rate double, purchasers bigint, total_revenue decimal(38,2), arpu double, paying_arpu double, churn_auc double"


def _markers(spark: SparkSession, root: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/published")
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def published_folder(spark: SparkSession, root: str) -> str:
    """The folder with the tables of the run published last under ``root``."""
    folder, files = _markers(spark, root)
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    if not names:
        raise FileNotFoundError(f"no dashboard has been published under {root}")
    return f"{root}/runs/{max(names).rsplit('-', 1)[1]}"


def dashboard_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild the overview, funnel, experiment, retention, revenue and churn pages, publish them and return the headline figures.

    The tables lie under ``dashboard`` in the output folder; ``published_folder`` tells where the current ones are.
    """
    root = f"{output_root(spark, source_dir, output_dir)}/dashboard"
    run = uuid.uuid4().hex
    out = f"{root}/runs/{run}"
    overview_refresh(spark, source_dir, out)
    experiment_refresh(spark, source_dir, out)
    retention_refresh(spark, source_dir, out)
    users = funnel_refresh(spark, source_dir, out).where(F.col("dimension") == "overall").first()
    revenue = revenue_refresh(spark, source_dir, out).first()
    auc = churn_refresh(spark, source_dir, out).first().auc
    activity = (users.signups, users.activation_rate, users.purchasers) if users else (0, None, 0)
    row = (*activity, revenue.total_revenue, revenue.arpu, revenue.paying_arpu, auc)
    headline = write_table(spark.createDataFrame([row], HEADLINE), f"{out}/headline")
    folder, files = _markers(spark, root)
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    files.create(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{now}-{run}"), False).close()
    return headline
