"""Session helpers: where jobs keep their tables, checkpoints and state.

Jobs that write (ingest tables, reports, stream outboxes and checkpoints)
place their output under one shared root.  It is read from the session:
``spark.checkpoint.dir`` when the cluster names one, else the context's
checkpoint directory, else the SQL warehouse directory.  On a cluster a
machine-local folder is refused, since executors on other hosts must see it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Bumped when the layout of written state changes, so old state is not reused.
STATE_VERSION = "3"


def choose_root(master: str, named: str | None, warehouse: str) -> str:
    """The shared root: a folder the session names, else the warehouse where every task can see it.

    The default warehouse is a folder of the machine that started the session.
    That is fine when all tasks run there (a ``local`` master) and wrong on a
    cluster, so there it is an error to name no shared folder.
    """
    if named:
        return named.rstrip("/")
    on_machine = "://" not in warehouse and not warehouse.startswith("hdfs:") or warehouse.startswith("file:")
    if on_machine and not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share; "
                         f"the warehouse {warehouse} lies on one machine")
    return warehouse.rstrip("/")


def work_root(spark: SparkSession) -> str:
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return choose_root(spark.sparkContext.master, named, spark.conf.get("spark.sql.warehouse.dir"))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable; keep the cluster's directory when one is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = f"{work_root(spark)}/posrecon/_rdd_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, job: str, *key_parts) -> str:
    """A stable folder for one job over one input and parameter set.

    The same job over the same input finds its earlier state again, which is
    what restartable streams and resumable backfills need.
    """
    digest = hashlib.sha1("|".join(map(str, (STATE_VERSION, *key_parts))).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/posrecon/{job}/{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for the files of one run of a job."""
    return f"{work_root(spark)}/posrecon/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder of the shared root and read it back.

    Later steps then start from files that outlive any executor, and several
    of them can read the rows without computing them again.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
