"""Session-level helpers: the shared checkpoint folder and clocks."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints and job outputs without an explicit path go there, so they
    survive the loss of any executor. A session in local mode without the setting gets a
    fresh scratch folder (on one machine, a local folder is shared by every task); on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="lavka-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the checkpoint folder and continue from the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/lavka-runs/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later steps start from the written copy, so a lost executor costs no recomputation. Unlike after
    :func:`cut_lineage`, Spark knows how large the copy is and reads only the columns in use.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def today(spark: SparkSession) -> dt.date:
    """Today's date, read from Spark once so every use in a job agrees."""
    return spark.range(1).select(F.current_date().alias("d")).first()["d"]


def now(spark: SparkSession) -> dt.datetime:
    """The current local timestamp, read from Spark once per run."""
    return spark.range(1).select(F.localtimestamp().alias("t")).first()["t"]
