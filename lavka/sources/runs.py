"""Per-job state folders: a log of what each committed run applied, one folder per run.

The folder of a run appears at once and whole. It carries both the keys the run applied and
the snapshot folder it wrote (a row with NULL keys marks a run that applied nothing), so the
log and the newest snapshot can never disagree: a run that stopped before its folder appeared
left no trace, and its rerun starts from the same state.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lavka.sources.paths import any_exists, write_whole

RUN = "run"
SNAPSHOT = "snapshot"


class RunLog:
    def __init__(self, spark: SparkSession, state_dir: str, keys: StructType):
        self.spark = spark
        self.path = f"{state_dir.rstrip('/')}/applied"
        self.keys = keys
        self.schema = StructType([StructField(RUN, LongType()), StructField(SNAPSHOT, StringType())] + keys.fields)

    def _rows(self) -> DataFrame:
        if any_exists(self.spark, f"{self.path}/{RUN}=*"):
            return self.spark.read.schema(self.schema).parquet(self.path)
        return self.spark.createDataFrame([], self.schema)

    def applied(self) -> DataFrame:
        """Keys applied by committed runs."""
        first = self.keys.fields[0].name
        return self._rows().where(F.col(first).isNotNull()).select(*self.keys.fieldNames())

    def latest_snapshot(self) -> str | None:
        """The snapshot folder of the newest committed run, or None before the first run."""
        row = self._rows().agg(F.max_by(SNAPSHOT, RUN).alias("s")).first()
        return row["s"] if row else None

    def snapshots(self) -> list[str]:
        """The snapshot folders of all committed runs, one per run."""
        return [row[SNAPSHOT] for row in self._rows().select(SNAPSHOT).distinct().collect()]

    def commit(self, keys: DataFrame, snapshot: str) -> None:
        """Record a run: its applied keys and its snapshot folder, in one folder of the log."""
        marker = self.spark.createDataFrame([(None,) * len(self.keys.fields)], self.keys)
        rows = keys.select(*self.keys.fieldNames()).unionByName(marker)
        write_whole(rows.select(F.lit(snapshot).alias(SNAPSHOT), *self.keys.fieldNames()), f"{self.path}/{RUN}={time.time_ns()}")
