"""Tables that replace rows without deleting files.

Every write adds a part, a folder of its own named by the time.  Readers take a part
only once Spark has marked it complete, so what a lost task or a crash leaves behind
is passed over, and newer parts stand in for older ones.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def add_part(frame: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``frame`` as the newest part of ``folder``."""
    frame.write.mode("error").partitionBy(*partition_by).parquet(f"{folder}/part={time.time_ns()}")


def complete_parts(spark: SparkSession, folders: str) -> list[str]:
    """The complete parts of the folders that the pattern ``folders`` matches, oldest first in each."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folders}/part=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def strangers(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> list[str]:
    """What ``folder`` holds besides parts of the named tables."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    listed = lambda pattern: [status.getPath() for status in system.globStatus(path(pattern)) or []]
    inside = [entry for table in tables for entry in listed(f"{folder}/{table}/*") if not entry.getName().startswith("part=")]
    return [entry.toString() for entry in [*(e for e in listed(f"{folder}/*") if e.getName() not in tables), *inside]]


def _read(spark: SparkSession, base: str, parts: list[str], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*parts)


def read_latest_rows(spark: SparkSession, folder: str, schema: str, key: list[str]) -> DataFrame:
    """For every value of ``key``, the rows of the newest part that has any."""
    rows = _read(spark, folder, complete_parts(spark, folder), f"{schema}, part bigint")
    newest = rows.groupBy(*key).agg(F.max("part").alias("part"))
    return rows.join(newest, [*key, "part"], "left_semi").drop("part")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A table that a stream writes, one ``batch_id=<n>`` folder per micro-batch; a replayed batch counts once."""
    newest = {part.rsplit("/", 1)[0]: part for part in complete_parts(spark, f"{folder}/batch_id=*")}
    return _read(spark, folder, list(newest.values()), schema)
