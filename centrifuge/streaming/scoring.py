"""Structured Streaming over landed labelled lines.

Each stream reads the landing area as files appear, counts every ``line_id``
once (streaming de-duplication keyed by ``line_id``, kept in the checkpointed
state store, so copies in different batches or across a restart are
dropped), parses lines with the same rules as the batch jobs and scores
points against a fixed model written into the expressions.

No watermark drops anything: lines may arrive in any order and days late,
and are still counted in their own load day.  The de-duplication state grows
with the number of distinct lines; the RocksDB state store keeps it on local
disk of the executors and in the checkpoint, not in memory.

Each micro-batch writes to its own ``batch_id`` folder.  A batch replayed after
a failure adds a newer part there, and ``read_batches`` takes only the newest, so
rows are never duplicated and no file is ever deleted.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from centrifuge.operators.assignment import assign_nearest
from centrifuge.sources.landed import LANDED_SCHEMA, classify_labeled, keep_where
from centrifuge.sources.parts import add_part, read_batches

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ID = "line_id"
# What the sinks hold, so that one without rows can be read too.
SCORED_SCHEMA = "line_id bigint, cluster_id int, sq_distance double, loaded_at timestamp, batch_id bigint"
DAILY_SCHEMA = "load_day date, cluster_id int, points bigint, sum_sq_distance double, batch_id bigint"
FILES_SCHEMA = "file_name string, lines bigint, blank bigint, rejected bigint, valid bigint, batch_id bigint"
MODEL_SCHEMA = "cluster_id int, centroid array<double>, points_seen bigint, batch_id bigint"
# Points that a published model counts for in each of its clusters when online updates start from it.
PUBLISHED_WEIGHT = 1000


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on disk) rather than in executor memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def landed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream, each ``line_id`` once."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).dropDuplicates([ID])


def load_day(c) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def _batch_writer(out_dir: str, quarantine_dir: str | None, centroids):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = classify_labeled(batch).persist()
        try:
            scored = (assign_nearest(parsed.filter(F.col("features").isNotNull()), centroids)
                      .select(ID, "cluster_id", "sq_distance", "loaded_at"))
            add_part(scored, f"{out_dir}/batch_id={batch_id}")
            if quarantine_dir:
                rejected = parsed.filter(F.col("reason").isNotNull()).select(
                    ID, "file_name", "line_no", "value", "reason")
                add_part(rejected, f"{quarantine_dir}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    return write


def start_scoring(spark: SparkSession, source: str, centroids, out_dir: str, checkpoint: str,
                  quarantine_dir: str | None = None, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score landed lines against ``centroids`` as they arrive; rejects go to ``quarantine_dir``."""
    stream = landed_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_batch_writer(out_dir, quarantine_dir, centroids)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _versioned(folder: str):
    """Each micro-batch's complete table goes to its own ``batch_id`` folder; earlier versions stay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        add_part(batch, f"{folder}/batch_id={batch_id}")

    return write


def latest_version(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table written by the last micro-batch of a versioned sink."""
    table = read_batches(spark, folder, schema)
    last = table.agg(F.max("batch_id")).first()[0]
    return table.filter(F.col("batch_id") == last).drop("batch_id")


def start_daily_counts(spark: SparkSession, source: str, centroids, out_dir: str, checkpoint: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running points and summed squared distance per (UTC load day, cluster)."""
    parsed = classify_labeled(landed_stream(spark, source, max_files_per_trigger))
    scored = assign_nearest(keep_where(parsed, F.col("features").isNotNull(), ["features", "loaded_at"]), centroids)
    counts = (scored.groupBy(load_day(F.col("loaded_at")).alias("load_day"), "cluster_id")
              .agg(F.count("*").alias("points"), F.sum("sq_distance").alias("sum_sq_distance")))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_versioned(out_dir)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_rejects_by_file(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running lines, blank, rejected and valid counts per landed file."""
    parsed = classify_labeled(landed_stream(spark, source, max_files_per_trigger))
    valid = F.col("features").isNotNull()
    counts = parsed.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("blank").cast("bigint")).alias("blank"),
        F.sum(F.col("reason").isNotNull().cast("bigint")).alias("rejected"),
        F.sum(valid.cast("bigint")).alias("valid"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_versioned(out_dir)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _online_writer(spark: SparkSession, model_dir: str, initial: list[tuple[int, list[float]]]):
    def current(batch_id: int):
        stored = read_batches(spark, model_dir, MODEL_SCHEMA).filter(F.col("batch_id") < batch_id)
        last = stored.agg(F.max("batch_id")).first()[0]
        if last is None:
            return [(i, np.array(c, dtype=np.float64), PUBLISHED_WEIGHT) for i, c in initial]
        rows = stored.filter(F.col("batch_id") == last).orderBy("cluster_id").collect()
        return [(r["cluster_id"], np.array(r["centroid"], dtype=np.float64), r["points_seen"]) for r in rows]

    def write(batch: DataFrame, batch_id: int) -> None:
        model = current(batch_id)
        pairs = [(i, c.tolist()) for i, c, _ in model]
        dim = len(pairs[0][1])
        pts = keep_where(classify_labeled(batch), F.col("features").isNotNull(), ["features"])
        sums = (assign_nearest(pts, pairs).groupBy("cluster_id")
                .agg(F.count("*").alias("m"), *[F.sum(F.col("features")[j]).alias(f"s{j}") for j in range(dim)])
                .collect())
        got = {r["cluster_id"]: r for r in sums}
        rows = []
        for i, c, seen in model:
            r = got.get(i)
            if r is not None and r["m"] > 0:
                total = seen + r["m"]
                batch_sum = np.array([r[f"s{j}"] for j in range(dim)], dtype=np.float64)
                c = (c * seen + batch_sum) / total
                seen = total
            rows.append((int(i), [float(v) for v in c], int(seen)))
        add_part(spark.createDataFrame(rows, "cluster_id int, centroid array<double>, points_seen bigint"), f"{model_dir}/batch_id={batch_id}")

    return write


def start_online_updates(spark: SparkSession, source: str, initial: list[tuple[int, list[float]]], model_dir: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Move centroids with each micro-batch: every centroid becomes the running mean of all points it has won.

    The initial centroids count as the mean of ``PUBLISHED_WEIGHT`` points each.

    The model after batch b is stored under ``batch_id=b`` in
    ``model_dir``; a restarted query continues from the last stored version.
    """
    stream = landed_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_online_writer(spark, model_dir, initial)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
