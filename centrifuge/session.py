"""Session helpers: where jobs keep checkpoints, side outputs and stream state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.centrifuge.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh temporary folder is created and registered.  On a cluster an unset
    checkpoint folder is an error: a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running centrifuge jobs")
    folder = tempfile.mkdtemp(prefix="centrifuge-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their side outputs (quarantine, models, snapshots).

    ``spark.centrifuge.outputDir`` wins; otherwise a folder inside the shared
    checkpoint folder is used.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/centrifuge-output"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def resolve(base: str, path: str) -> str:
    """Resolve a possibly relative path (as stored in run requests) against ``base``."""
    if "://" in path or os.path.isabs(path):
        return path
    return base.rstrip("/") + "/" + path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever file system the path names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def run_concurrently(tasks, workers: int = 16) -> None:
    """Run small independent Spark actions (zero-argument callables) as concurrent jobs."""
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        for future in [pool.submit(task) for task in tasks]:
            future.result()


class BackgroundWrites:
    """Submit small Spark writes that run as concurrent jobs; all are awaited on exit."""

    def __init__(self, workers: int = 16):
        from concurrent.futures import ThreadPoolExecutor

        self._pool = ThreadPoolExecutor(max_workers=workers)
        self._futures = []

    def submit(self, task) -> None:
        self._futures.append(self._pool.submit(task))

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        try:
            for future in self._futures:
                future.result()
        finally:
            self._pool.shutdown(wait=True)
        return False
