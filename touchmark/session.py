"""Spark session setup and the shared directory for checkpoints and default job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchmark.sources.files import HadoopDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings affect only performance and cleanup, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("touchmark").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchmark-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if given, otherwise a unique path for ``job_name`` under ``results`` in the shared directory.

    Catalog tables may point there, so unlike the checkpoints beside it, ``results`` must not expire.
    """
    if output is not None:
        return str(output).rstrip("/")
    return f"{get_shared_dir(spark)}/results/{job_name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    shared_dir = HadoopDirectory(spark, get_shared_dir(spark)).path
    if not f"{spark.sparkContext.getCheckpointDir()}/".startswith(f"{shared_dir}/"):
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame as Parquet in the shared directory until the context exits.

    Use it instead of ``checkpoint`` for iterative self-joins. A checkpoint inherits its plan's size estimate, and a
    join's estimate is the product of its inputs' estimates, so the number of digits multiplies with each iteration
    until that single integer exhausts the heap. File scans are planned using the actual file size.
    """
    with HadoopDirectory(spark, get_shared_dir(spark)).scratch() as scratch_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize
