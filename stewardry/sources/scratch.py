"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stewardry.session import release_finished_jobs, session_option
from stewardry.settings import SettingsError
from stewardry.sources.folder import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_WORKSPACE: ContextVar[Folder | None] = ContextVar("workspace", default=None)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stewardry-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


@cache
def _scratch_path(spark: SparkSession, shared_path: str) -> str:
    return (
        Folder(spark, shared_path)
        .make_temporary(f"stewardry-scratch-{uuid4().hex}")
        .path
    )


def scratch_folder(spark: SparkSession) -> Folder:
    """Return this application's scratch folder on shared storage. It is deleted when the application exits."""
    return Folder(spark, _scratch_path(spark, shared_folder(spark).path))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back.

    This truncates its lineage and lets Spark plan downstream joins from the actual size, rather than from
    estimates that compound across iterations. Upstream shuffle files are no longer needed for recovery,
    so they are removed from executor disks immediately.
    """
    return _write_and_reload(_current_folder(rows.sparkSession), rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Scope materialized results to a temporary folder that is deleted when the context exits.

    Memory held by the context's jobs is also released. Yields a function that materializes results which must
    outlive the context. Given several DataFrames with the same columns, it writes them sequentially to one table.
    """
    parent_folder = _current_folder(spark)
    with parent_folder.transient() as temp_folder:
        token = _WORKSPACE.set(temp_folder)
        try:
            yield partial(_write_and_reload, parent_folder)
        finally:
            _WORKSPACE.reset(token)
    release_finished_jobs(spark)


def _current_folder(spark: SparkSession) -> Folder:
    return _WORKSPACE.get() or scratch_folder(spark)


def _write_and_reload(folder: Folder, rows: DataFrame, *more: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder.path}/{uuid4().hex}"
    with session_option(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path)
        for df in more:
            df.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counting(
    rows: DataFrame, sum_expr: Column | None = None
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also observe the row count, or the sum of a numeric or boolean ``sum_expr``."""
    observation = Observation()
    metric = (
        F.count("*")
        if sum_expr is None
        else F.zeroifnull(F.sum(sum_expr.cast("bigint")))
    )
    materialized_df = materialize(rows.observe(observation, metric.alias("tally")))
    return materialized_df, observation.get["tally"]
