"""Intermediate tables in the cluster's shared checkpoint directory.

DataFrames that are reused or feed an iterative step are written to Parquet and read back. This
truncates their lineage, protects against executor loss, and gives the optimizer accurate size
statistics for choosing between broadcast and shuffle joins.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from motevault.sources.storage import TemporaryFolder

_application_temp_dirs: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_temp_dir: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_materialized_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def get_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path accessible to all executors.

    The path is valid until the enclosing `scratch_scope` exits or, outside a scope, until the
    application ends.
    """
    return f"{_get_current_temp_dir(spark).path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's intermediate tables on exit. Intended for long-running applications."""
    with closing(TemporaryFolder(spark, _shared_folder(spark))) as temp_dir:
        token = _scoped_temp_dir.set(temp_dir)
        try:
            yield
        finally:
            _scoped_temp_dir.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and return a DataFrame that reads from it."""
    return _write_scratch_table(rows, _get_current_temp_dir(rows.sparkSession))


def materialize_step(
    spark: SparkSession, step_fn: Callable[..., DataFrame], *args
) -> DataFrame:
    """Materialize the result of ``step_fn(*args)`` and delete the step's intermediate tables."""
    temp_dir = _get_current_temp_dir(spark)
    with scratch_scope(spark):
        return _write_scratch_table(step_fn(*args), temp_dir)


def release_tables(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        temp_dir, name = _materialized_tables.pop(table)
        temp_dir.remove(name)


def materialize_with_count(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them (or only those matching ``where``) in the same pass."""
    count_expr = F.count("*") if where is None else F.count_if(where)
    materialized, metrics = materialize_with_metrics(rows, count=count_expr)
    return materialized, metrics["count"]


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the named global aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disk within the context. Lost partitions are recomputed.

    Prefer this for rows with large arrays, which Parquet encodes and decodes element by element.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def _write_scratch_table(rows: DataFrame, temp_dir: TemporaryFolder) -> DataFrame:
    name = f"table-{uuid.uuid4().hex}"
    rows.write.parquet(f"{temp_dir.path}/{name}")
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{temp_dir.path}/{name}"
    )
    _materialized_tables[materialized] = temp_dir, name
    return materialized


def _get_current_temp_dir(spark: SparkSession) -> TemporaryFolder:
    return _scoped_temp_dir.get() or _get_application_temp_dir(spark)


def _get_application_temp_dir(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = _shared_folder(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_temp_dirs:
        _application_temp_dirs[key] = TemporaryFolder(spark, checkpoint_dir)
    return _application_temp_dirs[key]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="motevault-"))
    return sc.getCheckpointDir()
