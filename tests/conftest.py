from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from motevault.session import build_session
from tests import awkward
from tests.support import collect_rows, write_tables

# Without its native library, Hadoop spawns a process for every file it creates.
_JVM_OPTIONS = "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        # Use all cores and retry a failed task once.
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.ui.enabled": "false",
    }
    session = build_session("motevault tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shared_folder(tmp_path, monkeypatch) -> Path:
    """Redirect intermediate tables to an isolated per-test directory."""
    monkeypatch.setattr(
        "motevault.scratch._shared_folder", lambda _: f"{tmp_path}/shared"
    )
    return tmp_path / "shared"


@pytest.fixture
def run_plan(spark, tmp_path):
    """Return a function that runs a query on the named input tables and collects its rows."""
    return lambda query, **tables: collect_rows(
        query(spark, write_tables(tmp_path, tables))
    )


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    """Write all input tables for the edge-case sensor network and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.network())
