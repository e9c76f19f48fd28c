from types import SimpleNamespace

import pytest

from motevault.scratch import (
    materialize,
    materialize_step,
    release_tables,
    get_scratch_path,
    scratch_scope,
)
from motevault.session import configure
from motevault.sources.storage import Location


def test_configure_preserves_user_settings(spark, settings):
    settings({"spark.sql.codegen.hugeMethodLimit": "65535"})
    assert configure(spark).conf.get("spark.sql.codegen.hugeMethodLimit") == "65535"


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    scratch_path = get_scratch_path(spark, "table")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_path(SimpleNamespace(conf={}, sparkContext=stub_context), "table")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(1)).inputFiles()[0]
        assert Location(spark, scoped_file).exists()
    assert not Location(spark, scoped_file).exists()
    assert unscoped_df.count() == 1


def test_materialize_step_retains_only_its_result_until_released(spark, shared_folder):
    result_df = materialize_step(spark, materialize, spark.range(3))
    assert result_df.count() == 3 and len(list(shared_folder.glob("*/*"))) == 1
    release_tables(result_df)
    assert not list(shared_folder.glob("*/*"))
