from types import SimpleNamespace

import pytest

from epilake.config import Lake
from epilake.filesystem import exists, qualify_path
from epilake.session import session_settings
from epilake.sinks.lake import write_table
from epilake.workspace import materialize, allocate_scratch_folder, temporary_stages


def test_zone_setting_overrides_root(spark):
    settings = {
        "spark.epilake.root": "/lake/",
        "spark.epilake.raw": "/inbox",
        "spark.epilake.table_format": "orc",
    }
    with session_settings(spark, settings):
        lake = Lake.from_session(spark)
    assert lake == Lake(
        "/inbox", "/lake/preprocessed", "/lake/presentation", table_format="orc"
    )


def test_trial_lakes_use_isolated_paths_and_databases(spark):
    first_lake = Lake.from_session(spark)
    second_lake = Lake.from_session(spark)
    assert first_lake.preprocessed != second_lake.preprocessed
    assert first_lake.preprocessed_database not in (
        second_lake.preprocessed_database,
        Lake.preprocessed_database,
    )


@pytest.mark.parametrize(
    ("name", "configured", "missing"), [("raw", Lake, "presentation")]
)
def test_rejects_incomplete_config(spark, name, configured, missing):
    with session_settings(spark, {f"spark.epilake.{name}": "x"}), pytest.raises(
        ValueError, match=missing
    ):
        configured.from_session(spark)


def test_stages_are_materialized_in_checkpoint_dir(spark):
    checkpoint_dir = qualify_path(
        spark,
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir(),
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        qualify_path(spark, file).startswith(f"{checkpoint_dir}/") for file in files
    )


def test_cluster_scratch_folder_uses_configured_checkpoint_dir():
    stub_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://name-node/shared/"}
    )
    assert allocate_scratch_folder(stub_spark, "stage").startswith(
        "hdfs://name-node/shared/epilake/stage-"
    )


def test_temporary_stages_cleans_up_only_stages_created_in_context(spark):
    existing_df = materialize(spark.range(3))
    with temporary_stages(spark):
        staged_df = materialize(spark.range(4))
        table_df = write_table(staged_df, Lake.trial(spark), "numbers")
    assert not any(exists(spark, file) for file in staged_df.inputFiles())
    assert (existing_df.count(), table_df.count()) == (3, 4)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(stub_spark, "stage")
