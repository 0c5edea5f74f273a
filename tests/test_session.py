from pathlib import Path

import pytest

from chirplake import workspace as workspaces
from chirplake.actions import ObservedRowCount, run_concurrently
from chirplake.session import TUNING_SETTINGS, ObjectStore, defaults
from chirplake.sources.extracts import read_extract


def test_object_store_keeps_credentials_out_of_logs():
    # These are dummy credentials for the test.
    store = ObjectStore("http://store.example:9000", "made-up-id", "made-up-key")
    assert store.settings()["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert store.settings()["spark.hadoop.fs.s3a.secret.key"] == "made-up-key"
    assert "made-up" not in repr(store)
    assert not any(
        name.endswith(".key")
        for name in ObjectStore("https://store.example").settings()
    )


def test_defaults_preserve_session_config_and_are_unset_on_exit(spark):
    with defaults(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.files.maxRecordsPerFile": "5"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None


def test_workspace_stores_results_in_checkpoint_dir(spark, workspace):
    files = workspace.store(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(workspaces, "SHARED_FOLDER", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert workspaces.shared_root(spark).startswith("file://")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        workspaces.shared_root(spark)


def test_temporary_workspace_deletes_only_its_own_files(spark, workspace):
    stored_df = workspace.store(spark.range(3))
    with workspaces.temporary_workspace(spark, "test") as temp_workspace:
        temp_workspace.store(spark.range(3))
        assert Path(temp_workspace.root).exists()
    assert not Path(temp_workspace.root).exists() and stored_df.count() == 3


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize("kept", ["true", "hash(id) = 1"])
def test_observed_row_count_is_unaffected_by_downstream_filter(spark, workspace, kept):
    observed_count = ObservedRowCount(spark.range(10), "id < 4")
    workspace.store(observed_count.rows.filter(kept).repartition(2))
    assert observed_count.value == 4


def test_read_extract_does_not_change_session_tuning_settings(spark, supplied):
    session = spark.newSession()
    read_extract(session, supplied, "silver_tweets")
    assert [session.conf.get(name, None) for name in TUNING_SETTINGS] == [None] * len(
        TUNING_SETTINGS
    )


@pytest.mark.parametrize("name", ["..", "../other", ""])
def test_workspace_remove_rejects_paths_not_under_root(workspace, name):
    with pytest.raises(ValueError, match="does not lie in"):
        workspace.remove(workspace.path(name))
