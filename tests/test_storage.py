"""Tests for scratch storage and streaming defaults in local and cluster mode."""

from unittest.mock import Mock

import pytest

from tests.rows import values
from tickwarden import session
from tickwarden.storage import SharedPath, materialize, new_scratch_path


def mock_cluster_session(settings: dict) -> Mock:
    """Return a mock SparkSession with a YARN master and the given configuration."""
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=settings, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    mock_spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs://shared/"})
    first = new_scratch_path(mock_spark, "label")
    second = new_scratch_path(mock_spark, "label")
    assert first.startswith("hdfs://shared/label-") and first != second


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "label")


def test_materialized_df_reads_only_from_scratch_files(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert values(materialized_df, "id") == [0, 1, 2, 3, 4]
    assert materialized_df.inputFiles() and all(
        "/numbers-" in path for path in materialized_df.inputFiles()
    )


def test_write_text_round_trips_and_leaves_no_temp_files(spark, tmp_path):
    folder = SharedPath(spark, str(tmp_path / "{odd} [name]"))
    (folder / "note").write_text("tëxt")
    assert (folder / "note").read_text() == "tëxt"
    assert [path.rpartition("/")[2] for path in folder.glob("*")] == ["note"]


def test_cluster_streams_default_to_rocksdb_and_respect_overrides(
    spark, configure, monkeypatch
):
    provider_key, changelog_key = session.CLUSTER_STREAMING_CONF
    monkeypatch.setattr(session, "is_single_machine", lambda _: False)
    configure({changelog_key: "false"})
    with session.stream_defaults(spark):
        assert spark.conf.get(provider_key).endswith("RocksDBStateStoreProvider")
        assert spark.conf.get(changelog_key) == "false"
    assert spark.conf.get(provider_key, None) is None
