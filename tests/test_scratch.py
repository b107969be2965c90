"""Tests for checkpoint directory resolution and storage of intermediate results."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from nearsay.scratch import materialize, get_checkpoint_dir, store


def make_cluster_session(checkpoint_dir):
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///shared")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session(None))


@pytest.mark.parametrize("keep", [materialize, store])
def test_intermediate_results_are_written_to_checkpoint_dir_and_not_cached(spark, keep):
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_files = set(checkpoint_dir.rglob("part-*"))
    materialized_df = keep(spark.range(10))
    assert set(checkpoint_dir.rglob("part-*")) - existing_files
    assert materialized_df.count() == 10 and not materialized_df.is_cached
