"""Tests for intermediate result storage, job discovery and job documentation."""

import inspect
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from quarterbook.catalog import jobs
from quarterbook.session import (
    materialize_observed,
    shared_folder,
    get_size_setting_bytes,
)


def make_session(master, conf):
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert shared_folder(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


@pytest.mark.parametrize("master", ["local[2]", "yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_falls_back_to_spark_warehouse_dir(master):
    session = make_session(master, {"spark.sql.warehouse.dir": "hdfs:///warehouse/"})
    assert shared_folder(session) == "hdfs:///warehouse/quarterbook_scratch"


def test_materialize_observed_writes_to_shared_folder_and_preserves_config(spark):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    materialized_df, metrics = materialize_observed(
        spark.range(10).repartition(3), total=F.sum("id")
    )
    assert (materialized_df.count(), metrics) == (10, {"total": 45})
    assert all(shared_folder(spark) in path for path in materialized_df.inputFiles())
    assert spark.conf.get(cleanup_key) == "false"


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("10485760b", 10 * 2**20), ("64MB", 2**26), ("1g", 2**30)],
)
def test_size_settings_are_converted_to_bytes(text, size):
    assert (
        get_size_setting_bytes(make_session("local", {"limit": text}), "limit") == size
    )


def test_every_job_has_detailed_docstring_and_is_listed_in_docs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name, job in jobs().items():
        assert "\n\n" in inspect.getdoc(job), name
        assert f"[`{name}`]" in jobs_doc
