"""Tests for keyed tables, scratch directories, topics and message replay."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from logwake.options import OptionError
from logwake.schemas import MESSAGE_SCHEMA
from logwake.sources import tables
from logwake.sources.dataset import log_messages
from logwake.sources.folders import move, scratch_folder, shared_root
from logwake.sources.keyed_table import KeyedTable
from logwake.sources.replay import land_messages
from logwake.sources.topics import from_kafka
from logwake.streaming.late_traffic import pane_history, read_panes
from logwake.streaming.runner import StreamRunner, await_all
from tests.comparing import assert_matches_sql, collect_rows
from tests.samples import timestamp_at


def test_keyed_table_keeps_latest_row_across_generations(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "table"), ("id",), versions_per_generation=2)
    assert not table.exists(spark)
    for version in (0, 1, 2, 2, 3, 4):
        table.upsert(
            spark.range(version, version + 2).withColumn("value", F.lit(version)),
            version,
        )

    current_df = table.read(spark)
    assert collect_rows(current_df) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    assert all("generation=2" in path for path in current_df.inputFiles())
    assert collect_rows(table.before(2, like=current_df)) == [(0, 0), (1, 1), (2, 1)]


def test_keyed_table_cleans_up_old_generations(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ("id",), versions_per_generation=1)
    for version in (0, 1, 2, 3, 3, 4):
        table.upsert(spark.range(version, version + 1), version)
    assert collect_rows(table.read(spark)) == [(i,) for i in range(5)]
    assert len(list(tmp_path.glob("*/slot=*"))) == 3


def test_read_ignores_uncommitted_upsert(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ("id",), versions_per_generation=1)
    table.upsert(spark.range(1), 0)
    table.upsert(spark.range(2), 1)
    (tmp_path / "generation=1" / "slot=0" / "_version_1").unlink()
    assert collect_rows(table.read(spark)) == [(0,)]


def test_interrupted_append_recovers_without_duplicates(spark, tmp_path, monkeypatch):
    def move_and_crash(*args):
        move(*args)
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "move", move_and_crash)
        tables.append_once(spark, spark.range(3, numPartitions=3), str(tmp_path), 0)
    for batch_id in (0, 0, 1):
        tables.append_once(
            spark, spark.range(3 * batch_id, 3 * batch_id + 3), str(tmp_path), batch_id
        )
    assert collect_rows(tables.read_table(spark, str(tmp_path))) == [
        (i,) for i in range(6)
    ]


def test_scratch_folder_is_created_under_checkpoint_dir_and_cleanup_keeps_parent(spark):
    with scratch_folder(spark) as scratch_dir:
        assert Path(scratch_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        spark.range(1).write.parquet(f"{scratch_dir}/rows")
    assert not Path(scratch_dir).exists()
    assert Path(scratch_dir).parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(OptionError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_from_kafka_converts_records_to_messages(spark):
    headers = [("timestamp", b"1"), ("timestamp", b"2"), ("other", b"3")]
    kafka_df = spark.createDataFrame(
        [
            (0, 7, timestamp_at(1), headers, "é".encode()),
            (1, 7, timestamp_at(2), None, None),
            (0, 8, timestamp_at(3), [], b""),
        ],
        "partition int, offset long, timestamp timestamp, headers array<struct<key:string,value:binary>>, value binary",
    )
    messages = from_kafka(kafka_df)
    assert messages.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert collect_rows(messages) == [
        (7, timestamp_at(1), "2", "é"),
        (8, timestamp_at(3), None, ""),
        (2**48 + 7, timestamp_at(2), None, ""),
    ]


@pytest.mark.parametrize("instalments", [1, 5])
def test_panes_are_independent_of_batch_boundaries(
    spark, data_dir, tmp_path, instalments
):
    topic = str(tmp_path / "topic")
    table = str(tmp_path / "table")
    runner = StreamRunner(str(tmp_path / "checkpoint"), available_now=True)
    for _ in land_messages(log_messages(spark, data_dir), topic, instalments):
        await_all(pane_history(spark, runner, source=topic, table=table))
    assert_matches_sql(
        read_panes(spark, table).toArrow(), "accumulating_late_panes", data_dir
    )
