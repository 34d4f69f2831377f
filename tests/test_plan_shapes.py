"""Properties of the physical plans that matter on a cluster but that no result would show."""

import re

import pytest
from pyspark.sql import functions as F

from logwake.jobs import addresses
from logwake.operators.joins import with_share
from logwake.operators.parsing import filter_valid, parse_timed_records
from logwake.operators.records import filter_records
from logwake.operators.traffic import count_views_per_minute
from logwake.plans import reports, steps
from logwake.session import session_settings
from logwake.sources.dataset import log_lines
from logwake.streaming import late_deliveries
from tests.samples import (
    LiveJob,
    make_delivery,
    create_dataframe,
    make_message,
    make_record,
)


@pytest.fixture
def executed(capsys):
    """Runs a DataFrame and returns the plan that adaptive execution ended up with."""

    def plan_of(rows) -> str:
        rows.collect()
        capsys.readouterr()
        rows.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return plan_of


def test_filters_do_not_repeat_the_parse(spark, data_dir, executed):
    plan = executed(
        filter_records(filter_valid(parse_timed_records(log_lines(spark, data_dir))))
    )
    readers = [
        "split(",
        "from_json(StructField(user_id",
        "from_json(StructField(items",
        "as timestamp)",
    ]
    assert [plan.count(reader) for reader in readers] == [1, 1, 1, 1]
    assert "Python" not in plan and "Exchange" not in plan


def test_minute_views_shuffle_once_after_partial_counts(spark, data_dir, executed):
    plan = executed(
        count_views_per_minute(
            filter_valid(parse_timed_records(log_lines(spark, data_dir)))
        )
    )
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan


def test_the_size_filter_reaches_the_scan(spark, data_dir, executed):
    assert "GreaterThan(num_bytes,150)" in executed(
        steps.filter_bytes_range(spark, data_dir)
    )


@pytest.mark.parametrize(
    "report",
    [
        reports.clock_skew_profile,
        reports.delivery_lag_by_hour,
        reports.impossible_travel,
        reports.ip_peak_rate,
        reports.minute_traffic_trend,
        reports.path_funnel,
        reports.rolling_active_users,
        reports.top_paths_per_day,
        reports.traffic_rollup,
        reports.user_agent_share,
        reports.user_sessions,
    ],
)
def test_reports_scan_once_and_aggregate_before_the_first_shuffle(
    spark, data_dir, executed, report
):
    plan = executed(report(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "Aggregate" in plan.split("FileScan")[0].rsplit("Exchange", 1)[1]
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_address_history_shuffles_its_stored_sightings_once(
    spark, tmp_path, executed, monkeypatch
):
    shuffles = {}

    def watched(write):
        def write_and_note(rows, folder):
            keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", executed(rows))
            shuffles[write.__name__] = [
                re.sub(r"#\d+", "", names) for names in reversed(keys)
            ]
            write(rows, folder)

        return write_and_note

    for write in (addresses.replace_days, addresses.replace_table):
        monkeypatch.setattr(addresses, write.__name__, watched(write))
    options = {
        name: str(tmp_path / name)
        for name in ("history", "input_path", "table", "checkpoint")
    }
    create_dataframe(
        spark, [make_record(seconds, ip="ab"[seconds // 5]) for seconds in range(10)]
    ).write.parquet(options["history"])
    (tmp_path / "input_path").mkdir()
    addresses.update_address_history(spark, **options)
    assert shuffles == {
        "replace_days": ["user_id, day, slice", "user_id, day, apart"],
        "replace_table": ["user_id, apart"],
    }


def test_deliveries_are_cached_by_one_scan_and_corrections_numbered_once(
    spark, tmp_path, monkeypatch, capsys
):
    plans = []

    def watched(write, position):
        def note_and_write(*args):
            capsys.readouterr()
            args[position].explain()
            plans.append(capsys.readouterr().out)
            return write(*args)

        return note_and_write

    monkeypatch.setattr(
        late_deliveries, "materialised", watched(late_deliveries.materialised, 0)
    )
    monkeypatch.setattr(
        late_deliveries, "append_once", watched(late_deliveries.append_once, 1)
    )
    job = LiveJob(
        spark,
        tmp_path,
        late_deliveries.route_deliveries,
        expired_table=f"{tmp_path}/expired",
    )
    job.deliver(make_delivery(make_message(5, published=70), received=70))
    assert plans[0].count("InMemoryTableScan") == 1
    assert sum(plan.count("windowspecdefinition(_range") for plan in plans) == 1


def test_a_hot_key_is_split_when_its_summary_is_too_large_to_broadcast(spark, executed):
    tiny_limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    rows = spark.range(1, 50_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(100))
    )
    with session_settings(spark, tiny_limits):
        assert "skew=true" in executed(with_share(rows, ["key"], "id"))
