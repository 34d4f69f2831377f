"""Tests comparing the skew-safe operators with single-machine reference implementations."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from logwake.operators.columns import drop_fields
from logwake.operators.graphs import (
    connected_components,
    shortest_path_lengths,
    page_rank,
)
from logwake.operators.ranking import exact_percentiles, with_running_sums
from logwake.operators.records import filter_with_event_time
from logwake.operators.timelines import (
    forward_fill_nulls,
    time_cuts,
    with_previous_row,
    with_time_slice,
    with_running_total,
)
from logwake.session import session_settings
from logwake.sources.folders import materialised
from tests.comparing import sort_rows, collect_rows
from tests.samples import timestamp_at, create_dataframe, make_record


def table(spark, columns: str, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(columns.split(), map(list, zip(*rows)))))
    )


def create_time_sliced_df(spark, rows):
    """Create a DataFrame of (key, time, value) rows bucketed into 100-second slices."""
    boundaries = [
        int(timestamp_at(seconds).timestamp()) * 10**6
        for seconds in range(0, 60_000, 100)
    ]
    return with_time_slice(table(spark, "key time value", rows), "time", boundaries)


@pytest.fixture
def timeline():
    """Return distinct (key, time, value) rows near slice boundaries, with many empty slices in between."""
    rng = random.Random(2)
    seconds = [
        100 * slice_index + offset
        for slice_index in (-1, 0, 1, 2, 9, 500)
        for offset in (-1, 0, 1, 60)
    ]
    return sorted(
        {
            (
                rng.choice("aaaabcde"),
                timestamp_at(rng.choice(seconds)),
                rng.randrange(3),
            )
            for _ in range(150)
        }
    )


def test_with_previous_row(spark, timeline):
    expected = []
    for _, rows in groupby(timeline, key=lambda row: row[0]):
        previous = (None, None)
        for row in rows:
            expected.append(row + previous)
            previous = row[1:]
    lagged_df = with_previous_row(
        create_time_sliced_df(spark, timeline), "key", ["time", "value"]
    )
    assert collect_rows(
        lagged_df.select("key", "time", "value", "previous.*").toDF(*"abcde")
    ) == sort_rows(expected)


def test_forward_fill_uses_latest_value_and_breaks_ties_by_minimum(spark, timeline):
    sparse_rows = {
        (key, time, value if i % 9 < 3 else None)
        for i, (key, time, value) in enumerate(timeline)
    }

    def get_latest_value(key, as_of):
        candidates = [
            (as_of - time, value)
            for row_key, time, value in sparse_rows
            if row_key == key and value is not None
        ]
        return min(
            (pair for pair in candidates if pair[0] >= timedelta(0)),
            default=(None, None),
        )[1]

    filled_df = forward_fill_nulls(
        create_time_sliced_df(spark, sparse_rows), "key", "time", "value"
    ).drop("slice")
    assert collect_rows(filled_df) == sort_rows(
        (key, time, get_latest_value(key, time))
        for key, time, value in sparse_rows
        if value is None
    )


def test_running_total_includes_all_rows_with_same_timestamp(spark, timeline):
    def compute_total(key, time):
        return sum(row[2] for row in timeline if row[0] == key and row[1] <= time)

    totals_df = with_running_total(
        create_time_sliced_df(spark, timeline), ["key"], "time", "value"
    )
    assert collect_rows(totals_df.drop("slice")) == [
        (*row, compute_total(*row[:2])) for row in timeline
    ]


def test_one_second_burst_is_split_across_slices(spark):
    burst = [make_record(5000 + i / 10**4) for i in range(10**4)]
    records = create_dataframe(
        spark, burst + [make_record(i * 100) for i in range(2 * 10**4)]
    )
    slice_sizes = (
        with_time_slice(filter_with_event_time(records), "event_ts", time_cuts(records))
        .groupBy("slice")
        .count()
    )
    assert max(size for _, size in collect_rows(slice_sizes)) < len(burst) / 2


def test_running_sums_continue_across_partitions(spark):
    rng = random.Random(3)
    rows = sorted(
        ((rng.choice([0, 0, 0, 5, 2**40]), name) for name in range(500)),
        key=lambda row: (-row[0], row[1]),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sort_order = [F.desc("size"), F.asc("name")]
        result_df = with_running_sums(
            table(spark, "size name", rows),
            sort_order,
            rank=F.lit(1),
            so_far=F.col("size"),
        )
    expected_sums = accumulate(size for size, _ in rows)
    assert collect_rows(result_df) == sort_rows(
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(rows, expected_sums), 1)
    )


def test_exact_percentiles(spark):
    rng = random.Random(4)
    groups = {
        "one": [7],
        "equal": [0] * 20,
        "close": [2**60 + rng.randrange(50) for _ in range(100)],
        "wide": [
            rng.choice([-1, 1]) * int(rng.lognormvariate(8, 5)) for _ in range(999)
        ]
        + [-(2**63), 2**63 - 1],
    }
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    df = table(
        spark,
        "key value",
        [(key, value) for key, values in groups.items() for value in values],
    )
    assert collect_rows(
        exact_percentiles(df, ["key"], "value", percentiles)
    ) == sort_rows(
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(n, 1000) for n in range(1001, 1200)]
        + [(-1, -2), (-2, -1), (-9, -9)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(table(spark, "src dst", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-1, -2},
        set(range(1000, 1200)),
        set(range(301)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_page_rank_with_spider_trap_dangling_node_and_isolated_node(spark):
    num_nodes = 8
    edges = [
        (0, 1, 3),
        (0, 2, 1),
        (1, 0, 1),
        (2, 3, 1),
        (3, 4, 1),
        (4, 3, 1),
        (5, 0, 2),
        (1, 6, 5),
    ]
    weights = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        weights[src, dst] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    scores = dict(
        collect_rows(
            page_rank(
                spark.range(num_nodes).toDF("node"),
                table(spark, "src dst weight", edges),
            )
        )
    )
    assert scores == pytest.approx(dict(enumerate(expected)), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_when_scores_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("logwake.operators.graphs.BROADCAST_BYTES", 0)
    edges = table(
        spark, "src dst weight", [(0, 1, 1), (1, 2, 1), (2, 1, 1), (1, 0, 1), (0, 2, 1)]
    )
    scores = dict(
        collect_rows(page_rank(spark.range(3).toDF("node"), edges, damping=0.5))
    )
    assert scores == pytest.approx({0: 4 / 15, 1: 6 / 15, 2: 5 / 15}, rel=1e-3)


def test_shortest_paths_respect_edge_direction(spark):
    edges = table(
        spark,
        "src dst",
        [(0, 1), (1, 2), (2, 3), (0, 2), (3, 0), (3, 3), (3, 5), (5, 6), (4, 0)],
    )
    assert collect_rows(shortest_path_lengths(edges, spark.range(1).toDF("node"))) == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 2),
        (5, 3),
        (6, 4),
    ]


def test_shortest_paths_on_long_chains_are_exact_in_few_iterations(spark, monkeypatch):
    directed_edges = [(node, node + 1) for node in range(2000)]
    bidirectional_edges = [
        edge
        for node in range(2000, 3000)
        for edge in ((node, node + 1), (node + 1, node))
    ]
    edges = [
        *directed_edges,
        *bidirectional_edges,
        (700, 2990),
        (2500, 0),
        (5000, 5001),
        (5001, 5002),
        (5002, 5000),
        (5002, 7),
    ]
    depths, queue = {0: 0}, [0]
    for node in queue:
        for _, neighbour in (
            edge for edge in edges if edge[0] == node and edge[1] not in depths
        ):
            depths[neighbour] = depths[node] + 1
            queue.append(neighbour)

    write_calls = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: write_calls.append(original_write(*args)),
    )
    assert (
        dict(
            shortest_path_lengths(
                table(spark, "src dst", edges), spark.range(1).toDF("node")
            ).collect()
        )
        == depths
    )
    assert len(write_calls) < 30


def test_pruning_settled_edges_preserves_shortest_paths(spark, monkeypatch):
    short_path_edges = [(node, node + step) for node in range(11) for step in (1, 2)]
    long_path_edges = list(pairwise([0, *range(100, 120), 12]))
    leaf_edges = [(0, node) for node in range(1000, 1500)]
    edge_counts = []

    def materialise_and_count_edges(df, folder=None):
        df = materialised(df, folder)
        if sorted(df.columns) == ["dst", "length", "src"]:
            edge_counts.append(df.count())
        return df

    monkeypatch.setattr(
        "logwake.operators.graphs.materialised", materialise_and_count_edges
    )
    depths = shortest_path_lengths(
        table(spark, "src dst", short_path_edges + long_path_edges + leaf_edges),
        spark.range(1).toDF("node"),
    )
    expected = {node: (node + 1) // 2 for node in range(13)} | {
        node: node - 99 for node in range(100, 120)
    }
    assert dict(depths.collect()) == expected | {node: 1 for _, node in leaf_edges}
    assert edge_counts and max(edge_counts) < len(short_path_edges + long_path_edges)


def test_drop_fields_raises_on_unknown_field(spark):
    with pytest.raises(ValueError, match="useragent"):
        drop_fields(spark.range(1), "useragent")
