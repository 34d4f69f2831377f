"""Boundary tests for reports and monitors, using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest

from logwake.functions.times import DAY, HOUR
from logwake.plans import live, reports
from tests.comparing import collect_rows
from tests.samples import (
    timestamp_at,
    make_delivery,
    make_json_line,
    make_message,
    make_record,
    write_data_folder,
)

FIRST_DAY = date(2025, 3, 1)
MICROSECOND = 1e-6


@pytest.fixture
def result(spark, tmp_path):
    def run_plan(
        plan, rows: list[dict], table_name: str = "request_logs"
    ) -> list[tuple]:
        return collect_rows(
            plan(spark, write_data_folder(tmp_path, **{table_name: rows}))
        )

    return run_plan


def make_raw_row(value: str, seconds: float = 0) -> dict:
    return {
        "source_file": f"{seconds}.json",
        "file_time": timestamp_at(seconds),
        "value": value,
    }


def test_session_continues_across_exact_thirty_minute_gap_and_midnight(result):
    rows = [
        make_record(-900, "/a"),
        make_record(900, "/c"),
        make_record(900, "/b"),
        make_record(2700 + MICROSECOND, "/d"),
    ]
    assert result(reports.user_sessions, rows) == [
        ("u1", timestamp_at(-900), timestamp_at(900), 3, 600, "/a", "/c"),
        (
            "u1",
            timestamp_at(2700 + MICROSECOND),
            timestamp_at(2700 + MICROSECOND),
            1,
            200,
            "/d",
            "/d",
        ),
    ]
    assert result(reports.page_transitions, rows) == [
        ("/a", "/b", 1, 1.0),
        ("/b", "/c", 1, 1.0),
    ]


def test_peak_rate_excludes_request_exactly_sixty_seconds_earlier(result):
    rows = [make_record(seconds) for seconds in (0, 60, 60, 120 - MICROSECOND, 120)]
    assert result(reports.ip_peak_rate, rows) == [
        ("192.0.2.1", 5, 3, timestamp_at(120 - MICROSECOND))
    ]


@pytest.mark.parametrize(("busy_windows", "p95"), [(14, 0), (15, 200)])
def test_p95_bandwidth_is_274th_smallest_window_volume(result, busy_windows, p95):
    rows = [make_record(300 * i) for i in range(1, busy_windows + 1)] + [
        make_record(0, num_bytes=-1)
    ]
    assert result(reports.daily_peak_bandwidth, rows) == [
        (FIRST_DAY, 200 * busy_windows, 200, timestamp_at(300), p95)
    ]


def test_funnel_steps_require_strictly_increasing_timestamps_on_same_day(result):
    steps = ["/catalog/a", "/cart", "/checkout", "/checkout/done"]
    times_by_user = {
        "in order": (0, MICROSECOND, 2, 3),
        "tied": (0, 1, 1, 2),
        "overnight": (DAY - 1, DAY, DAY + 1, DAY + 2),
    }
    rows = [
        make_record(seconds, path, user_id=user)
        for user in times_by_user
        for seconds, path in zip(times_by_user[user], steps)
    ]
    assert result(reports.path_funnel, rows) == [
        (FIRST_DAY, 1, 3),
        (FIRST_DAY, 2, 2),
        (FIRST_DAY, 3, 1),
        (FIRST_DAY, 4, 1),
    ]


def test_incident_spans_midnight_and_ends_below_twenty_percent_error_rate(result):
    def make_window_records(start, n_errors, n_successes):
        error_records = [
            make_record(start, http_response=500, user_id=f"u{i}")
            for i in range(n_errors)
        ]
        return error_records + [make_record(start)] * n_successes

    rows = (
        make_window_records(-300, 3, 12)
        + make_window_records(0, 4, 0)
        + make_window_records(300, 3, 13)
        + make_window_records(600, 3, 0)
        + make_window_records(900, 2, 0)
    )
    assert result(reports.error_incidents, rows) == [
        (timestamp_at(-300), timestamp_at(300), 19, 7, 4),
        (timestamp_at(600), timestamp_at(900), 3, 3, 3),
    ]


def test_user_is_active_for_seven_days_and_retained_on_return(result):
    rows = [
        make_record(0),
        make_record(0, user_id="u2"),
        make_record(6 * DAY, user_id="u2"),
        make_record(7 * DAY, user_id="u3"),
    ]
    seventh_day = date(2025, 3, 7)
    eighth_day = date(2025, 3, 8)
    expected_active_users = [
        (FIRST_DAY, 2, 2, 2, 2),
        (seventh_day, 1, 2, 2, 0),
        (eighth_day, 1, 2, 3, 1),
    ]
    assert result(reports.rolling_active_users, rows) == expected_active_users
    assert result(reports.retention_cohorts, rows) == [
        (FIRST_DAY, 0, 2, 1.0),
        (FIRST_DAY, 6, 1, 0.5),
        (eighth_day, 0, 1, 1.0),
    ]


def test_impossible_travel_requires_both_distance_and_speed_thresholds(result):
    # Along the equator, nine degrees are 1,000.75 km and four are 445 km.
    waypoints = [(0, 1.0), (HOUR, 10.0), (HOUR, 14.0), (2 * HOUR + 5, 23.0)]
    rows = [make_record(seconds, lat=0.0, lng=lng) for seconds, lng in waypoints]
    assert result(reports.impossible_travel, rows) == [
        ("u1", timestamp_at(0), timestamp_at(HOUR), 0.0, 10.0, pytest.approx(1000.754))
    ]


def test_percentiles_and_ranks_skip_unknown_sizes_and_break_ties_by_user_id(result):
    responses = [
        ("b", 10, 399),
        ("b", 20, 400),
        ("a", 30, 499),
        ("c", 40, 500),
        ("c", -1, 600),
    ]
    rows = [
        make_record(user_id=user, num_bytes=size, http_response=status)
        for user, size, status in responses
    ]
    assert result(reports.path_response_stats, rows) == [("/", 5, 2, 1, 20, 40)]
    assert result(reports.user_bandwidth_ranking, rows) == [
        ("a", 30, 2, 0.7),
        ("b", 30, 3, 1.0),
        ("c", 40, 1, 0.4),
    ]


def test_seven_day_attribution_window_includes_both_endpoints(result):
    week, purchase_path = 7 * DAY, "/checkout/done"
    touchpoints = [
        make_record(-MICROSECOND, "/?ref=old"),
        make_record(0, "/?xref=no&ref=ad&ref=no"),
        make_record(0, "/a?ref=ad"),
    ]
    touchpoints += [
        make_record(5, "/?ref=&ref=no"),
        make_record(week + 2, "/?ref=after"),
    ]
    purchases = [
        make_record(week, f"{purchase_path}?ref=mail"),
        make_record(week + 1, purchase_path),
        make_record(0, purchase_path, user_id="u2"),
    ]
    non_purchases = [
        make_record(9, purchase_path, http_response=302),
        make_record(0, purchase_path, user_id="-"),
    ]
    expected = [("", 1, 1, 1.0), ("ad", 1, 0, 0.5), ("mail", 1, 2, 1.5)]
    assert (
        result(
            reports.purchase_attribution, touchpoints + purchases * 2 + non_purchases
        )
        == expected
    )


def test_backlog_carries_forward_through_days_without_rows(result):
    delayed_delivery = make_delivery(make_message(30), received=2 * DAY + 60)
    rows = [
        delayed_delivery,
        make_delivery(delayed_delivery, received=5 * DAY),
        make_delivery(make_message(60), received=59),
        make_delivery(make_message(10), 60),
    ]
    metrics_by_minute = {
        end: tuple(metrics)
        for end, *metrics in result(reports.topic_backlog, rows, "message_deliveries")
    }
    assert len(metrics_by_minute) == 2 * 1440
    assert [
        metrics_by_minute[timestamp_at(end)]
        for end in (60, 120, 2 * DAY + 60, 2 * DAY + 120)
    ] == [
        (2, 0, 2, 50_000),
        (1, 2, 1, 90_000),
        (0, 0, 1, 1000 * (2 * DAY + 30)),
        (0, 1, 0, None),
    ]


def test_message_is_counted_in_five_sliding_windows(result):
    rows = [
        make_message(0, http_response=500),
        make_message(240, published=240 + DAY),
        make_message(0, published=DAY + 0.001),
    ]
    expected_metrics = [(1, 1, 1.0)] * 4 + [(2, 1, 0.5)] + [(1, 0, 0.0)] * 4
    expected_windows = [
        (timestamp_at(60 * minute), *metrics)
        for minute, metrics in enumerate(expected_metrics, 1)
    ]
    assert (
        result(live.stream_sliding_error_rate, rows, "log_messages") == expected_windows
    )


def test_dead_letters_are_counted_by_publish_time(result):
    # The payloads and the timestamp attribute are intentionally invalid.
    rows = [
        make_message(0, timestamp="bad"),
        make_message(599.999, value="junk"),
        make_message(600) | {"timestamp_attr": None},
    ]
    assert result(live.stream_dead_letter_rate, rows, "log_messages") == [
        (timestamp_at(600), 2, 1, 0.5),
        (timestamp_at(1200), 1, 1, 1.0),
    ]


def test_rollup_counts_distinct_users_per_period_and_includes_negative_bytes(result):
    rows = [
        make_record(0),
        make_record(60 - MICROSECOND, num_bytes=-1),
        make_record(60, user_id="u1 "),
        make_record(timestamp="bad"),
    ]
    expected_totals = [
        ("day", timestamp_at(0), 3, 399, 2),
        ("hour", timestamp_at(0), 3, 399, 2),
    ]
    expected_minutes = [
        ("minute", timestamp_at(0), 2, 199, 1),
        ("minute", timestamp_at(60), 1, 200, 1),
    ]
    assert result(reports.traffic_rollup, rows) == expected_totals + expected_minutes


def test_trend_lookback_is_exactly_sixty_minutes_across_midnight(result):
    rows = [make_record(-60)] * 200 + [make_record(0)] * 10 + [make_record(60)] * 90
    states = {
        minute: state
        for minute, _, _, state in result(reports.minute_traffic_trend, rows)
    }
    expected = {
        -60: "spike",
        0: "normal",
        60: "spike",
        120: "silent",
        HOUR - 60: "silent",
        HOUR: "normal",
    }
    assert len(states) == 2 * 1440
    assert {seconds: states[timestamp_at(seconds)] for seconds in expected} == expected


def test_top_paths_ignore_query_strings_and_break_ties_by_code_point(result):
    rows = [make_record(0, f"/{letter}") for letter in "abcdefghijkZ"] + [
        make_record(0, "/k?x=1", user_id="u2")
    ]
    tied_rows = [
        (FIRST_DAY, rank, f"/{letter}", 1, 1)
        for rank, letter in enumerate("Zabcdefgh", 2)
    ]
    assert result(reports.top_paths_per_day, rows) == [
        (FIRST_DAY, 1, "/k", 2, 2),
        *tied_rows,
    ]


def test_geo_grid_floors_coordinates_and_gives_upper_bounds_separate_cells(result):
    coordinates = [(-0.5, 0.0), (90.0, 180.0), (0.0, 0.0), (90.1, 1.0), (None, 1.0)]
    rows = [make_record(lat=lat, lng=lng) for lat, lng in coordinates]
    assert result(reports.geo_grid_traffic, rows) == [
        (-1, 0, 1, 1, 200),
        (90, 180, 1, 1, 200),
    ]


def test_coordinate_fill_uses_same_timestamp_but_skips_later_rows_and_placeholder_ips(
    result,
):
    located_rows = [
        make_record(10, lat=2.0, lng=1.0),
        make_record(10, lat=1.0, lng=9.0),
        make_record(10, lat=1.0, lng=8.0),
        make_record(ip="-"),
    ]
    rows_to_fill = [
        make_record(10, ip="-", lat=91.0),
        make_record(10 - MICROSECOND, lat=0.0, lng=0.0),
        make_record(10, lat=None),
    ]
    filled_coordinates = [
        row[3:]
        for row in result(reports.fill_missing_coordinates, located_rows + rows_to_fill)
    ]
    assert filled_coordinates == [(None, None), (None, None), (1.0, 8.0)]


def test_user_agent_families_lowercase_only_ascii(result):
    rows = [
        make_record(user_agent=agent) for agent in (" Agent /2", "AGENT", "-", "É/1")
    ]
    expected = [
        (FIRST_DAY, "agent", 2, 0.5),
        (FIRST_DAY, "unknown", 1, 0.25),
        (FIRST_DAY, "É", 1, 0.25),
    ]
    assert result(reports.user_agent_share, rows) == expected


def test_broken_links_exclude_reloads_and_direct_visits(result):
    not_found = {"path": "/gone", "http_response": 404}
    rows = [
        make_record(0, "/a"),
        make_record(1, **not_found),
        make_record(2, **not_found),
        make_record(0, user_id="u2", **not_found),
    ]
    assert result(reports.broken_links, rows) == [("/a", "/gone", 1, 1)]
    assert result(reports.entry_page_bounces, rows) == [
        ("/a", 1, 0, 0.0, 3.0),
        ("/gone", 1, 1, 1.0, 1.0),
    ]


def test_message_published_exactly_at_deadline_is_late(result):
    rows = [
        make_message(0, published=69.999),
        make_message(0, published=70),
        make_message(60, published=130 + DAY),
    ]
    expected_by_lateness = [
        (0, 1, 2, 0, 2),
        (1, 2, 1, 1, 1),
        *((days, 3, 0, 2, 0) for days in range(2, 8)),
    ]
    assert (
        result(reports.allowed_lateness_profile, rows, "log_messages")
        == expected_by_lateness
    )
    expected_by_grace_period = [(5, 0, 3, 0, 2), (10, 1, 2, 0, 2), (30, 2, 1, 1, 1)]
    assert (
        result(reports.grace_period_profile, rows, "log_messages")[3:6]
        == expected_by_grace_period
    )


def test_lag_percentiles_deduplicate_redeliveries_and_are_not_interpolated(result):
    rows = [make_message(100 - lag, published=100) for lag in (-1, *range(1, 20))]
    expected = [(timestamp_at(0), 20, 9_000_000, 18_000_000, 19_000_000, 19_000_000)]
    assert (
        result(reports.delivery_lag_by_hour, rows + rows[:5], "log_messages")
        == expected
    )


def test_clock_skew_compares_minute_buckets_not_elapsed_time(result):
    cross_minute, same_minute = (
        make_message(attribute_time, timestamp=make_record(payload_time)["timestamp"])
        for attribute_time, payload_time in ((60, 60 - MICROSECOND), (59, 0))
    )
    expected = [(FIRST_DAY, 0, 1, 0.5), (FIRST_DAY, 1, 1, 0.5)]
    assert (
        result(
            reports.clock_skew_profile,
            [cross_minute, cross_minute, same_minute],
            "log_messages",
        )
        == expected
    )


def test_retries_and_redeliveries_are_counted_on_first_publish_date(result):
    rows = [make_message(0)] * 2 + [make_message(0, published=DAY), make_message(1)]
    assert result(reports.repeated_delivery_profile, rows, "log_messages") == [
        (FIRST_DAY, 2, 1, 1, 1.0)
    ]


def test_file_delay_is_measured_in_calendar_days(result):
    rows = [
        make_raw_row(make_json_line(0), DAY - 1),
        make_raw_row(make_json_line(DAY - 1), DAY),
    ]
    assert result(reports.file_delay_profile, rows, "log_lines") == [
        (FIRST_DAY, 0, 1, 0.5),
        (FIRST_DAY, 1, 1, 1.0),
    ]


def test_schema_drift_uses_only_last_value_of_each_top_level_key(result):
    # The last line is intentionally malformed.
    rows = [
        make_raw_row('{"ip":1,"ip":"2","IP":null}'),
        make_raw_row("{extra:{'ip':[]},ip:''}", 5),
        make_raw_row('{"ip":true} junk'),
    ]
    assert result(reports.schema_drift_report, rows, "log_lines") == [
        ("IP", "null", 1, timestamp_at(0), timestamp_at(0), False),
        ("extra", "object", 1, timestamp_at(5), timestamp_at(5), False),
        ("ip", "string", 2, timestamp_at(0), timestamp_at(5), True),
    ]


def test_reconciles_files_and_topic_by_record_regardless_of_duplicates_and_delay(
    spark, tmp_path
):
    lines = [
        make_raw_row(line)
        for line in (
            make_json_line(0),
            make_json_line(0),
            make_json_line(1, lat=None),
            make_json_line(60),
        )
    ]
    messages = [
        make_message(0, published=70),
        make_message(1, lat=None),
        *[make_message(120)] * 2,
    ]
    folder = write_data_folder(tmp_path, log_lines=lines, log_messages=messages)
    expected_minutes = [
        (timestamp_at(0), 3, 1, 1, 1),
        (timestamp_at(60), 1, 0, 0, 1),
        (timestamp_at(120), 0, 2, 0, -2),
    ]
    assert (
        collect_rows(reports.reconcile_batch_stream(spark, folder)) == expected_minutes
    )
    expected_unmatched = [
        (*make_record(60).values(), "files", 1),
        (*make_record(120).values(), "topic", 2),
    ]
    assert collect_rows(reports.unmatched_records(spark, folder)) == expected_unmatched
