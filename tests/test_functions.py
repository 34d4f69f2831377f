"""Edge-case tests for column expressions."""

import hmac
import math
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logwake.functions.geo import great_circle_km, grid_cell
from logwake.functions.pseudonyms import hmac_sha256
from logwake.functions.requests import agent_family, request_path
from logwake.functions.times import (
    event_time,
    message_time,
    utc_day,
    truncate_to_millis,
    window_end,
    window_start,
)
from tests.comparing import collect_rows
from tests.samples import timestamp_at, create_dataframe, make_record


def evaluate_column_function(spark, column_fn, values) -> dict:
    input_df = spark.createDataFrame(
        pa.table({"text": pa.array(list(values), pa.string())})
    )
    return dict(collect_rows(input_df.select("text", column_fn(F.col("text")))))


def test_event_time(spark):
    expected = {
        "2025-03-01T00:00:01Z": timestamp_at(1),
        "2025-03-01T00:00:01": timestamp_at(1),
        "2025-03-01T00:00:01.5Z": timestamp_at(1.5),
        "2025-03-01T00:00:00.000001999Z": timestamp_at(0.000001),
        "2025-03-01T05:30:00+05:30": timestamp_at(0),
        "2025-02-28T16:00:00.25-08:00": timestamp_at(0.25),
    }
    invalid_timestamps = [
        *(
            "",
            "now",
            "2025-03-01",
            "2025-03-01 00:00:00",
            "2025-03-01T00:00:00+0100",
            "2025-03-01T00:00:00Z\n",
        ),
        *(
            "2025-02-29T00:00:00Z",
            "2025-03-01T24:00:00Z",
            "2025-03-01T00:00:60Z",
            "0000-00-00T00:00:00Z",
        ),
        *(
            "2025-03-01T00:00:00.Z",
            "2025-03-01T00:00:00.0123456789Z",
            "2025-03-01T00:00:00+01:60",
            "1740787200000",
        ),
    ]
    expected |= dict.fromkeys(invalid_timestamps)
    assert evaluate_column_function(spark, event_time, expected) == expected


def test_message_time(spark):
    expected = {
        "1740787200001": timestamp_at(0.001),
        "0": datetime(1970, 1, 1, tzinfo=UTC),
        "2025-03-01T00:00:01Z": timestamp_at(1),
    }
    expected |= dict.fromkeys([None, "", "pending", "-1", "17407872000010", " 1"])
    assert evaluate_column_function(spark, message_time, expected) == expected


def test_pre_epoch_timestamps_are_floored(spark):
    timestamp = F.lit(datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC))
    columns = [
        window_start(timestamp, 7),
        window_end(timestamp, 7),
        truncate_to_millis(timestamp),
        utc_day(timestamp),
    ]
    assert collect_rows(spark.range(1).select(*columns)) == [
        (
            datetime(1969, 12, 31, 23, 59, 53, tzinfo=UTC),
            datetime(1970, 1, 1, tzinfo=UTC),
            datetime(1969, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC),
            date(1969, 12, 31),
        )
    ]


def test_request_path(spark):
    expected = {
        "GET /a%20b?x=/?y HTTP/1.1": "/a%20b",
        "x /? y": "/",
        "GET /é/ HTTP/2": "/é/",
    }
    expected |= dict.fromkeys(
        [
            "",
            "GET /",
            "GET / ",
            " GET / x",
            "GET  / x",
            "GET /a b x",
            "GET * x",
            "GET a/ x",
        ]
    )
    assert evaluate_column_function(spark, request_path, expected) == expected


def test_agent_family(spark):
    expected = {
        "Name/1.0 (a/b)": "name",
        " Two Words ": "two words",
        "ÜBER/1": "Über",
        "\tX": "\tx",
    }
    expected |= dict.fromkeys(["", " - ", "/1"], "unknown")
    assert evaluate_column_function(spark, agent_family, expected) == expected


def test_grid_cells_are_floored_and_null_for_invalid_coordinates(spark):
    expected = {(-0.5, 0.0): (-1, 0), (90.0, -180.0): (90, -180)}
    expected |= dict.fromkeys(
        [(0.0, 0.0), (90.1, 1.0), (1.0, None), (1e300, 1.0), (math.inf, 1.0)],
        (None, None),
    )
    records = create_dataframe(
        spark, [make_record(lat=lat, lng=lng) for lat, lng in expected]
    )
    assert {
        row[:2]: row[2:]
        for row in collect_rows(records.select("lat", "lng", *grid_cell()))
    } == expected


def test_great_circle_distance(spark):
    routes = [(0, 179.5, 0, -179.5), (10, 20, -10, -160), (5, 5, 5, 5)]
    distances = (
        spark.range(1)
        .select(*(great_circle_km(*map(F.lit, route)) for route in routes))
        .first()
    )
    assert list(distances) == pytest.approx([6371 * math.pi / 180, 6371 * math.pi, 0])


# These are dummy secrets used only for testing.
@pytest.mark.parametrize("secret", ["short", "é" * 40])
def test_pseudonyms_match_standard_hmac(spark, secret):
    expected = {
        text: hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()
        for text in ("", "7", "Émile")
    }
    assert (
        evaluate_column_function(
            spark, lambda column: hmac_sha256(spark, secret, column), expected
        )
        == expected
    )


def test_hmac_key_does_not_leak_into_query_plans(spark, capsys):
    spark.range(1).select(
        hmac_sha256(spark, "AAAAAAAA", F.col("id").cast("string"))
    ).explain(extended=True)
    plans = capsys.readouterr().out.upper()
    assert not any(
        encoded_byte * 8 in plans for encoded_byte in ("A", "41", "77", "1D")
    )
