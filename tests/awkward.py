"""A small synthetic dataset dominated by ties, boundary values and malformed records.

Timestamps lie on a coarse grid with up to one microsecond of jitter, so gaps of exactly a minute, half an hour or
a day are common. The data is skewed, with a third of the rows from one user, and many lines are deliberately corrupted.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from tests.samples import write_data_folder

USERS = ["crawler"] * 6 + [
    "7",
    "7 ",
    "",
    "-",
    "unknown",
    "Émile",
    "ｚ",
    "\U0001f600",
    "a",
    "b",
    "c",
    "d",
]
ADDRESSES = ["192.0.2.1"] * 4 + ["192.0.2.2", "2001:db8::1", "", "-", "unknown"]
POSITIONS = [
    (1.5, -0.5),
    (1.5, -2.5),
    (-1.5, 179.5),
    (90.0, 180.0),
    (48.1, 11.6),
    (0.0, 7.0),
]
INVALID_POSITIONS = [(None, None), (None, 3.0), (0.0, 0.0), (90.5, 0.0), (1.0, -180.5)]
PATHS = [
    "/",
    "/?x=1&ref=a",
    "/catalog/",
    "/catalog/a",
    "/cart",
    "/Cart?ref=é",
    "/checkout",
    "/checkout/done",
]
PATHS += ["/é", "/\U0001f600"]
REQUESTS = [f"GET {path} HTTP/1.1" for path in PATHS] * 2 + [
    "",
    "GET /",
    "GET  /cart HTTP/1.1",
    "GET * HTTP/1.1",
]
AGENTS = [
    "Name/1.0 (x)",
    " NAME /2",
    "Ünï/1",
    "",
    " - ",
    "/1",
    'say "{hi}": 1',
    "tab\tand\\slash",
]
STATUSES = [200] * 4 + [500] * 3 + [199, 299, 399, 400, 404, 404, 499, 599, 600, 0]
SIZES = [-1, 0, 150, 151, 400, 401, 2_500_000, 5_000_000, 1, 5_000_000_000]
INVALID_TIMESTAMPS = [
    "",
    "-",
    "2025-02-30T00:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01 00:00:00",
    "2025-03-01T00:00Z",
]
OFFSETS = [-3600, -1800, -900, -300, -60, -30, 0, 30, 60, 300, 900, 1800, 3600, 5400]
PUBLISH_DELAYS = [
    0,
    0,
    0,
    1,
    39.999,
    40,
    69.999,
    70,
    86400,
    86400.001,
    86469.999,
    86470,
    -86400,
    -86400.001,
    700_000,
]
DELIVERY_DELAYS = [0, 0, 0, 0, -1, 30, 60, 3600, 200_000]
ACCOUNT_CLOSURE_FIELDS = {
    "http_request": "DELETE /account?sure HTTP/1.1",
    "http_response": 204,
}

JSON_MUTATIONS = [
    lambda text: text.replace(", ", ",").replace('": ', '":'),
    lambda text: f" \t{text} ",
    lambda text: text.replace('"ip"', "ip").replace('"lat"', "'lat'"),
    lambda text: '{"num_bytes": "x", "edge": {"ip": [1, {"a": "}"}]}, ' + text[1:],
    lambda text: text[:-1] + ', "user_id": 1.50, "http_response": "2e2", "": true}',
    lambda text: text[:-1] + ', "ip": null}',
    lambda text: text[:-1] + ', "ip": {"v": 4}}',
    lambda text: text[:-1] + ', "num_bytes": 1.5}',
    lambda text: text[:-1] + ",}",
    lambda text: text[:70],
    lambda text: text[:70] + text,
    lambda text: text + text,
    lambda text: f"web[1]: {text}",
    lambda text: f"[{text}]",
    json.dumps,
    lambda text: "",
    lambda text: "null",
]


def write_edge_case_dataset(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    history = _history(rng)

    event_times = [_random_timestamp(rng, 3, [1, 2, 4, 6]) for _ in range(700)]
    recent_records = [_random_record(rng, event_time) for event_time in event_times]
    recent_records[::25] = [
        record | {"user_id": f"new{rng.randrange(5)}"}
        for record in recent_records[::25]
    ]
    recent_records[1:9] = [
        record | ACCOUNT_CLOSURE_FIELDS | {"user_id": "b"}
        for record in recent_records[1:9]
    ]

    lines = [
        _random_log_line(rng, record)
        for record in rng.choices(recent_records, k=700) + history[:40]
    ]
    published_requests = rng.choices(list(zip(event_times, recent_records)), k=800)
    messages = [
        _random_message(rng, message_id, *request)
        for message_id, request in enumerate(published_requests)
    ]
    messages += rng.choices(messages, k=80)
    deliveries = [
        message
        | {
            "delivery_id": -index,
            "received_at": message["publish_time"]
            + timedelta(0, rng.choice(DELIVERY_DELAYS)),
        }
        for index, message in enumerate(messages)
    ]
    return write_data_folder(
        data_dir,
        request_logs=history,
        log_lines=lines,
        log_messages=messages,
        message_deliveries=deliveries,
    )


def _history(rng: random.Random) -> list[dict]:
    history = [
        _random_record(rng, _random_timestamp(rng, 2, [1, 2, 8, 15, 28]))
        for _ in range(900)
    ]
    history += [
        _random_record(rng, datetime(year, 1, 1, tzinfo=UTC)) | {"num_bytes": 0}
        for year in (1969, 1970, 2035)
    ]
    history += [
        history[0] | {"user_id": f"chain{n // 2}", "ip": f"198.51.100.{(n + 1) // 2}"}
        for n in range(24)
    ]
    history += [
        history[1] | ACCOUNT_CLOSURE_FIELDS | {"user_id": user} for user in ("a", "-")
    ]
    return history + rng.choices(history, k=100)


def _random_timestamp(rng: random.Random, month: int, days: list[int]) -> datetime:
    offset = timedelta(
        seconds=rng.choice(OFFSETS), microseconds=rng.choice([0, 0, 0, 0, 1, -1])
    )
    return datetime(2025, month, rng.choice(days), tzinfo=UTC) + offset


def _random_record(rng: random.Random, event_time: datetime) -> dict:
    naive_iso = event_time.strftime("%Y-%m-%dT%H:%M:%S.%f")
    offset_iso = event_time.astimezone(timezone(timedelta(hours=5.5))).isoformat()
    lat, lng = rng.choice(POSITIONS + INVALID_POSITIONS)
    return {
        "user_id": rng.choice(USERS),
        "ip": rng.choice(ADDRESSES),
        "lat": lat,
        "lng": lng,
        "timestamp": rng.choice(
            [f"{naive_iso}Z"] * 8
            + [
                naive_iso,
                f"{naive_iso}999Z",
                offset_iso,
                rng.choice(INVALID_TIMESTAMPS),
            ]
        ),
        "http_request": rng.choice(REQUESTS),
        "user_agent": rng.choice(AGENTS),
        "http_response": rng.choice(STATUSES),
        "num_bytes": rng.choice(SIZES),
    }


def _random_payload(rng: random.Random, record: dict) -> str:
    text = json.dumps(record, ensure_ascii=rng.random() < 0.3)
    return rng.choice(JSON_MUTATIONS)(text) if rng.random() < 0.3 else text


def _random_log_line(rng: random.Random, record: dict) -> dict:
    return {
        "source_file": rng.choice(
            ["web1.json", "WEB1.json", "", "007", "_a/b=c*%2F é"]
        ),
        "file_time": datetime(2025, 3, rng.choice([2, 5, 9]), tzinfo=UTC),
        "value": _random_payload(rng, record),
    }


def _random_message(
    rng: random.Random, message_id: int, event_time: datetime, record: dict
) -> dict:
    sent_at = event_time + timedelta(seconds=rng.choice([0, 0, 0, 0, -1, 90]))
    timestamp_attrs = (
        [str(int(sent_at.timestamp() * 1000))] * 10
        + [sent_at.isoformat()] * 10
        + [None, "soon", "9" * 13]
    )
    return {
        "message_id": message_id,
        "publish_time": event_time + timedelta(seconds=rng.choice(PUBLISH_DELAYS)),
        "timestamp_attr": rng.choice(timestamp_attrs),
        "value": _random_payload(rng, record) + rng.choice([""] * 8 + ["\n", "\r\n"]),
    }
