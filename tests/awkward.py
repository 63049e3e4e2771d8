"""Generate a full set of small tables covering the edge cases that their schemas allow.

All data is synthetic, including the deliberately corrupted payloads and lines. Values are drawn
from short lists, so that ties, duplicates and values equal to a threshold are common.
"""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    time_at,
    line,
    payload,
    make_reading,
    record,
)

CITIES = [
    ("Daule", -1.6, -1.5, -79.6, -79.5),
    ("Samborondon", -1.55, -1.45, -79.55, -79.45),
    ("Árbol", -2.0, -1.99, -80.0, -79.99),
    ("arbol", 10.0, 10.0, 179.9995, 179.9995),
    ("Vast", -1.52, 60.0, -120.0, -20.0),
    ("Inverted", 5.0, 4.0, 5.0, 4.0),
]
VALID_CITY_NAMES = ["Daule", "Daule", "Samborondon", "Árbol"]
MISSPELT_CITY_NAMES = [
    None,
    "",
    "daule",
    " DAULÉ",
    "Daulé",
    "Daule, Sector 2",
    "Daule\n",
    "ARBOL",
    "007",
]
MISSPELT_CITY_NAMES += ["x" * 241, "x" * 242, "\U0001f50c", "￮", ".", "null"]
VALID_KWH = [0.05, 0.1, 0.15, 1.005, 2.675, 3.0, 3.0, 3.01, 4.5, 7.25]
BAD_KWH = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -0.4, -0.004, 9999.99]
BAD_COORDINATES = [
    (0.0, 0.0),
    (None, -79.5),
    (math.nan, 1.0),
    (999.0, 999.0),
    (85.0, 1.0),
    (0.0, 1.0),
]

BAD_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"PING",
    b"\x8f\xc0\xff",
    b'{"consumption_kWh": "4.0"}',
    b'{"timestamp": 1742252400, "city": "Daule"}',
    b"{'timestamp': '2025-03-17 23:30:00'}",
    b'{"timestamp": "2025-03-17 23:30:00", "city": "Daul\xe9"}',
    b'{"timestamp": "2025-03-17 23:30:00", "location": {"lat": 1}',
    b'{"timestamp": "2025-03-17 23:30:00"} and more',
    b'{"timestamp": "2025-03-17 23:30:00"}{"timestamp": "2025-03-17 23:31:00"}',
    b'{"timestamp": "2025-03-17 23:30:00"},"x":1',
    b'null,"message":{"timestamp": "2025-03-17 23:30:00"}',
    b'[{"timestamp": "2025-03-17 23:30:00", "consumption_kWh": 4}]',
    b'{"Timestamp": "2025-03-17 23:30:00", "consumption_kwh": 4, "city": "Daule"}',
    b'\n{"location": "1,2", "city": 7, "timestamp": "2025-03-17 23:30:00",\n"consumption_kWh": 4} ',
    b'{"x": {"city": "Inner"}, "timestamp": "2025-03-17 23:30:00", "consumption_kWh": 35e-1}',
]
BAD_TIMESTAMPS = [None, "", "no clock", "2025", "23:30:00", "2025-02-30 10:00:00"]
BAD_TIMESTAMPS += ["2025-03-17 25:61:00", "2025-3-17 23:30:00"]
BAD_TIMESTAMPS += ["2025-03-17", "2000-01-01 00:00:05", "1970-01-01 00:00:00"]
BAD_TIMESTAMPS += ["1970-01-01T00:00:00+01:00", "1969-12-31 23:59:30"]

BAD_LINES = [
    None,
    "",
    "hola",
    "a, b, c",
    ", , , , ",
    "2025-03-03 00:00:00,Daule,4.0,1,2",
]
BAD_LINES += ["2025-03-03 00:00:00, Daule", "2025-03-03 00:00:00, Daule, 3.5"]
BAD_NUMBERS = [
    "NaN",
    "Infinity",
    "3.5kWh",
    "4d",
    " 4",
    "4\n",
    "0x1p2",
    "1e999",
    "",
    "-",
    "1_0",
]
EDGE_CASE_NUMBERS = [
    "1.6777216E7",
    "+3.005",
    "4.",
    ".5",
    "-0.0",
    "6.25E-4",
    "3.00499999999999999999",
]
BAD_LABELS = [
    "no clock",
    "2025-02-30 00:00:00",
    "2025-03-03 24:00:00",
    "2025-03-03T00:00:00",
]


def write_tables(folder: Path, seed: int = 1) -> None:
    rng = Random(seed)
    meters = _generate_meters(rng)
    lines = _lines(rng)
    message_ids = rng.sample(range(-500, 10**5), len(lines) - 3) + [
        2**62,
        2**62 + 1,
        2**62 + 2,
    ]
    tables = {
        "cities": CITIES,
        "meters": meters,
        "meter_readings": _readings(rng, meters),
        "meter_reviews": _random_verdict_rows(rng),
        "alert_thresholds": _random_threshold_changes(rng),
        "topic_records": _random_records(rng),
        "feed_messages": [
            (n, time_at(rng.randrange(99)), text) for n, text in zip(message_ids, lines)
        ],
        "archive_lines": [(text,) for text in rng.choices(lines, k=len(lines))],
    }
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        pq.write_table(
            make_arrow_table(name, shuffled),
            folder / f"{name}.parquet",
            row_group_size=500,
        )


def _maybe_replace(rng: Random, value, replacements: list, probability: float = 0.05):
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_meters(rng: Random) -> list[tuple]:
    street_coords = [(-1.5 - 0.0012 * step, -79.5) for step in range(8)]
    coords = (
        street_coords
        + [(-1.995, -79.995)] * 3
        + [(10.0, 179.9995), (10.0, -179.9995), *BAD_COORDINATES]
    )
    return [
        (
            meter_id,
            _maybe_replace(rng, rng.choice(VALID_CITY_NAMES), [None], 0.2),
            rng.choice(["home", "business", None]),
            lat,
            lon,
            _maybe_replace(rng, 60, [None, 0, -5, 7, 30, 1440, 1441, 2**31 - 1], 0.5),
        )
        for meter_id, (lat, lon) in enumerate(coords, start=1)
    ]


def _readings(rng: Random, meters: list[tuple]) -> list[dict]:
    rows = []
    for meter_id, _, _, lat, lon, _ in [
        *meters[:-1],
        (2**62 + 1, None, None, -1.5, -79.5, None),
    ]:
        city, scale, kwh = rng.choice(VALID_CITY_NAMES), rng.choice([1, 2]), 1.0
        if meter_id == 4:
            lat -= 0.02
        hour = rng.choice([-100, 0, 0, 200])
        while hour < 14 * 24:
            kwh = _maybe_replace(rng, kwh, [scale * value for value in VALID_KWH], 0.45)
            event_time = time_at(hours=hour, seconds=rng.choice([0, 0, 59.5, 60]))
            for _ in range(
                _maybe_replace(rng, 1, [2, 3], 0.9 if meter_id == 1 else 0.05)
            ):
                rows.append(
                    make_reading(
                        _maybe_replace(rng, event_time, [None], 0.01),
                        _maybe_replace(rng, kwh, BAD_KWH, 0.02),
                        _maybe_replace(rng, meter_id, [None], 0.01),
                        _maybe_replace(rng, city, MISSPELT_CITY_NAMES),
                        *_maybe_replace(rng, (lat, lon), BAD_COORDINATES),
                        received=event_time
                        + timedelta(days=_maybe_replace(rng, 0, [1, 6], 0.2)),
                    )
                )
            hour += _maybe_replace(rng, 1, [2, 3, 4, 7, 8, 20, 48, 49], 0.06)
    clock_resets = [datetime(2000, 1, 1), datetime(1969, 12, 31, 23, 59, 30)]
    rows += [
        make_reading(event_time, 4.0, meter=2, received=time_at(5))
        for event_time in clock_resets
    ]
    rows.append(make_reading(time_at(7), 1.0) | {"location": None})
    return rows + [make_reading(time_at(hours=30), 3.5)] * (len(rows) // 2)


def _random_verdict_rows(rng: Random) -> list[tuple]:
    return [
        (
            review_id,
            rng.randrange(1, 25),
            date(2025, 3, rng.randrange(3, 17)),
            rng.choice([True, False, False, None]),
        )
        for review_id in range(150)
    ]


def _random_threshold_changes(rng: Random) -> list[tuple]:
    return [
        (
            change_id,
            rng.choice(VALID_CITY_NAMES),
            time_at(days=rng.randrange(-2, 12, 2), seconds=rng.choice([0, 0, 1])),
            rng.choice([None, math.nan, 0.1, 2.0, 4.5]),
        )
        for change_id in range(40)
    ]


def _random_records(rng: Random) -> list[dict]:
    rows, offset = [], 5_000_000_000
    for minute in [*range(-75, 25), *range(45, 70)]:
        for _ in range(rng.randrange(14)):
            appended_at = datetime(2025, 3, 18) + timedelta(
                minutes=minute + rng.random()
            )
            event_time = appended_at.replace(
                second=rng.choice([0, 0, 30]), microsecond=0
            )
            event_time -= timedelta(
                minutes=_maybe_replace(rng, 0, [-3, 1, 2, 5, 21, 41, 42, 65], 0.25)
            )
            local_timestamp = (event_time - timedelta(hours=5)).isoformat() + "-05:00"
            timestamp_variants = [
                local_timestamp,
                event_time.isoformat() + "Z",
                event_time.isoformat() + ".250Z",
                *BAD_TIMESTAMPS,
            ]
            content = payload(
                _maybe_replace(rng, event_time, timestamp_variants, 0.2),
                _maybe_replace(
                    rng, rng.choice(VALID_KWH), [*BAD_KWH, "4.0", "NaN", True], 0.1
                ),
                _maybe_replace(
                    rng, rng.choice(VALID_CITY_NAMES), MISSPELT_CITY_NAMES, 0.1
                ),
                rng.choice(
                    [1, 1, 1, "1", "01", 2, "TMP-001", None, 3 if minute < 0 else 4]
                ),
                *_maybe_replace(rng, (-1.5, -79.5), [*BAD_COORDINATES, ("1", 2)], 0.2),
            )
            content = _maybe_replace(rng, content, BAD_PAYLOADS, 0.1)
            topic = rng.choice(
                ["consumo_daule", "consumo_samborondon", "consumo_Daule"]
            )
            for _ in range(_maybe_replace(rng, 1, [2, 3])):
                offset += _maybe_replace(rng, 1, [2, 10**7])
                rows.append(
                    record(content, offset, appended_at, topic, rng.randrange(2))
                )
    return rows


def _lines(rng: Random) -> list[str | None]:
    def fuzz_number(value: float) -> str:
        return _maybe_replace(rng, str(value), BAD_NUMBERS + EDGE_CASE_NUMBERS, 0.1)

    lines = []
    for _ in range(1_200):
        window_start = time_at(
            rng.randrange(-40, 40), seconds=_maybe_replace(rng, 0, [30])
        )
        text = line(
            _maybe_replace(
                rng, window_start, [*BAD_LABELS, datetime(2000, 1, 1), time_at(days=2)]
            ),
            _maybe_replace(
                rng, rng.choice(VALID_CITY_NAMES), MISSPELT_CITY_NAMES[1:], 0.1
            ),
            fuzz_number(rng.choice(VALID_KWH + VALID_KWH[-3:] * 3)),
            fuzz_number(-1.5000005),
            fuzz_number(-79.5),
        )
        lines.append(_maybe_replace(rng, text, [*BAD_LINES, text + ", relay-2, ok"]))
    return lines + [line(time_at(5), "Daule", 3.5)] * 600
