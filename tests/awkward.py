"""Generate a small edge-case dataset. All data, including the malformed lines, is synthetic."""

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from flowfence.queries.inputs import TABLE_SCHEMAS
from tests.support import at, make_series_rows, write_rows

BUSY = 4294967295
_EDGE_CASE_COUNTS = [None, -1, 255, 32767, -32768]
_GAP_SECONDS = [
    0,
    1e-6,
    0.5,
    45,
    90,
    90,
    90,
    90,
    179.999999,
    180,
    270,
    900,
    900.000001,
    7200,
]


def _random_count(rng: Random, mean: float = 10) -> int | None:
    if rng.random() < 0.04:
        return rng.choice(_EDGE_CASE_COUNTS)
    spike = rng.randint(10, 60) if rng.random() < 0.05 else 0
    return max(0, round(rng.gauss(mean, 2))) + spike


def _generate_irregular_readings(
    rng: Random, detector: int | None, num_rows: int, time: datetime
) -> list[tuple]:
    rows = []
    for _ in range(num_rows):
        time += timedelta(seconds=rng.choice(_GAP_SECONDS))
        rows.append((detector, time, _random_count(rng)))
    return rows


def readings(rng: Random) -> list[tuple]:
    """A busy detector, daily rhythms, steps, stuck counters, extreme ids and times, and nulls."""
    rows = _generate_irregular_readings(rng, BUSY, 2500, at(-300))
    for detector in (-7, 0, 8, 100, 101, 2**62, None):
        rows += _generate_irregular_readings(rng, detector, 120, at(0))
    rows += _generate_irregular_readings(rng, 9, 120, datetime(1969, 12, 31, 20))
    for detector in range(20, 26):
        steps = range(0, 8700, 8 if detector == 20 else 37)
        seasonal_means = [
            (step, 12 + 9 * math.sin(step / 960 * math.tau + detector % 3))
            for step in steps
        ]
        rows += [
            (detector, at(step + 9000), _random_count(rng, mean))
            for step, mean in seasonal_means
        ]
    rows += make_series_rows(
        30, [level + rng.randint(0, 2) for level in (3, 20, 9, 30) for _ in range(70)]
    )
    rows += make_series_rows(
        31, [0] * 400 + [None] + [0] * 20 + [4] * 19 + [5] * 20 + [None] * 25
    )
    rows += make_series_rows(32, [1] * 40 + [9] * 40 + [1] * 40)
    rows += (
        make_series_rows(33, [None] * 4)
        + make_series_rows(34, [7])
        + make_series_rows(35, [7, 9])
    )
    rows += [
        (detector, None, _random_count(rng))
        for detector in (8, 8, 36, BUSY, None, None)
    ]
    rows += [(detector, at(detector), 3) for detector in range(1000, 1330)]
    rows += rng.sample(rows, 150)
    rng.shuffle(rows)
    return rows


def messages(rng: Random, stored: list[tuple], size: int = 300) -> list[tuple]:
    """Generate new readings and corrections to ``stored``, with arrival-time ties and redeliveries."""
    payloads = _generate_irregular_readings(rng, BUSY, size, at(0)) + rng.sample(
        stored, min(len(stored), 200)
    )
    for detector in (8, 77, None):
        payloads += _generate_irregular_readings(rng, detector, size // 3, at(0))
    payloads += [(8, None, 4), (78, at(0), 5), (78, at(1), 20), (78, at(1), None)]
    payloads += [
        (d, time, _random_count(rng)) for d, time, _ in rng.sample(payloads, size // 2)
    ]
    message_ids = rng.sample(range(len(payloads)), len(payloads))
    rows = [
        (id_, *payload, at(rng.randint(0, 5)))
        for id_, payload in zip(message_ids, payloads)
    ]
    rows += rng.sample(rows, size // 4)
    rng.shuffle(rows)
    return rows


def _generate_point_writes(rng: Random, feed: list[tuple]) -> list[tuple]:
    points = [
        (str(BUSY), t, c)
        for _, t, c in _generate_irregular_readings(rng, BUSY, 900, at(0))
    ]
    for tag in ("8", "08", "8 ", "żółw", "ŻÓŁW", "", None):
        points += [
            (tag, t, c) for _, t, c in _generate_irregular_readings(rng, 0, 60, at(0))
        ]
    points += [("flicker", at(step), 9 * (step % 2)) for step in range(2010)]
    points += [("one", at(0), 1), ("two", at(0), 2**40), ("two", at(1), -(2**40))]
    points += [(str(d), t, 1) for _, d, t, _, _ in feed[:80] if t]
    writes = []
    for tag, time, count in points:
        writes.append(
            ("traffic", {"detector_id": tag, "via": "x"}, time, {"count": count})
        )
    for tag, time, _ in rng.sample(points[:1300], 200):
        measurement = rng.choice(
            ["traffic", "traffic", "anomalies", "Traffic", "supply"]
        )
        tags = rng.choice(
            [{"detector_id": tag}] * 5 + [{}, None, {"Detector_id": "case"}]
        )
        fields = rng.choice([{"count": 40, "diff": -3}] * 3 + [{"volts": 12}, None])
        writes.append((measurement, tags, time, fields))
    rng.shuffle(writes)
    return [(seq - 50, *write) for seq, write in enumerate(writes)]


def _generate_dump_lines(rng: Random) -> list[tuple]:
    header = "COPY public.traffic (detector_id, starttime, count) FROM stdin;"
    valid_lines = [
        "\t".join("\\N" if value is None else str(value) for value in row)
        for detector in (BUSY, 8, None)
        for row in _generate_irregular_readings(rng, detector, 250, at(0))
    ]
    time = "2025-03-09 02:30:00"
    edge_cases = [
        "",
        "\t\t",
        "\\N\t\\N\t\\N",
        f"1\t{time}\t5\n",
        f"1\t{time}\t5\r",
        "\\. ",
        "COPY",
        "x" * 20000,
    ]
    edge_cases += [
        f"{id_}\t{time}\t1"
        for id_ in ("007", "-1", " 1", "9" * 18, "9" * 19, "١", "\\n", "")
    ]
    edge_cases += [
        f"1\t{time}\t{c}"
        for c in ("32768", "-32768", "-32769", "-0", "+1", "1.0", "000001", "1\t")
    ]
    dates = ("2025-02-29", "2024-02-29", "2025-13-01", "2025-3-9")
    times_of_day = (
        "24:00:00",
        "23:59:60",
        "02:30",
        "02:30:00.",
        "02:30:00.1",
        "02:30:00.1234567",
    )
    edge_cases += [f"1\t{date} 00:00:00\t1" for date in dates] + [
        f"1\t2025-03-09 {t}\t1" for t in times_of_day
    ]
    rng.shuffle(valid_lines)
    other_table_lines = [
        "COPY public.traffic_old (a, b, c) FROM stdin;",
        *valid_lines[:150],
    ]
    files = {
        "a.sql": [
            "-- comment",
            valid_lines[0],
            header,
            *valid_lines[:400],
            *edge_cases,
            "\\.",
            valid_lines[1],
            *other_table_lines,
        ],
        "b.sql": [
            *valid_lines[:3],
            *other_table_lines,
            header,
            *valid_lines[400:600],
            header,
            *valid_lines[600:],
        ],
        "c.sql": valid_lines[:5],
    }
    lines = [(name, text) for name, texts in files.items() for text in texts]
    rows = [(7 * index - 100, name, text) for index, (name, text) in enumerate(lines)]
    rng.shuffle(rows)
    return rows


def _findings(rng: Random) -> list[tuple]:
    events = [(rng.randint(90, 130), at(rng.randint(0, 60) * 10)) for _ in range(120)]
    events += [
        (BUSY, time)
        for _, time, _ in _generate_irregular_readings(rng, BUSY, 300, at(0))
    ]
    events += [(detector, at(-10)) for detector in range(200, 400)]
    detector_chain = rng.sample(range(200, 400), 25)
    for edge_index, edge in enumerate(zip(detector_chain, detector_chain[1:])):
        events += [(detector, at(1000 + edge_index)) for detector in edge]
    events += [
        (detector, at(step)) for detector in range(500, 520) for step in (-20, -30)
    ]
    events += [(5, None), (5, None), (6, None), (-3, at(0))]
    rows = []
    for detector, time in events + rng.sample(events, 150):
        flag = rng.choice([None] * 20 + [True, False])
        gap = rng.choice([None, -1, 0, 180_000_000, 86_399_999_999, 618_480_019_999])
        r2 = rng.choice([0.0, 0.25, 3 / 28, 1e-12])
        rows.append(
            (
                detector,
                time,
                rng.randint(5, 7),
                r2,
                flag,
                gap,
                at(rng.choice([20, 30.001])),
            )
        )
    return rows + rows[:20]


def _generate_ledger_rows(rng: Random) -> list[tuple]:
    ids = [-101, -100, -7, 0, 1, 8, 8, 30, 100, 101, None, None]
    rows = [
        (id_, rng.uniform(0, 9), at(rng.choice([20, 21])), id_ is None) for id_ in ids
    ]
    return (
        rows
        + rows[:3]
        + [
            (None, 1e-7, at(22), True),
            (5, 3e12, at(23), True),
            (None, 1.0, at(23), False),
        ]
    )


def _generate_result_lines() -> list[tuple]:
    time = "2025-03-09 02:30:00.000001"
    gap = "0 years 0 mons 99999 days 25 hours 61 mins 7.05 secs"
    edge_case_values = [
        "",
        " ",
        "TRUE",
        "-1",
        "1e3",
        ".5",
        "1.",
        "1,5",
        "9" * 10,
        "9" * 19,
        '"1"',
        "２",
        "false",
    ]
    edge_case_values += [
        "2025-02-30 00:00:00.000000",
        time[:19],
        gap.replace("0 mons", "1 mons"),
        time + "\n",
    ]
    files = {
        "findings_1.csv": ["8", time, "18", "0.10714286", "true", gap, time],
        "ledger_1.csv": ["8", "4.131494", time, "false"],
        "Ledger_2.csv": ["8", "4", time, "true"],
    }
    lines = []
    for name, fields in files.items():
        lines += [(name, ",".join(fields))] * 2 + [
            (name, ""),
            (name, "," * (len(fields) - 1)),
        ]
        for index in range(len(fields)):
            lines += [
                (name, ",".join([*fields[:index], value, *fields[index + 1 :]]))
                for value in edge_case_values
            ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_settings(rng: Random) -> list[tuple]:
    multipliers = [None, 0.0, 0.125, 3.0, -1.0, math.nan, math.inf, -math.inf]
    fractions = [0.5, None, 0.0, 0.875, 1.0, 75.0, -0.25, math.nan, 0.25]
    arrays = [None, [], [None], [1, 1, None, -2], list(range(-500, 0))]
    ids = [BUSY, -7, 0, 8, 9, 100, 101, 999, *range(20, 26), *range(30, 37)]
    return [
        (
            id_,
            multipliers[n % 8],
            rng.choice([None, -1, 0, 20]),
            fractions[n % 9],
            arrays[(n + 3) % 5],
        )
        for n, id_ in enumerate(ids)
    ]


def _generate_reviews(rng: Random, stored: list[tuple]) -> list[tuple]:
    reviewed_readings = rng.sample([row for row in stored if None not in row[:2]], 900)
    reviewed_readings += reviewed_readings[:200] + [
        (8, at(0.001), 50),
        (12345, at(0), 50),
    ]
    return [
        (review_id, detector, time, rng.choice([(count or 0) > 22] * 8 + [None, True]))
        for review_id, (detector, time, count) in enumerate(reviewed_readings)
    ]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Generate every edge-case table and write it to ``data_dir``."""
    rng = Random(seed)
    traffic = readings(rng)
    feed = messages(rng, traffic)
    tables = {
        "traffic": traffic,
        "traffic_extract": [row[1:] for row in traffic[:2000]],
        "traffic_feed": feed,
        "dump_lines": _generate_dump_lines(rng),
        "sensor_points": _generate_point_writes(rng, feed),
        "past_findings": _findings(rng),
        "run_ledger": _generate_ledger_rows(rng),
        "result_lines": _generate_result_lines(),
        "detector_settings": _generate_settings(rng),
        "reading_reviews": _generate_reviews(rng, traffic),
    }
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
