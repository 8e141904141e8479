"""A small synthetic dataset with frequent data quality issues, including corrupt payloads."""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skysift.functions.time import DAY_MS, HOUR_MS, MINUTE_MS
from skysift.schema import READINGS, SAMPLE_FIELDS
from tests.samples import T0, TIMESTAMP_TYPE, sample, telemetry_table

FLIGHTS = (
    "FL-1",
    "fl-1",
    "FL-1 ",
    "",
    'say "hi", twice',
    "Prüfflug-試験",
    "unset clock",
    None,
)

SCHEMAS = {
    "broker_messages": {
        "topic": pa.string(),
        "partition_no": pa.int64(),
        "offset_no": pa.int64(),
        "broker_ts": TIMESTAMP_TYPE,
        "value": pa.binary(),
    },
    "hub_messages": {
        "partition_no": pa.int64(),
        "sequence_no": pa.int64(),
        "enqueued_ts": TIMESTAMP_TYPE,
        "body": pa.binary(),
    },
    "landing_csv": {"file_name": pa.string(), "content": pa.string()},
    "landing_json": {"file_name": pa.string(), "content": pa.string()},
    "flight_log": {
        "entry_id": pa.int64(),
        "flight_id": pa.string(),
        "logged_ts": TIMESTAMP_TYPE,
        "aircraft_id": pa.int64(),
        "site": pa.string(),
        "fault_found": pa.bool_(),
    },
    "emi_calibrations": {
        "calibration_id": pa.int64(),
        "aircraft_id": pa.int64(),
        "valid_from": TIMESTAMP_TYPE,
        "gain": pa.float64(),
        "bias": pa.float64(),
    },
}

# Bursts span minute, period, hour and day boundaries, where slices and buckets are split.
_TIME_BOUNDARIES_MS = (
    MINUTE_MS,
    2 * MINUTE_MS,
    10 * MINUTE_MS,
    HOUR_MS,
    DAY_MS,
    5 * DAY_MS,
)


def write_edge_case_dataset(
    output_dir: Path, seed: int = 1, empty: bool = False
) -> None:
    """Write all seven tables as Parquet. If ``empty`` is set, write only their schemas."""
    rng = random.Random(seed)
    samples = make_edge_case_samples(rng)
    sent_samples = [row for row in samples if rng.random() < 0.15]
    topics = ["flight-telemetry"] * 8 + ["Flight-Telemetry", "status"]
    rows = {
        "broker_messages": [
            (
                rng.choice(topics),
                index % 3,
                index // 3,
                row["ingest_ts"],
                _make_payload(rng, row),
            )
            for index, row in enumerate(rng.choices(sent_samples, k=900))
        ],
        "hub_messages": [
            (index % 2, index // 2, row["ingest_ts"], _make_payload(rng, row))
            for index, row in enumerate(rng.choices(sent_samples, k=400))
        ],
        "landing_csv": [
            (f"{n}.csv", _make_csv_file(rng, rng.choices(sent_samples, k=5 * n)))
            for n in range(14)
        ],
        "landing_json": [
            (f"{n}.json", _make_json_file(rng, rng.choices(sent_samples, k=9 * n)))
            for n in range(8)
        ],
        "flight_log": _make_flight_log(rng),
        "emi_calibrations": _make_calibrations(rng),
    }
    tables = {"telemetry": telemetry_table(samples)}
    for name, columns in SCHEMAS.items():
        tables[name] = pa.table(
            list(map(list, zip(*rows[name]))), schema=pa.schema(columns)
        )
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )


def make_edge_case_samples(rng: random.Random) -> list[dict]:
    """Generate shuffled bursts for every flight, with null keys and all three duplicate types."""
    samples = [
        dict.fromkeys(SAMPLE_FIELDS) | {"ingest_ts": T0 * 1000},
        sample(T0, 7, "single"),
    ]
    samples.append(sample(None, 1, "timeless"))
    for flight_id in FLIGHTS:
        for boundary in _TIME_BOUNDARIES_MS:
            samples += _make_burst(
                rng, flight_id, T0 + boundary - rng.choice([1000, rng.randrange(1500)])
            )
    for row in rng.sample(samples, 60):
        row[rng.choice(["timestamp", "seq", "flight_id"])] = None
    for row in rng.choices(samples, k=400):
        override = rng.choice(
            [{}, {"ingest_ts": row["ingest_ts"] + 1}, {"gx": None}, {"rssi": -1.0}]
        )
        samples.append(row | override)
    rng.shuffle(samples)
    return samples


def _make_burst(rng: random.Random, flight_id: str | None, time_ms: int) -> list[dict]:
    # For the "unset clock" flight, the first burst is before 1970 and the second spans the epoch.
    clock_offset_ms = -T0 - 2 * MINUTE_MS if flight_id == "unset clock" else 0
    interval_ms, seq, emi = (
        rng.choice([5, 7, 10, 10, 20]),
        rng.randrange(3) * 500,
        rng.random(),
    )
    stuck_sensor = {rng.choice(READINGS): rng.choice([None, 0.0, 1.25])}
    rows = []
    for _ in range(rng.randrange(120, 260)):
        num_intervals = rng.choices([1, 0, 2, 40], [94, 2, 3, 1])[0]
        time_ms = time_ms + num_intervals * interval_ms
        seq = seq + max(1, num_intervals)
        emi = rng.choice([0.1, 0.3, 0.9]) if rng.random() < 0.02 else emi
        readings = {
            name: round(rng.gauss(0, 0.5 + 2.5 * emi), 3) for name in READINGS
        } | {
            "gx": rng.choices([round(rng.gauss(0, 40), 1), 2000.0], [99, 1])[0],
            "yaw": round(rng.gauss(2.0 if interval_ms == 7 else 90.0, 1.0), 2) % 360,
            "rssi": float(rng.randrange(-95, -40)),
            "emi_noise": rng.choices(
                [round(emi + rng.gauss(0, 0.02), 4), 0.8], [199, 1]
            )[0],
        }
        if rng.random() < 0.08:
            faults = (
                [None]
                if flight_id == "FL-1"
                else [None, None, math.nan, math.inf, -math.inf]
            )
            readings[rng.choice(READINGS)] = rng.choice(faults)
        delay_ms = rng.choices([rng.randrange(300), 2000, 2001, DAY_MS], [94, 2, 2, 2])[
            0
        ]
        row = sample(time_ms, seq, flight_id, delay_ms, **readings | stuck_sensor)
        rows.append(row | {"timestamp": time_ms + clock_offset_ms})
    return rows


def _make_message(rng: random.Random, row: dict) -> str:
    field_names = [
        name for name in SAMPLE_FIELDS if row[name] is not None or rng.random() < 0.5
    ]
    fields = {name: row[name] for name in field_names}
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.7:
        return text
    overrides = [
        {"altitude": 120.5, "airspeed": 18},
        {"ax": "1.5", "gy": [1], "mz": True, "rssi": "NaN"},
        {"seq": str(row["seq"])},
        {"timestamp": 1.5},
        {"timestamp": 2**70},
        {"flight_id": None, "drone_id": "old", "timestamp": None, "timestamp_ms": T0},
        {"SEQ": 3, "diag": {"seq": 9, "note": 'a "}" b'}},
    ]
    malformed = [
        text[:-9],
        f"[{text}]",
        text + text,
        "not json",
        "12",
        "null",
        "{}",
        "",
        "  ",
    ]
    return rng.choice(
        [json.dumps(fields | override) for override in overrides] + malformed
    )


def _make_payload(rng: random.Random, row: dict) -> bytes | None:
    invalid_utf8 = b'{"timestamp": 1, "seq": 1, "flight_id": "\xff"}'
    return rng.choices(
        [_make_message(rng, row).encode(), None, invalid_utf8], [96, 2, 2]
    )[0]


def _make_json_file(rng: random.Random, rows: list[dict]) -> str:
    line_sep = rng.choice(["\n", "\r\n"])
    return line_sep.join(_make_message(rng, row) for row in rows) + rng.choice(
        ["", line_sep]
    )


def _make_csv_file(rng: random.Random, rows: list[dict]) -> str:
    header = rng.sample([*SAMPLE_FIELDS, "altitude"], rng.choice([20, 21]))

    def format_cell(value: object) -> str:
        text = (
            ""
            if value is None
            else value if isinstance(value, str) else json.dumps(value)
        )
        if "," in text or rng.random() < 0.05:
            return '"' + text.replace('"', '""') + '"'
        return "ovf" if rng.random() < 0.01 else text

    def format_row(row: dict) -> str:
        cells = [format_cell(row.get(name)) for name in header]
        return ",".join(
            rng.choices([cells, cells[:7], [*cells, "1"], []], [91, 3, 3, 3])[0]
        )

    return rng.choice(["\n", "\r\n"]).join([",".join(header), *map(format_row, rows)])


def _make_flight_log(rng: random.Random) -> list[tuple]:
    flight_ids = rng.choices([*FLIGHTS[:-2], "timeless", "never flew"], k=20)
    return [
        (
            entry_id,
            flight_id,
            (T0 + rng.randrange(3, 8) * DAY_MS) * 1000,
            rng.choice([1, 1, 2, 3, None]),
            rng.choice(["Mesa", "MESA", None]),
            rng.choice([True, False, None]),
        )
        for entry_id, flight_id in enumerate(flight_ids)
    ]


def _make_calibrations(rng: random.Random) -> list[tuple]:
    # Some valid_from values tie, and most fall mid-window or have a sub-millisecond offset.
    starts_us = [
        (T0 + boundary) * 1000 + rng.choice([0, 30_000, 40_500])
        for boundary in _TIME_BOUNDARIES_MS[1:]
    ]
    return [
        (
            calibration_id,
            rng.choice([1, 2]),
            rng.choice(starts_us),
            rng.choice([1.2, 0.7, -1.0, None]),
            rng.choice([0.05, 1.0, None]),
        )
        for calibration_id in range(12)
    ]
