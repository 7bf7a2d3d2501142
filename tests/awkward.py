"""Generate a small test dataset with a high density of edge cases.

All data is synthetic, including the malformed payloads. Values are sampled from short lists to produce ties, time
gaps that fall exactly on thresholds, antimeridian crossings and positions at the poles.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, at
from wakeline.functions.status import STATUS_LABELS
from wakeline.sources.tables import TABLE_SCHEMAS

HOT_KEY_IMO = 1999997
IMO_NUMBERS = [HOT_KEY_IMO] * 5 + [1, 2, 3, 4, 5, 6, 0, -7, None]
VESSEL_NAMES = [
    "NORDIC STAR",
    "NORDIC STAR",
    "nordic star",
    " Star",
    "élan",
    "Zed",
    "Éo_2 100%",
    "ЗОРЯ 丸",
    '"Q"',
    "",
    None,
]
STATUS_CODES = [0, 0, 0, 1, 1, 1, 5, 5, 5, 8, 2, 6, 14, 12, 99, -1, None]
SPEEDS = [0.0, 0.0, 0.5, 0.5, 1.0, 3.0, 12.0, 12.5, 60.0, 102.3, -1.0, math.nan, None]
PORT_TEXTS = [
    "Alpha - X",
    "Alpha - X",
    "Alpha - X",
    "alpha - X",
    "Beta - X",
    "Ängel",
    "Y",
    "",
    None,
]
RAW_DESTINATIONS = [
    *(
        "XA BCD",
        "XABCD",
        "xa bcd",
        "XA  BCD",
        "XABCD ANCH",
        " XABCD",
        "XA BCD > NA 002",
        "XABCD>NA2E3",
        "A > B > NA 2E3",
    ),
    *(
        "XA BCD > ",
        " > XB EFG",
        "XA ",
        "DUBAI",
        "ßa bcd",
        "Rotterdam",
        "ROTERDAMM",
        "RÖTTER-DAM",
        "OTTERDA",
        "Amsterdam",
    ),
    *("SAO PAULO", "FOR ORDERS", "XB 180", "XB BAD", "", None),
]
POSITIONS = [
    *(
        (10.1, 10.0),
        (10.100004, 10.000004),
        (10.10002, 10.0),
        (10.103, 10.001),
        (10.107, 10.009),
        (10.4, 10.0),
    ),
    *(
        (9.0, 10.0),
        (10.25, 11.0),
        (0.0, 179.9),
        (0.001, -179.999),
        (0.001, 180.0),
        (0.002, -180.0),
        (0.003, 179.999),
    ),
    *(
        (70.0, 0.0),
        (89.9, 20.0),
        (-30.0, -30.0),
        (40.0, 40.0),
        (40.001, 40.001),
        (40.0, 40.0),
        (85.0, 100.0),
        (-90.0, 5.0),
    ),
    *((91.0, 181.0), (90.5, 20.5), (math.nan, 10.0), (None, 10.0), (None, None)),
]
PORTS = [
    *(
        ("Alpha", "X", 10.0, 10.0),
        ("Alpha", "X", 10.0, 10.0),
        ("Alpha", None, 10.0, 10.0),
        ("Beta", "X", 10.53, 10.07),
    ),
    *(
        ("Gamma", "Y", 0.02, -179.9),
        ("North", "Z", 70.9, 0.0),
        ("East", "Z", 70.0, 1.5),
        (None, None, -30.0, -30.0),
    ),
    *(
        ("Ice", "", 89.7, 20.3),
        ("Swapped", "Y", 91.2, 20.4),
        ("Nowhere", "Y", None, 1.0),
        ("Void", "Y", math.nan, 10.0),
    ),
]
LOCATION_CODE_ROWS = [
    ("XA", "BCD", "Rotterdam", "1-3-----", "5155N 00430E"),
    ("XA", "BCD", "Old Rotterdam", "1-------", "5154N 00430E"),
    ("XA", "BCD", "", "--3-----", None),
    ("XA", None, ".HEADING", "1-------", None),
    ("XA", "", "Empty code", "1-------", "0000N 00000E"),
    ("NA", "002", "São Paulo", "1-------", "2332S 04637W"),
    ("NA", "2E3", 'Quay, "North"\nSide ', "1-------", "9000S 18000W"),
    ("XB", "EFG", None, "1-------", "1060N 01000E"),
    ("XB", "180", "Potterdam", "1-------", "0000N 18001E"),
    ("XB", "BAD", "Amsterdam", "-2------", "5155N  0430E"),
    ("DU", "BAI", "Not a city", None, "0101S 00101W"),
    (None, "ZZZ", "Ottertan", "1-------", "0101N 00101E"),
]
_REPORT_CORRUPTIONS = [
    lambda report: {**report, "imo": str(report["imo"])},
    lambda report: {**report, "imo": 2**40},
    lambda report: {**report, "imo": False},
    lambda report: {**report, "imo": ""},
    lambda report: {
        "IMO" if key == "imo" else key: value for key, value in report.items()
    },
    lambda report: {
        **report,
        "vesselName": 77,
        "tags": ["a", {"b": None}],
        "flag": True,
    },
    lambda report: {**report, "position": None},
    lambda report: {**report, "position": [1, 2]},
    lambda report: {
        **report,
        "position": {**report["position"], "latitude": "5.5", "heading": 3},
    },
    lambda report: {
        **report,
        "position": {**report["position"], "navigationalStatus": 5.0, "speed": 7},
    },
    lambda report: {
        **report,
        "position": {**report["position"], "navigationalStatus": "5"},
    },
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    rows_by_table = {
        "position_history": [
            _to_history_row(report) for report in _generate_reports(rng, 900)
        ],
        "position_reports": [
            _to_archive_row(report) for report in _generate_reports(rng, 500)
        ]
        + [(1, None, None, None, None, None)],
        "bronze_log": [
            (key, value, at(rng.choice([2, 24, 24.5, 50, 200])))
            for key, value in _generate_messages(rng, 500)
        ],
        "topic_messages": [
            (
                key and key.encode(),
                value if value is None else value.encode(),
                "ships",
                offset % 3,
                offset,
                at(offset / 9),
                0,
            )
            for offset, (key, value) in enumerate(_generate_messages(rng, 150) * 2)
        ],
        "fleet_snapshots": [
            (
                snapshot_id,
                rng.choice([1, 1, 1, 2, 3]),
                at(snapshot_id // 2),
                rng.choice([200] * 9 + [401, 429, 503]),
                _random_response_body(rng),
            )
            for snapshot_id in range(90)
        ],
        "location_codes": [
            (country, code, name, None, *rest)
            for country, code, name, *rest in LOCATION_CODE_ROWS
        ],
        "ports": [(city, None, *rest) for city, *rest in PORTS],
    }
    for name, rows in rows_by_table.items():
        pq.write_table(
            create_arrow_table(TABLE_SCHEMAS[name], rows),
            output_dir / f"{name}.parquet",
        )


def _generate_reports(rng: random.Random, count: int) -> list[dict]:
    """Generate position reports whose fields usually carry over per vessel, producing runs of equal values."""
    state_by_imo: dict[int | None, dict] = {}
    reports = []
    for _ in range(count):
        imo = rng.choice(IMO_NUMBERS)
        vessel = state_by_imo.setdefault(imo, {"hours": 0})
        vessel["hours"] += rng.choice(
            [0, 1 / 60, 0.5, 1, 1, 2, 3]
            if imo == HOT_KEY_IMO
            else [0, 0.5, 1, 1, 2, 3, 6, 12, 13, 24]
        )
        choices = {
            "name": VESSEL_NAMES,
            "code": STATUS_CODES,
            "speed": SPEEDS,
            "at": POSITIONS,
            "typed": RAW_DESTINATIONS,
            "port": PORT_TEXTS,
        }
        for key, values in choices.items():
            if key not in vessel or rng.random() < 0.4:
                vessel[key] = rng.choice(values)
        timestamps = {
            "stamp": _random_timestamp_text(rng, vessel["hours"]),
            "eta": _random_timestamp_text(
                rng, vessel["hours"] + rng.choice([-5, 24, 90])
            ),
        }
        reports.append(
            {
                **vessel,
                **timestamps,
                "imo": imo,
                "course": rng.choice([0.0, 87.5, 360.0, math.nan, None]),
            }
        )
    # Duplicate a sample of rows once, and a single hot-key row many times.
    duplicates = rng.sample(reports, count // 10) + [
        next(row for row in reports if row["imo"] == HOT_KEY_IMO)
    ] * (count // 10)
    return rng.sample(reports + duplicates, len(reports) + len(duplicates))


def _random_timestamp_text(rng: random.Random, hours: float) -> str | None:
    time = at(round(hours * 60) / 60)
    valid = [f"{time.isoformat()}Z"] * 20 + [
        time.isoformat(),
        f"{time.isoformat()}.000Z",
        f"{time.isoformat()}.25Z",
    ]
    with_offset = [
        f"{(time + timedelta(hours=2)).isoformat()}+02:00",
        f"{(time - timedelta(hours=11.5)).isoformat()}-11:30",
    ] * 2
    invalid = [
        None,
        "",
        "N/A",
        "2025-02-30T10:00:00Z",
        "2025-03-01T24:00:00Z",
        f"{time}",
        "1970-01-01T00:00:00Z",
    ]
    return rng.choice(valid + with_offset + [rng.choice(invalid)] * 3)


def _to_history_row(report: dict) -> tuple:
    status = STATUS_LABELS.get(report["code"])
    details = (report["stamp"], report["eta"], report["typed"], report["port"])
    return (
        report["imo"],
        report["name"],
        *report["at"],
        report["course"],
        report["speed"],
        status,
        *details,
    )


def _to_archive_row(report: dict) -> tuple:
    position = (
        *report["at"],
        report["course"],
        report["speed"],
        report["code"],
        report["stamp"],
    )
    return (
        report["imo"],
        report["name"],
        position,
        report["typed"],
        report["eta"],
        "free text",
    )


def _generate_payloads(rng: random.Random, count: int) -> list[dict]:
    keys = (
        "latitude",
        "longitude",
        "course",
        "speed",
        "navigationalStatus",
        "timeStamp",
    )
    payloads = []
    for imo, name, position, ais_destination, eta, destination in map(
        _to_archive_row, _generate_reports(rng, count)
    ):
        fields = {
            key: value if value == value else None for key, value in zip(keys, position)
        }
        payload = dict(
            imo=imo,
            vesselName=name,
            position=fields,
            destinationFromAIS=ais_destination,
            etaFromAIS=eta,
            destination=destination,
        )
        payloads.append(
            rng.choice(_REPORT_CORRUPTIONS)(payload) if rng.random() < 0.15 else payload
        )
    return payloads


def _generate_messages(
    rng: random.Random, count: int
) -> list[tuple[str | None, str | None]]:
    def to_message(payload: dict) -> tuple[str | None, str | None]:
        text = json.dumps(payload)
        malformed = [
            None,
            "",
            "null",
            "<html>",
            text[: len(text) // 2],
            f"[{text}]",
            f"{text} x",
            text + text,
            text.replace('"', "'"),
        ]
        key = rng.choice([str(payload.get("imo"))] * 18 + ["1", None])
        return key, rng.choice(malformed) if rng.random() < 0.1 else text

    return [to_message(payload) for payload in _generate_payloads(rng, count)]


def _random_response_body(rng: random.Random) -> str | None:
    entries = [
        *_generate_payloads(rng, 12),
        *rng.sample([None, 5, [{"imo": 9}], '{"imo": 9}', {}], 2),
    ]
    text = json.dumps(
        rng.sample(entries, len(entries)), separators=(",", ":"), ensure_ascii=False
    )
    return rng.choice(
        [text] * 16
        + [None, " null\n", "[ ]", "[null]", text[:-1], f"{text}]", '{"imo":1}', ""]
    )
