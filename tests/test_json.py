"""Tests for strict JSON parsing. All payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, get_data_dir, to_records, table
from wakeline import schemas
from wakeline.functions.json_text import parse_array
from wakeline.operators import reports, snapshots
from wakeline.plans import steps

REPORT_JSON = (
    '{"imo": 7, "vesselName": "A \\"B\\"", "position": {"latitude": 1.5, "longitude": -2, "navigationalStatus": 5, '
    '"timeStamp": "2025-03-01T00:00:00Z"}, "extra": [1, {"a": null}], "etaFromAIS": "x"}'
)


def bronze(spark, payloads):
    return table(
        spark,
        schemas.BRONZE_SCHEMA,
        [(str(index), payload, at(0)) for index, payload in enumerate(payloads)],
    )


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return ValueError


def generate_corrupted_texts(text: str, num_mutations: int) -> list[str]:
    rng = random.Random(1)
    variants = [text[:end] for end in range(len(text) + 1)]
    for _ in range(num_mutations):
        start = rng.randrange(len(text) + 1)
        variants.append(
            text[:start]
            + rng.choice([*"{}[],:\"'\\ 0x.\n", "", "NaN", "},{"])
            + text[start + rng.randrange(3) :]
        )
    return variants


def test_payload_must_be_exactly_one_json_object(spark):
    payloads = generate_corrupted_texts(REPORT_JSON, 6000) + [
        f" {REPORT_JSON}\n",
        REPORT_JSON * 2,
        f"{REPORT_JSON},{REPORT_JSON}",
        f"{REPORT_JSON}]",
        f"[{REPORT_JSON}]",
        "null",
        "5",
    ]
    parsed_rows = to_records(
        reports.with_payload(bronze(spark, payloads)).select(
            "msg_value", F.col("payload").isNotNull().alias("read")
        )
    )
    assert [
        row["msg_value"]
        for row in parsed_rows
        if row["read"] != isinstance(strict_loads(row["msg_value"]), dict)
    ] == []


def test_body_must_be_exactly_one_json_array(spark):
    bodies = generate_corrupted_texts(f'[{REPORT_JSON}, null, "a"]', 3000) + [
        "[]",
        "[][]",
        "[],[]",
        "{}",
        "null",
    ]
    for row in to_records(
        bronze(spark, bodies).select(
            "msg_value", F.array_size(parse_array("msg_value")).alias("length")
        )
    ):
        expected = strict_loads(row["msg_value"])
        assert row["length"] == (
            len(expected) if isinstance(expected, list) else None
        ), row["msg_value"]


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        '{"imo": "7", "vesselName": "A"}': (None, "A", None, None),
        '{"imo": 2147483648, "vesselName": "A"}': (None, "A", None, None),
        '{"IMO": 7, "vesselName": 77}': (None, "77", None, None),
        '{"imo": 7, "vesselName": {"a": 5.0}, "position": 3}': (
            7,
            '{"a":5.0}',
            None,
            None,
        ),
        '{"position": {"latitude": "5.5", "navigationalStatus": 1}, "imo": 7}': (
            7,
            None,
            None,
            1,
        ),
        '{"position": {"latitude": "NaN", "navigationalStatus": 1.0}, "imo": 7}': (
            7,
            None,
            None,
            None,
        ),
        '{"position": {"navigationalStatus": [1], "latitude": 5}, "imo": -7}': (
            -7,
            None,
            5.0,
            None,
        ),
    }
    parsed_df = reports.parse_reports(bronze(spark, cases)).select(
        "imo", "vessel_name", "latitude", "status_code"
    )
    assert_same_rows(parsed_df, cases.values())


def test_payload_struct_has_only_declared_fields(spark):
    assert steps.parse_report(spark, get_data_dir("sf0.001")).select(
        "payload.*"
    ).columns == list(schemas.REPORT_FIELDS)


def test_duplicate_key_uses_last_value(spark):
    profile_df = reports.profile_payload_fields(
        bronze(
            spark,
            [
                '{"a": 1, "position": {"x": 1}, "a": "1", "position": {"y": [], "y": true}}'
            ],
        )
    )
    assert_same_rows(
        profile_df.select("field", "json_type", "n_rows"),
        [("a", "string", 1), ("position", "object", 1), ("position.y", "boolean", 1)],
    )


def test_messages_preserve_source_json_object(spark):
    entries = [
        *(
            {"imo": 7, "status": 5.0, "note": None, "name": "É\n"},
            None,
            {"imo": 0},
            {"imo": "0"},
            {"imo": 0.0},
            {"imo": ""},
        ),
        *(
            {"imo": True},
            {"imo": "false"},
            '{"imo": 8}',
            {"imo": 2.5},
            {"imo": [1]},
            {"IMO": 9},
            {"imo": 10**25},
        ),
    ]
    polls_df = table(
        spark,
        schemas.SNAPSHOT_SCHEMA,
        [
            (1, 1, at(0), 200, json.dumps(entries, indent=2)),
            (2, 1, at(1), 503, '[{"imo": 1}]'),
        ],
    )
    messages = to_records(snapshots.to_messages(polls_df).orderBy("entry_no"))
    assert [(row["entry_no"], row["msg_key"].decode()) for row in messages] == [
        *((1, "7"), (4, "0"), (8, "false"), (10, "2.5"), (13, str(10**25)))
    ]
    for row in messages:
        assert repr(json.loads(row["msg_value"])) == repr(entries[row["entry_no"] - 1])


def test_preserves_numbers_beyond_double_range_or_precision(spark):
    numbers = [
        "1e999",
        "-1E-999",
        "0.1234567890123456789012",
        "9007199254740993.0",
        "-2.5e+3",
        "0.123456789012345",
    ]
    other_fields = (
        '"n1": "n2", "s": "s\\"n3\\" 1e5 \\\\", "": [true, false, null, -0.0, 5.0, 5]'
    )
    entries = [
        f'{{"imo": 7, "x": {{"y": [{number}]}}, {other_fields}}}' for number in numbers
    ] + ['{"imo": 1e999}']
    bodies = [f'[1e5, "n1", null, {entry}]' for entry in entries] + [
        '[{"imo": 7, 1e5: 1}]',
        '[{"imo": 7, "x": 1e5e}]',
    ]
    polls_df = table(
        spark,
        schemas.SNAPSHOT_SCHEMA,
        [(snapshot_id, 1, at(0), 200, body) for snapshot_id, body in enumerate(bodies)],
    )
    messages = to_records(snapshots.to_messages(polls_df).orderBy("snapshot_id"))
    assert [(row["snapshot_id"], row["entry_no"]) for row in messages] == [
        (n, 4) for n in range(len(entries))
    ]
    for row, entry in zip(messages, entries):
        assert repr(json.loads(row["msg_value"], parse_float=Decimal)) == repr(
            json.loads(entry, parse_float=Decimal)
        )


def test_batch_steps_produce_consistent_messages(spark):
    data_dir = get_data_dir("sf0.001")
    entries = {
        (row["snapshot_id"], row["entry_no"]): row["report"]
        for row in to_records(steps.explode_snapshot(spark, data_dir))
    }
    messages = to_records(steps.encode_message(spark, data_dir))
    assert messages and all(
        row["msg_value"].decode() == entries[row["snapshot_id"], row["entry_no"]]
        for row in messages
    )
    bronze_df = steps.bronze_from_snapshots(spark, data_dir).select(
        "msg_key", "msg_value"
    )
    assert_same_rows(
        bronze_df,
        [(row["msg_key"].decode(), row["msg_value"].decode()) for row in messages],
    )
