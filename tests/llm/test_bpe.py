"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

from __future__ import annotations

import base64
import hashlib
import random
import time
import unicodedata
from itertools import product

import pytest
import tiktoken

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, table
from wakeline.llm.bpe import SPLIT_PATTERN, BytePairCodec


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.from_ranks(spark)


def build_tiktoken_encoding(codec: BytePairCodec) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in codec.tokens.value.items()}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trip(spark, codec: BytePairCodec, rows: list[tuple]) -> None:
    encode = build_tiktoken_encoding(codec).encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        codec.round_trip(
            with_conflicting_columns(create_documents_df(spark, rows)).coalesce(2)
        ),
        expected,
    )


def test_round_trips_edge_cases_and_long_words(spark, codec):
    rng = random.Random(0)
    chars = [
        chr(code)
        for code in range(0x1F700)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    texts = [
        "it's  we'RE\n\n  <|endoftext|> 12345 \u0085\x1c x  ",
        "".join(
            rng.choice(["", " ", "a"]) + char
            for char in chars[:12_000] + rng.sample(chars, 5000)
        ),
        "a" * 30_001 + " " * 20_000 + "=" * 9_999 + "ha" * 5_000,
        "".join(rng.choices("etaoinshr", k=3000)),
        "".join(rng.choices("0123456789", k=2000)) + "中文字" * 700,
    ]
    assert_round_trip(spark, codec, edge_case_rows() + list(enumerate(texts)))


def test_round_trips_100k_character_words_within_time_limit(spark, codec):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(alphabet, k=100_000))
        for alphabet in ("abcdefghijklmnopqrstuvwxyz", "etaoin", "01")
    ]
    start_time = time.perf_counter()
    # The last text's first character shifts all later tokens, so no chunk boundary lines up with a token boundary.
    assert_round_trip(spark, codec, list(enumerate([*texts, "t" + "a" * 100_001])))
    assert time.perf_counter() - start_time < 30


def test_round_trips_with_out_of_order_merge_ranks(spark, tmp_path):
    rng = random.Random(1)
    merged_tokens = [
        bytes(letters) for n in range(2, 6) for letters in product(b"ab", repeat=n)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged_tokens, 45)
    (tmp_path / "ranks").write_text(
        "".join(f"{base64.b64encode(t).decode()} {n}\n" for n, t in enumerate(tokens))
    )
    words = [
        "".join(rng.choices("ab", weights=[1, n % 7], k=rng.randint(1, 150)))
        for n in range(300)
    ]
    words += ["".join(rng.choices("ab", weights=[1, n], k=3000)) for n in range(8)]
    assert_round_trip(
        spark,
        BytePairCodec.from_ranks(spark, str(tmp_path / "ranks")),
        list(enumerate(words)),
    )


def test_decodes_stored_ids_and_returns_null_for_invalid_ids(spark, codec):
    ids = codec.encode(create_documents_df(spark, [(1, "grüß dich")])).first().ids
    rows = [
        (1, ids),
        (2, []),
        (3, None),
        (4, [*ids, 10**6]),
        (5, [None]),
        (6, [10**6]),
        (7, ids[:1]),
    ]
    first_token = codec.tokens.value[ids[0]]
    expected = [
        (1, "grüß dich".encode()),
        (2, b""),
        (3, None),
        (4, None),
        (5, None),
        (6, None),
        (7, first_token),
    ]
    assert_same_rows(
        codec.decode(table(spark, "doc_id bigint, ids array<int>", rows).coalesce(1)),
        expected,
    )


def test_empty_input_returns_no_rows(spark, codec):
    assert codec.round_trip(create_documents_df(spark, [])).isEmpty()
