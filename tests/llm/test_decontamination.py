"""Test the FM-index and benchmark overlap detection against brute-force scans."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_records, table
from wakeline.llm.decontamination import CorpusIndex, decontaminate
from wakeline.llm.fm_index import FMIndex, build_suffix_array

BENCHMARK_SCHEMA = "item_id bigint, text string"


def words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_hits(rows: list[tuple], items: list[tuple], width: int) -> list[tuple]:
    items_by_ngram: dict[tuple, set] = {}
    for item_id, tokens in (
        (item_id, words(text)) for item_id, text in items if words(text)
    ):
        for start in range(max(1, len(tokens) - width + 1)):
            items_by_ngram.setdefault(tokens[start : start + width], set()).add(
                "" if item_id is None else str(item_id)
            )
    results = []
    for doc_id, tokens in ((row[0], words(row[1])) for row in rows):
        ngrams = (
            (start, tokens[start : start + n])
            for start in range(len(tokens))
            for n in range(1, width + 1)
        )
        hits = [(start, ngram) for start, ngram in ngrams if ngram in items_by_ngram]
        hit_positions = {
            pos for start, ngram in hits for pos in range(start, start + len(ngram))
        }
        span_bounds = sorted(hit_positions ^ {pos + 1 for pos in hit_positions})
        matched_ids = sorted(
            {item_id for _, ngram in hits for item_id in items_by_ngram[ngram]}
        )
        results.append(
            (
                doc_id,
                len(tokens),
                span_bounds[::2],
                span_bounds[1::2],
                len(hit_positions),
                matched_ids,
            )
        )
    return results


def assert_hits(hits_df, expected: list[tuple]) -> None:
    assert_same_rows(
        hits_df.select(
            "doc_id", "n_words", "spans.start", "spans.end", "n_hit", "items"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("size", "n_symbols"), [(0, 1), (1, 1), (300, 1), (63, 2), (1000, 3), (1000, 700)]
)
def test_fm_index_locates_all_pattern_occurrences(size, n_symbols):
    rng = np.random.default_rng(size)
    sequence = np.append(
        np.resize(rng.integers(1, n_symbols + 1, size // 3 + 1), size), 0
    ).astype(np.int32)
    symbols = sequence.tolist()
    assert build_suffix_array(sequence).tolist() == sorted(
        range(size + 1), key=lambda start: symbols[start:]
    )

    index = FMIndex.of(sequence, sample_every=5)
    query = np.append(sequence[:-1], rng.choice([-1, *symbols[:-1]], 99))
    starts = rng.integers(len(query) - 6, size=200)
    lengths = rng.integers(1, 7, 200)
    for start, length, low, high in zip(
        starts, lengths, *index.search(query, starts, lengths)
    ):
        pattern = query[start : start + length].tolist()
        expected = [
            pos for pos in range(size) if symbols[pos : pos + length] == pattern
        ]
        assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize("block_bytes", [10**6, 200])
def test_search_handles_edge_cases_with_single_and_multiple_blocks(
    spark, any_size, block_bytes
):
    rng = random.Random(0)
    long_text = edge_case_rows()[3][1]
    items = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(3, 12)))) for n in range(8, 30)
    ]
    items += [
        (1, None),
        (2, " ?! "),
        (None, "İß 中文"),
        (3, long_text[-300:]),
        (3, "one two"),
        (4, "ONE, two"),
    ] * 2
    items += [(5, "q q q q q q q"), (6, "end start"), (7, "äö")]
    rows = [
        (n, " ".join(rng.choices("aBcde", k=rng.randrange(60)))) for n in range(150)
    ]
    rows += [
        *edge_case_rows(),
        (200, "q " * 5000),
        (201, "the end"),
        (202, "start One_Two"),
        (203, "one twos"),
    ]
    index = CorpusIndex.build(
        with_conflicting_columns(create_documents_df(spark, rows)).coalesce(2),
        shard_bytes=2000,
        sample_every=3,
    )
    hits_df = index.search(
        with_conflicting_columns(table(spark, BENCHMARK_SCHEMA, items)),
        window_words=5,
        block_bytes=block_bytes,
    )
    assert_hits(hits_df, brute_force_hits(rows, items, 5))


@pytest.mark.parametrize("width", [1, 2, 3, 10, 13])
def test_finds_single_ngram_at_every_offset_and_item_length(spark, width):
    tokens_by_length = {
        length: [f"w{length}x{pos}" for pos in range(length)]
        for length in range(3 * width + 2)
    }
    items = [(length, " ".join(tokens)) for length, tokens in tokens_by_length.items()]
    ngrams = [
        tokens[start : start + n]
        for tokens in tokens_by_length.values()
        for start in range(len(tokens))
        for n in (width - 1, width)
    ]
    rows = list(enumerate(map(" ".join, ngrams)))
    index = CorpusIndex.build(create_documents_df(spark, rows), shard_bytes=1)
    assert_hits(
        index.search(table(spark, BENCHMARK_SCHEMA, items), width),
        brute_force_hits(rows, items, width),
    )


def test_saved_index_is_reusable_and_empty_inputs_have_no_hits(spark, tmp_path):
    text = generate_text(random.Random(2), 80)
    rows = [(1, text), (2, None), (3, "...")]
    items = [(1, text[40:200])]
    CorpusIndex.build(
        create_documents_df(spark, rows), shard_bytes=1
    ).shards.write.parquet(f"{tmp_path}/index")
    loaded_index = CorpusIndex(spark.read.parquet(f"{tmp_path}/index"))
    for benchmark in (items, [], [(1, None)]):
        assert_hits(
            loaded_index.search(table(spark, BENCHMARK_SCHEMA, benchmark)),
            brute_force_hits(rows, benchmark, 10),
        )
    assert (
        CorpusIndex.build(create_documents_df(spark, []))
        .search(table(spark, BENCHMARK_SCHEMA, items))
        .isEmpty()
    )


def test_decontaminate_removes_only_matching_spans(spark):
    expected_texts = {
        "« Grüß  dich: ONE, two three!\nbis bald one two three": "« Grüß  dich: bis bald ",
        "(one two three four) 🙂 five": "(🙂 five",
        "One two three": "",
        "one two; é three": "one two; é three",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in expected_texts] * 2)
    )
    result = decontaminate(
        docs,
        table(spark, BENCHMARK_SCHEMA, [(1, "one two three four")]),
        window_words=3,
    )
    assert_same_rows(
        result,
        [
            tuple({**doc, "text": expected_texts[doc["text"]]}.values())
            for doc in to_records(docs)
        ],
    )
    assert result.columns == docs.columns
