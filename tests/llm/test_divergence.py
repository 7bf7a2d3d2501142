"""Test divergences between sources against a reference that uses exact Python integer arithmetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured, table
from wakeline.llm import divergence
from wakeline.llm.divergence import DivergenceAudit, smoothed_shares


def brute_force_divergences(
    rows: list[tuple], min_docs: int, top_terms: int
) -> list[tuple]:
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        doc_freqs[lang or ""].update(set(terms))
        term_counts[lang or ""][source or ""].update(terms)

    def smooth_counts(counts: Counter, vocab: list[bytes]) -> dict[bytes, int]:
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    report = []
    for lang, source_counts in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_docs]
        lang_dist = smooth_counts(sum(source_counts.values(), Counter()), vocab)
        source_dists = {
            source: smooth_counts(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, p in source_dists.items():
            pairs = {
                s.encode(): sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for s, q in source_dists.items()
                if s != source
            }
            terms = {
                t: (p[t] - lang_dist[t]) ** 2 // lang_dist[t]
                for t in vocab
                if source_counts[source][t] and p[t] > lang_dist[t]
            }
            for section, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = enumerate(
                    sorted((-value, item) for item, value in values.items())[:limit], 1
                )
                report += [
                    (lang, source, section, item.decode(), -value, rank)
                    for rank, (value, item) in ranked
                ]
    return report


@pytest.mark.parametrize("cells", [10**6, 300])
def test_handles_edge_cases_and_ties_across_spill_and_block_sizes(
    spark, request, cells
):
    rng = random.Random(0)
    sources = ["web"] * 5 + ["books", "Zeitung", "é", "", None]
    rows = [
        (
            n,
            generate_text(rng, 30),
            rng.choice(["en", "de", "", None]),
            rng.choice(sources),
        )
        for n in range(300)
    ]
    rows += [(doc_id, text, "en", source) for doc_id, text, source in edge_case_rows()]
    # These terms all tie, and they sort differently in UTF-8 and UTF-16.
    rows += [(None, "Zz a1b É é ￿ 🙂 x_y", "ties", "all")] * 3 + [
        (None, "other " * 9, "ties", "none")
    ] * 3
    rows += [
        (1, "rare", "bare", "a"),
        (2, "12 34", "bare", "b"),
        (3, None, "en", "silent"),
        (4, "x", "lone", "a"),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).repartition(5)
    if cells < 10**6:
        request.getfixturevalue("crowded")
    with configured(
        spark,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": min(cells // 40, 10_000)},
    ):
        report = DivergenceAudit(
            top_terms=8, spill_cells=cells, block_cells=cells
        ).report(docs)
    assert_same_rows(report, brute_force_divergences(rows, 3, 8))


def test_spills_when_buffer_is_full_and_emits_common_term_once_per_spill(monkeypatch):
    rng = random.Random(1)
    texts = [f"the the {generate_text(rng, 20)}" for _ in range(400)]
    batch = pa.record_batch(
        {
            "lang": ["en"] * 400,
            "number": np.arange(400, dtype=np.int32) % 3,
            "text": texts,
        }
    )
    monkeypatch.setattr(divergence, "_TEXT_BYTES_AT_ONCE", 1000)
    spills = [
        spill.to_pylist()
        for spill in divergence._aggregate_stripes([batch], spill_cells=1000)
    ]
    assert 3 < len(spills) < 12 and all(
        sum(len(stripe["counts"]) for stripe in spill) < 1200 for spill in spills
    )
    common_stripes = [
        stripe for spill in spills for stripe in spill if stripe["term"] == "the"
    ]
    assert len(common_stripes) == len(spills)
    assert (
        sum(stripe["n_docs"] for stripe in common_stripes),
        sum(sum(stripe["counts"]) for stripe in common_stripes),
    ) == (400, 800)


def test_smoothed_shares_are_exact_for_large_counts():
    total = 3 * 10**14 + 7
    counts = [0, 1, 10**10, 10**14 + 1, 3 * 10**14 + 6]
    assert smoothed_shares(np.array(counts), total).tolist() == [
        1 + 10**9 * (count + 1) // total for count in counts
    ]


def test_empty_input_returns_no_rows(spark):
    assert DivergenceAudit().report(table(spark, DOCUMENT_SCHEMA, [])).isEmpty()


def test_audit_config_propagates_to_executors(spark):
    rows = [
        (1, "ebb ebb tide", "en", "web"),
        (2, "tide flood flood gale", "en", "books"),
        (3, "ebb", "en", "web"),
    ]
    audit = DivergenceAudit(min_docs=1, top_terms=1, spill_cells=1, block_cells=2)
    docs = table(spark, DOCUMENT_SCHEMA, [(*row, len(row[1])) for row in rows])
    assert_same_rows(
        audit.report(docs), brute_force_divergences(rows, min_docs=1, top_terms=1)
    )
