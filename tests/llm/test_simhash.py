from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    find_connected_components,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured, table
from wakeline.llm import simhash
from wakeline.llm.simhash import SimHash


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def find_hamming_components(fingerprints: list[int], max_bits: int) -> dict:
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= max_bits
        ],
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(row[1]) for row in rows]
    components = find_hamming_components(fingerprints, 4)
    id_fp_pairs = [
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ]
    component_ids = [
        min(
            (doc_id for doc_id, other_fp in id_fp_pairs if other_fp in components[fp]),
            default=None,
        )
        for fp in fingerprints
    ]
    return list(zip((row[0] for row in rows), fingerprints, component_ids))


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize(
    ("max_bits", "count", "n_masks"),
    [(0, 1300, 1), (4, 1300, 5), (7, 1300, 8), (4, 10**7, 15)],
)
def test_links_preserve_components_with_chains_and_skewed_buckets(
    spark, monkeypatch, max_bits, count, n_masks
):
    rng = random.Random(max_bits)
    masks = simhash._bucket_masks(count, max_bits)
    monkeypatch.setattr(simhash, "_bucket_masks", lambda *_: masks)
    assert len(masks) == n_masks

    def flip_random_bits(fp: int, n_bits: int) -> int:
        return fp ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [
        flip_random_bits(12345, rng.randint(0, max_bits + 3)) for _ in range(700)
    ]
    for _ in range(600):
        fingerprints.append(
            flip_random_bits(
                fingerprints[-1], rng.choice([max_bits, max_bits, max_bits + 1, 30])
            )
        )
    nodes = table(
        spark, "node bigint", [(to_signed_int64(fp),) for fp in set(fingerprints)]
    )
    edges = SimHash(max_bits=max_bits, tile_rows=60).links(nodes).collect()
    assert find_connected_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == find_hamming_components(fingerprints, max_bits)


def test_groups_edge_cases_and_keeps_one_row_per_group(spark):
    text = generate_text(random.Random(1), 2000)
    rows = edge_case_rows() + [
        (3, text.upper()),
        (2, text + " extra"),
        (4, "one two"),
        (None, "ONE\ttwo"),
        *[(5, text)] * 40,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    expected = brute_force_groups(rows)
    assert_same_rows(
        SimHash().groups(docs),
        [
            (doc_id, to_signed_int64(fp), component_id)
            for doc_id, fp, component_id in expected
        ],
    )
    deduped_df = SimHash().keep_one(docs)
    assert deduped_df.columns == docs.columns and set(deduped_df.collect()) <= set(
        docs.collect()
    )
    assert_same_rows(
        deduped_df.select("doc_id"), zip([None, 2, 4, 900, 903, 904, 905, 906, 906])
    )


def test_duplicates_of_frequent_text_are_spread_across_partitions(spark, crowded):
    text = F.when(F.col("id") % 3 == 0, "common").otherwise(F.col("id").cast("string"))
    groups = SimHash().groups(
        spark.range(0, 3000, 1, 16).select(
            F.col("id").alias("doc_id"), text.alias("text")
        )
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = groups.select(
            "doc_id", "component_id", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, n if n % 3 else 0) for n in range(3000)
    ]
    assert len({row.task for row in rows if row.component_id == 0}) >= 4


def test_empty_input(spark):
    assert (
        SimHash().groups(create_documents_df(spark, [])).isEmpty()
        and SimHash().keep_one(create_documents_df(spark, [])).isEmpty()
    )
