"""Measure term distribution divergence between corpus sources and find each source's most distinctive terms.

Terms are counted with the stripes pattern (Lin and Dyer, 2010). Each partition aggregates whole documents into a hash
table that maps a term to its document frequency and per-source counts, and spills it to the shuffle when full. This
avoids skew: the most frequent term of the largest source costs one row per spill, the same as a rare term. A term's
stripes are then combined in a streaming merge in key order. A merged stripe holds the term's full contribution to every
divergence, so one pass over blocks of stripes is enough, with no self-join of sources or join of terms to their totals.

All arithmetic uses integers, so results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.columns import text_or_empty
from wakeline.llm.texts import TokenizedTexts, rebatch_by_bytes, offsets
from wakeline.operators.lookup import LookupTable
from wakeline.sources.scratch import ScratchSpace

PAIR, TERM = "pair", "term"
# Term shares (relative frequencies within a group) are fixed-point integers with this scale.
FIXED_POINT_SCALE = 10**9

# Sources are identified by their index within a language. Stripes are sparse: they list only sources that use the term.
_STRIPE_SCHEMA = (
    "lang string, term string, n_docs bigint, sources array<int>, counts array<bigint>"
)
_METRIC_SCHEMA = "lang string, source string, part string, item string, value bigint"
_TEXT_BYTES_AT_ONCE = 4 << 20
_BLOCKS_PER_BOUND = 4


@dataclass(frozen=True)
class DivergenceAudit:
    """Computes Pearson's chi-squared divergence between smoothed term shares within each language.

    A term is a run of ASCII letters and non-ASCII characters. Only A to Z are lowercased. A language's vocabulary is
    the V terms that appear in at least ``min_docs`` of its documents. In a group of documents with N occurrences of
    those terms, a term's share is 1 + floor(FIXED_POINT_SCALE * (count + 1) / (N + V)), and the divergence of share p
    from share q is floor((p - q)^2 / q).

    ``spill_cells`` and ``block_cells`` limit the (term, source) counts a task holds in memory and do not affect results.
    """

    min_docs: int = 3
    top_terms: int = 200
    spill_cells: int = 1_000_000
    block_cells: int = 1_000_000
    text_col: str = "text"
    lang_col: str = "lang"
    source_col: str = "source"

    def report(self, docs: DataFrame) -> DataFrame:
        """Return (lang, source, part, item, value, rank), ranked from 1 per source and part by descending value, then item.

        For part ``pair``, the items are the other sources in the language, and the value is the divergence from that
        source summed over the vocabulary. For part ``term``, the items are the ``top_terms`` terms that the source uses
        with a higher share than its language overall, and the value is the divergence from the language's share.

        A null text, language or source is treated as empty. A source with no terms still gets its pair rows, which are
        0 if the language's vocabulary is empty. Texts are never truncated, and duplicate rows are all counted.
        Empty input returns no rows, and other columns are not read.
        """
        column_mapping = {
            "lang": self.lang_col,
            "source": self.source_col,
            "text": self.text_col,
        }
        input_df = docs.select(
            *(
                text_or_empty(input_col).alias(alias)
                for alias, input_col in column_mapping.items()
            )
        )
        # The report has a row per pair of sources in a language, so the source list is small relative to the output.
        source_idx = (
            F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
        )
        source_lookup = LookupTable(
            input_df.select("lang", "source")
            .distinct()
            .withColumn("number", source_idx),
            ["lang", "source"],
        )

        scratch = ScratchSpace()
        stripes = scratch.keep(
            self.stripes(source_lookup.join(input_df, "inner")).filter(
                F.col("n_docs") >= self.min_docs
            )
        )
        metrics = scratch.keep(self._values(stripes, source_lookup.table, scratch))
        scratch.clear(but=[metrics])

        pairs = (
            metrics.filter(F.col("part") == PAIR)
            .groupBy(*metrics.columns[:-1])
            .agg(F.sum("value").alias("value"))
        )
        rank = F.row_number().over(
            Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        )
        terms = (
            metrics.filter(F.col("part") == TERM)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= self.top_terms)
        )
        return pairs.withColumn("rank", rank).unionByName(terms)

    def stripes(self, indexed_docs: DataFrame) -> DataFrame:
        """Aggregate (lang, number, text) rows into one stripe per language and term. ``number`` is the source index."""
        # Capture plain values in the closure. Referencing ``self`` would pull in driver-side code that cannot be pickled.
        docs = indexed_docs.select("lang", "number", "text")
        spill_cells = self.spill_cells
        partial_stripes = docs.mapInArrow(
            lambda batches: _aggregate_stripes(batches, spill_cells), _STRIPE_SCHEMA
        )
        return (
            partial_stripes.repartition("lang", "term")
            .sortWithinPartitions("term", "lang")
            .mapInArrow(_merge_sorted_stripes, _STRIPE_SCHEMA)
        )

    def _values(
        self, stripes: DataFrame, sources: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Cogroup each block of stripes with its language's totals to compute partial pair sums and top terms."""
        cells = stripes.select("lang", F.posexplode(F.arrays_zip("sources", "counts")))
        # Attribute each term to its first source only, so that the per-source term counts sum to the vocabulary size V.
        source_stats = cells.groupBy("lang", F.col("col.sources").alias("number")).agg(
            F.sum("col.counts").alias("n"),
            F.count_if(F.col("pos") == 0).alias("firsts"),
            F.count("*").alias("cells"),
        )
        n_terms, n_cells = (
            F.sum(name).over(Window.partitionBy("lang")) for name in ("firsts", "cells")
        )
        # Spark may pack several small blocks into one task, so target a block size well below the limit.
        n_blocks = F.floor(_BLOCKS_PER_BOUND * n_cells / self.block_cells) + 1
        totals = sources.join(source_stats, ["lang", "number"], "left").fillna(0)
        totals = scratch.keep(
            totals.withColumns({"n_terms": n_terms, "n_blocks": n_blocks})
        )

        bucketed = LookupTable(
            totals.filter("number = 0").select("lang", "n_blocks"), ["lang"]
        ).join(stripes, "inner")
        bucketed = bucketed.select(
            "lang",
            "term",
            "sources",
            "counts",
            F.pmod(F.xxhash64("term"), "n_blocks").alias("block"),
        )
        replicated_totals = totals.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        blocks = bucketed.groupBy("lang", "block").cogroup(
            replicated_totals.groupBy("lang", "block")
        )
        top_terms = self.top_terms
        block_cells = self.block_cells
        return blocks.applyInArrow(
            lambda block, source_totals: _compute_block_divergence(
                block, source_totals, top_terms, block_cells
            ),
            _METRIC_SCHEMA,
        )


def smoothed_shares(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """Return 1 + floor(FIXED_POINT_SCALE * (counts + 1) / total), using long division to avoid overflow on large corpora."""
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, total)
        quotient = quotient * 1000 + digits
    return 1 + quotient


def _chi_squared(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return the per-term chi-squared divergence of p from q.

    Shares sum to about FIXED_POINT_SCALE, so the result and its sum over all terms are roughly bounded by its square.
    """
    return (p - q) ** 2 // q


class _StripeAccumulator:
    """Accumulates one language's stripes within a partition. A cell packs a term id and a source index into one integer."""

    def __init__(self) -> None:
        self.terms = pa.array([], pa.large_binary())
        self.n_docs = self.cells = self.counts = np.empty(0, np.int64)

    def add(self, words: TokenizedTexts, sources: np.ndarray) -> None:
        # Dictionary-encode the existing terms first so that their ids stay stable.
        encoded = pa.concat_arrays([self.terms, words.vocabulary]).dictionary_encode()
        term_ids = (
            encoded.indices[len(self.terms) :].to_numpy().astype(np.int64)[words.codes]
        )
        term_doc_keys, counts = np.unique(
            term_ids << 32 | words.text, return_counts=True
        )
        term_ids, doc_idx = np.divmod(term_doc_keys, 1 << 32)
        n_docs = np.bincount(term_ids, minlength=len(encoded.dictionary))
        n_docs[: len(self.terms)] += self.n_docs
        self.terms, self.n_docs = encoded.dictionary, n_docs
        cells = np.concatenate([self.cells, term_ids << 32 | sources[doc_idx]])
        self.cells, self.counts = _sum_by_key(
            cells, np.concatenate([self.counts, counts])
        )

    def spilled(self, lang: str) -> pa.RecordBatch:
        terms = self.terms.cast(pa.string())
        return _to_stripe_batch(
            pa.repeat(lang, len(terms)), terms, self.n_docs, self.cells, self.counts
        )


def _aggregate_stripes(
    batches: Iterator[pa.RecordBatch], spill_cells: int
) -> Iterator[pa.RecordBatch]:
    accumulators: dict[str, _StripeAccumulator] = {}
    for batch in rebatch_by_bytes(batches, "text", _TEXT_BYTES_AT_ONCE):
        for lang in batch["lang"].unique().to_pylist():
            docs = batch.filter(pc.equal(batch["lang"], lang))
            accumulators.setdefault(lang, _StripeAccumulator()).add(
                TokenizedTexts.of(docs["text"], ascii_lowercase),
                docs["number"].to_numpy(),
            )
        if sum(len(acc.cells) for acc in accumulators.values()) >= spill_cells:
            yield from (
                accumulators.pop(lang).spilled(lang) for lang in list(accumulators)
            )
    yield from (acc.spilled(lang) for lang, acc in accumulators.items())


def _merge_sorted_stripes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted stripes by key. A batch's last key may continue in the next batch, so its stripe is carried over."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches(
            [*(stripe.cast(batch.schema) for stripe in carryover), batch]
        )
        key_changed = pc.or_(
            *(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in ("lang", "term"))
        )
        is_group_start = np.concatenate(
            [[True], key_changed.to_numpy(zero_copy_only=False)]
        )
        group_starts, (row, source, count) = np.flatnonzero(is_group_start), _cells(
            batch
        )
        cells, counts = _sum_by_key(
            (np.cumsum(is_group_start) - 1)[row] << 32 | source, count
        )
        n_docs = np.add.reduceat(batch["n_docs"].to_numpy(), group_starts)
        merged = _to_stripe_batch(
            batch["lang"].take(group_starts),
            batch["term"].take(group_starts),
            n_docs,
            cells,
            counts,
        )
        yield merged[:-1]
        carryover = [merged[-1:]]
    yield from carryover


def _compute_block_divergence(
    block: pa.Table, source_totals: pa.Table, top_terms: int, max_cells: int
) -> pa.Table:
    """Compute the partial divergence of every source pair and each source's top terms for one block of merged stripes."""
    block, source_totals = block.sort_by("term"), source_totals.sort_by("number")
    names = source_totals["source"]
    n_tokens = source_totals["n"].to_numpy()
    n_terms = source_totals["n_terms"][0].as_py()

    def build_metric_table(
        part: str, source_idx: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        langs, parts = (
            pa.repeat(value, len(source_idx))
            for value in (source_totals["lang"][0], part)
        )
        return pa.table(
            {
                "lang": langs,
                "source": names.take(source_idx),
                "part": parts,
                "item": items,
                "value": values,
            }
        )

    sums = np.zeros((len(n_tokens), len(n_tokens)), np.int64)
    batch_size = max(1, max_cells // len(n_tokens))
    for start in range(0, len(block), batch_size):
        sums += _sum_pairwise_divergences(
            block.slice(start, batch_size), n_tokens + n_terms
        )
    source_idx, other_idx = np.nonzero(~np.eye(len(n_tokens), dtype=bool))

    row, source, count = _cells(block)
    p = smoothed_shares(count, n_tokens[source] + n_terms)
    q = smoothed_shares(_sum_by_key(row, count)[1], n_tokens.sum() + n_terms)[row]
    row = row[p > q]
    source = source[p > q]
    value = _chi_squared(p, q)[p > q]
    order = np.lexsort((-value, source))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(source[order], source[order])
        < top_terms
    ]
    terms = build_metric_table(
        TERM, source[top_idx], block["term"].take(row[top_idx]), value[top_idx]
    )
    return pa.concat_tables(
        [
            build_metric_table(
                PAIR, source_idx, names.take(other_idx), sums[source_idx, other_idx]
            ),
            terms,
        ]
    )


def _sum_pairwise_divergences(stripes: pa.Table, totals: np.ndarray) -> np.ndarray:
    """Sum the per-term divergences for every ordered pair of sources.

    Counts are sparse and all terms absent from a source have the same share, so only nonzero cells are evaluated.
    """
    (row, source, count), absent_share = _cells(stripes), smoothed_shares(
        np.zeros_like(totals), totals
    )
    shares = np.tile(absent_share, (len(stripes), 1))
    is_absent = np.ones((len(stripes), len(totals)), bool)
    shares[row, source], is_absent[row, source] = (
        smoothed_shares(count, totals[source]),
        False,
    )
    sums = np.zeros((len(totals), len(totals)), np.int64)
    n_absent = is_absent.sum(0)
    for source_idx in range(len(totals)):
        is_present = ~is_absent[:, source_idx]
        p = shares[is_present, source_idx, None]
        other_shares = shares[is_present]
        absent_in_other = is_absent[is_present]
        # Add terms present in this source, then terms absent only from the other (reverse direction), then those in neither.
        sums[source_idx] += _chi_squared(p, other_shares).sum(0)
        sums[:, source_idx] += (_chi_squared(other_shares, p) * absent_in_other).sum(0)
        sums[source_idx] += (n_absent - absent_in_other.sum(0)) * _chi_squared(
            absent_share[source_idx], absent_share
        )
    return sums


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _to_stripe_batch(
    lang: pa.Array,
    term: pa.Array,
    n_docs: np.ndarray,
    cells: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    row, source = np.divmod(cells, 1 << 32)
    list_offsets = offsets(np.bincount(row, minlength=len(term))).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(list_offsets, values)
        for values in (source.astype(np.int32), counts)
    )
    return pa.record_batch(
        [lang, term, n_docs, *list_arrays],
        [field.split()[0] for field in _STRIPE_SCHEMA.split(", ")],
    )


def _cells(
    stripes: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten stripes into parallel arrays of row index, source index and count."""
    row = np.repeat(
        np.arange(len(stripes)), pc.list_value_length(stripes["sources"]).to_numpy()
    )
    return (
        row,
        pc.list_flatten(stripes["sources"]).to_numpy(),
        pc.list_flatten(stripes["counts"]).to_numpy(),
    )
