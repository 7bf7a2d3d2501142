"""Detect and remove benchmark contamination in a training corpus, using one FM-index per shard.

Each partition splits its documents into size-bounded shards and indexes their words. The indexes are rows of a table
that can be persisted, so the corpus is read once regardless of how many benchmarks are checked later. A benchmark is
split into size-bounded blocks, and every block is searched against every shard. A passage shared by many documents
therefore causes no hot key: its occurrences stay in their shards, and only a document's matches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import bind
from wakeline.llm.columns import PACKED_ROW_COL, packed, text_or_empty, unpack_rows
from wakeline.llm.fm_index import FMIndex
from wakeline.llm.texts import TokenizedTexts, rebatch_by_bytes, offsets, expand_ranges
from wakeline.llm.wavelets import BitVector, WaveletTree
from wakeline.operators.lookup import LookupTable
from wakeline.sources.scratch import ScratchSpace

# Zero-based, end-exclusive word ranges within a document. Spans are sorted and never overlapping or adjacent.
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_ALPHABET = ascii_lowercase + digits
_WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Symbol 0 terminates a shard's sequence and 1 ends each document, so matches cannot cross documents. Words start at 2.
_DOCUMENT_END, _FIRST_WORD = 1, 2
_MAX_BROADCAST_BLOCKS = 8
_INDEX_SCHEMA = "n_words array<bigint>, vocabulary binary, counts binary, levels array<binary>, sampled binary, samples binary"


@dataclass(frozen=True)
class CorpusIndex:
    """A sharded corpus index with one row per shard, holding its document ids and the FM-index of their words.

    A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    shards: DataFrame
    id_col: str = "doc_id"

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        shard_bytes: int = 2 << 20,
        sample_every: int = 8,
    ) -> CorpusIndex:
        """Index the full text of every document. A text longer than ``shard_bytes`` ends its shard but is not split.

        The position of every ``sample_every``-th word is stored. Neither size affects the results. Ids pass through
        unchanged, including nulls and duplicates. A null text has no words, and other columns are not read.
        """
        if shard_bytes < 1 or sample_every < 1:
            raise ValueError("Sizes must be at least 1.")

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in rebatch_by_bytes(batches, "text", shard_bytes):
                yield _build_shard_index(shard, sample_every)

        input_df = docs.select(
            F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        return cls(
            input_df.mapInArrow(
                index_partition, f"ids array<{input_df.dtypes[0][1]}>, {_INDEX_SCHEMA}"
            ),
            id_col,
        )

    def search(
        self,
        benchmark: DataFrame,
        window_words: int = 10,
        item_col: str = "item_id",
        text_col: str = "text",
        block_bytes: int = 8 << 20,
    ) -> DataFrame:
        """Return one row per indexed document with its id, ``n_words``, ``spans``, ``n_hit`` and ``items``.

        A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
        ``spans`` (see :data:`SPANS_SCHEMA`) are the ranges to remove and cover every occurrence of every window.
        ``n_hit`` counts the words in those spans, and ``items`` lists the distinct matching item ids as sorted strings.

        An item without words has no windows. Rows sharing an id count as one item, and a null id is treated as empty.
        Duplicate documents get the same result. An empty benchmark matches nothing; an empty corpus returns no rows.
        """
        if window_words < 1:
            raise ValueError("A window needs at least one word.")
        items = benchmark.select(
            text_or_empty(item_col).alias("item"), text_or_empty(text_col).alias("text")
        ).distinct()
        total_bytes = items.agg(
            F.sum(F.octet_length(F.concat("item", "text")))
        ).first()[0]
        n_blocks = math.ceil((total_bytes or 1) / block_bytes)
        blocks = items.groupBy(
            F.pmod(F.hash("item", "text"), F.lit(n_blocks)).alias("block")
        )
        blocks = LookupTable(
            blocks.agg(F.collect_list(F.struct("item", "text")).alias("items")),
            ["block"],
        )

        def find_hits(shards: DataFrame) -> DataFrame:
            shard_blocks = shards.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
            )
            id_type = shards.schema["ids"].dataType.elementType.simpleString()
            schema = f"shard bigint, row bigint, id {id_type}, n_words bigint, spans {SPANS_SCHEMA}, items array<string>"
            return _join_benchmark_blocks(shard_blocks, blocks).mapInArrow(
                lambda batches: _search_shards(batches, window_words), schema
            )

        if n_blocks == 1:
            hits = find_hits(self.shards.withColumn("shard", F.lit(0)))
        else:
            # A document's hits from different blocks are merged by shard id, so materialize the ids to keep them stable.
            scratch = ScratchSpace()
            shards = scratch.keep(
                self.shards.withColumn("shard", F.monotonically_increasing_id())
            )
            hits = scratch.keep(_merge_block_hits(find_hits(shards)))
            scratch.drop(shards)
        n_hit = F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return hits.select(
            F.col("id").alias(self.id_col),
            "n_words",
            "spans",
            n_hit.alias("n_hit"),
            "items",
        )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Remove every word matched by :meth:`CorpusIndex.search` from the text, keeping all rows and columns of ``docs``.

    Each word is removed along with its trailing whitespace and punctuation. Unmatched and null texts are unchanged.
    """
    packed_df = packed(
        docs, digest=F.sha2(text_or_empty(text_col), 256), text=text_or_empty(text_col)
    )
    hits = (
        CorpusIndex.build(packed_df, id_col="digest")
        .search(benchmark, window_words)
        .filter("n_hit > 0")
    )
    with_spans = LookupTable(
        hits.select("digest", "spans").distinct(), ["digest"]
    ).join(packed_df)
    cleaned = F.when(
        F.col("spans").isNull(), F.col(PACKED_ROW_COL)[text_col]
    ).otherwise(_remove_spans(F.col("text"), F.col("spans")))
    return unpack_rows(
        with_spans.withColumn(
            PACKED_ROW_COL, F.col(PACKED_ROW_COL).withField(f"`{text_col}`", cleaned)
        )
    )


def _join_benchmark_blocks(shard_blocks: DataFrame, blocks: LookupTable) -> DataFrame:
    """Join shards to benchmark blocks. Every block matches all shards, so salt the join if it cannot be broadcast."""
    if blocks.is_broadcast:
        return blocks.join(shard_blocks)
    n_salts = shard_blocks.sparkSession.sparkContext.defaultParallelism
    replicated_blocks = blocks.table.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted_shards = shard_blocks.withColumn(
        "copy", F.pmod(F.hash("shard", "ids"), F.lit(n_salts))
    )
    return salted_shards.join(
        replicated_blocks.hint("merge"), ["block", "copy"], "left"
    )


def _merge_block_hits(hits: DataFrame) -> DataFrame:
    def merge_spans(spans: Column) -> Column:
        # With starts and ends sorted independently, a new span begins exactly where a start exceeds the previous end.
        def split_at_gaps(bounds: Column) -> Column:
            starts = F.filter(
                bounds,
                lambda bound, i: (i == 0)
                | (bound["start"] > F.get(bounds, i - 1)["end"]),
            )
            ends = F.filter(
                bounds,
                lambda bound, i: ~(
                    F.get(bounds, i + 1)["start"] <= bound["end"]
                ).eqNullSafe(True),
            )
            return F.arrays_zip(starts["start"], ends["end"]).cast(SPANS_SCHEMA)

        return bind(
            F.arrays_zip(F.sort_array(spans["start"]), F.sort_array(spans["end"])).cast(
                SPANS_SCHEMA
            ),
            split_at_gaps,
        )

    spans, items = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "items")
    )
    grouped = hits.groupBy("shard", "row", "id", "n_words").agg(spans, items)
    return grouped.withColumns(
        {
            "spans": merge_spans(F.col("spans")),
            "items": F.sort_array(F.array_distinct("items")),
        }
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove word spans from the text. Splitting before each word yields a prefix followed by one token per word."""

    def join_remaining_tokens(tokens: Column) -> Column:
        keep_starts = F.array_prepend(spans["end"], F.lit(-1).cast("long"))
        keep_ends = F.array_append(spans["start"], F.size(tokens).cast("long") - 1)
        segments = F.zip_with(
            keep_starts,
            keep_ends,
            lambda start, end: F.slice(tokens, start + 2, end - start),
        )
        return F.substr(F.array_join(F.flatten(segments), ""), F.lit(2))

    return bind(
        F.split(
            F.concat(F.lit(" "), text),
            rf"(?<=[\x00-\x7F])(?<!{_WORD_CHAR_PATTERN})(?={_WORD_CHAR_PATTERN})",
        ),
        join_remaining_tokens,
    )


def _build_shard_index(shard: pa.RecordBatch, sample_every: int) -> pa.RecordBatch:
    words = TokenizedTexts.of(shard["text"], _ALPHABET)
    sequence = np.append(
        np.insert(words.codes + _FIRST_WORD, words.starts[1:], _DOCUMENT_END),
        np.int32(0),
    )
    index = FMIndex.of(sequence, sample_every)
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(shard)], shard["id"]),
            "n_words": pa.array([np.diff(words.starts)]),
            "vocabulary": pa.array(
                [b" ".join(words.vocabulary.to_numpy(zero_copy_only=False))]
            ),
            "counts": pa.array([index.preceding.counts.astype("<i4").tobytes()]),
            "levels": pa.array([[bits.packed for bits in index.preceding.levels]]),
            "sampled": pa.array([index.sampled.packed]),
            "samples": pa.array([index.samples.astype("<i4").tobytes()]),
        }
    )


class _BenchmarkBlock:
    """The windows of one benchmark block, precomputed once and reused for all shards in a task.

    Consecutive windows overlap, so each group of them shares a half-length phrase, the probe, used as a prefilter.
    If a probe is absent from a shard then so are all of its windows, and most probes are absent.
    """

    def __init__(self, items: pa.ListScalar, window_words: int) -> None:
        items = items.values or pa.array([], items.type.value_type)
        self.names = items.field("item").to_pylist()
        self.words = TokenizedTexts.of(items.field("text"), _ALPHABET)
        item_starts = self.words.starts[:-1]
        self.widths = np.clip(np.diff(self.words.starts), 1, window_words)
        n_windows = np.diff(self.words.starts) - self.widths + 1

        probe_words = (window_words + 1) // 2
        stride = window_words - probe_words + 1
        # Each probe covers the windows that start after the previous probe, up to and including its own position.
        self._item, probe_idx = expand_ranges(
            np.zeros_like(item_starts),
            (n_windows > 0) * ((n_windows + stride - 2) // stride + 1),
        )
        item_start = item_starts[self._item]
        offset = probe_idx * stride
        self._probes = item_start + offset, np.minimum(
            self.widths[self._item], probe_words
        )
        self._served = item_start + np.maximum(
            offset - stride + 1, 0
        ), item_start + np.minimum(offset + 1, n_windows[self._item])

    def occurring(
        self, index: FMIndex, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index and FM-index row range of each window that occurs in the shard."""
        code_to_symbol = (
            pc.add(pc.index_in(self.words.vocabulary, vocabulary), _FIRST_WORD)
            .fill_null(-1)
            .to_numpy()
        )
        symbols = code_to_symbol[self.words.codes]
        probe_found = np.less(*index.search(symbols, *self._probes))
        probe_idx, window_starts = expand_ranges(
            *(bound[probe_found] for bound in self._served)
        )
        item_idx = self._item[probe_found][probe_idx]
        low, high = index.search(symbols, window_starts, self.widths[item_idx])
        return item_idx[low < high], low[low < high], high[low < high]


def _search_shards(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    block_cache: dict[int, _BenchmarkBlock] = {}
    for shard_block in (row for batch in batches for row in batch.to_struct_array()):
        block_id = shard_block["block"].as_py()
        n_words = shard_block["n_words"].values.to_numpy()
        if block_id not in block_cache:
            # Blocks are accessed cyclically, so evict the newest entry: it is the last to be needed again.
            if len(block_cache) == _MAX_BROADCAST_BLOCKS:
                block_cache.popitem()
            block_cache[block_id] = _BenchmarkBlock(shard_block["items"], window_words)
        spans, items = _find_block_hits(
            shard_block, offsets(n_words + 1), block_cache[block_id]
        )
        shard, row = np.full(
            len(n_words), shard_block["shard"].as_py(), np.int64
        ), np.arange(len(n_words))
        hits = pa.record_batch(
            [shard, row, shard_block["ids"].values, n_words, spans, items],
            "shard row id n_words spans items".split(),
        )
        # Block 0 emits a row for every document; the other blocks emit only documents with hits.
        yield (
            hits if block_id == 0 else hits.filter(pc.greater(spans.value_lengths(), 0))
        )


def _find_block_hits(
    shard_block: pa.StructScalar, doc_starts: np.ndarray, block: _BenchmarkBlock
) -> tuple[pa.ListArray, pa.ListArray]:
    """Search a shard for one benchmark block and return each document's merged spans and matching item ids."""
    counts, samples = (
        np.frombuffer(shard_block[name].as_py(), "<i4")
        for name in ("counts", "samples")
    )
    tree = WaveletTree(
        [BitVector(level) for level in shard_block["levels"].as_py()], counts
    )
    index = FMIndex(tree, BitVector(shard_block["sampled"].as_py()), samples)
    vocabulary = pc.split_pattern(shard_block["vocabulary"], " ").values.cast(
        pa.large_binary()
    )
    item_idx, low, high = block.occurring(index, vocabulary)

    # Identical windows share a row range, so deduplicate them to locate each phrase once across all items.
    (low, high, width), window_to_phrase = np.unique(
        np.stack([low, high, block.widths[item_idx]]), axis=1, return_inverse=True
    )
    phrase_idx, rows = expand_ranges(low, high)
    positions = index.locate(rows)
    order = np.argsort(positions)
    positions = positions[order]
    phrase_idx = phrase_idx[order]

    items_by_phrase = [set() for _ in low]
    for phrase, item in zip(window_to_phrase.tolist(), item_idx.tolist()):
        items_by_phrase[phrase].add(block.names[item])
    phrases_by_doc = np.split(phrase_idx, np.searchsorted(positions, doc_starts[1:-1]))
    items = [
        sorted(
            set().union(*(items_by_phrase[phrase] for phrase in set(phrases.tolist())))
        )
        for phrases in phrases_by_doc
    ]
    return _merge_spans_by_document(
        positions, positions + width[phrase_idx], doc_starts
    ), pa.array(items, pa.list_(pa.string()))


def _merge_spans_by_document(
    starts: np.ndarray, ends: np.ndarray, doc_starts: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent ranges of a shard's sequence and group them by document. ``starts`` must be sorted."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = starts > np.concatenate([[-1], running_max_end])[:-1]
    starts = starts[is_new_span]
    ends = running_max_end[np.roll(is_new_span, -1)]
    doc_offsets = doc_starts[np.searchsorted(doc_starts, starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, doc_starts).astype(np.int32), spans
    )
