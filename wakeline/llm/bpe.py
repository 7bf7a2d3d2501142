"""Byte-level byte-pair encoding (BPE) and decoding, using recursive DuckDB queries within each partition.

Each task opens its own in-memory DuckDB database with the merge table. It splits its texts into words, encodes each
distinct word once (``bpe_sql``), and concatenates the word token ids for each text. No shuffle is needed, and task
retries are deterministic: the ids match tiktoken's for the same ranks and pattern.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import bpe_sql
from wakeline.llm.columns import text_or_empty
from wakeline.llm.texts import offsets, expand_ranges

# Standard pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# These bound memory use per task. They do not limit text length: an oversized text is still processed whole.
_TEXT_BYTES_AT_ONCE = 4 << 20
_SYMBOLS_PER_BATCH = 1 << 19
_IDS_PER_BATCH = 1 << 18
_MAX_CACHED_WORDS = 400_000
_LONG_WORD_BYTES = 64
_DUCKDB_CONFIG = {"threads": 1, "memory_limit": "1GB", "temp_directory": ""}
# Initial radius, in bytes, that is re-encoded around an invalid chunk boundary, and its maximum growth per iteration.
_FIRST_REACH, _MOST_GROWTH = 8, 1 << 15


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer, defined by a broadcast vocabulary (token id to bytes) and a pre-tokenization pattern."""

    tokens: Broadcast
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a ranks file with one base64 token and its rank per line. The default file is in ``$TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS_FILE)
            .read_bytes()
            .splitlines()
        )
        tokens = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        if len({token for token in tokens.values() if len(token) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        return cls(spark.sparkContext.broadcast(tokens), pattern)

    def encode(
        self, docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per document with its id and token ``ids``, without special tokens.

        Null or empty text yields an empty array. Texts and words of any length are encoded without truncation, in
        roughly linear time. Document ids pass through unchanged, duplicate rows get the same tokens, empty input
        yields no rows, and other columns are not read.
        """
        return self._map(
            docs_df,
            id_col,
            text_or_empty(text_col),
            "ids array<int>",
            lambda codec, texts: [codec.encode(texts)],
        )

    def decode(
        self, encoded_df: DataFrame, id_col: str = "doc_id", ids_col: str = "ids"
    ) -> DataFrame:
        """Return each row's id and ``decoded`` bytes, which are null if the array is null or has an unknown token id."""
        return self._map(
            encoded_df,
            id_col,
            F.col(ids_col),
            "decoded binary",
            lambda codec, ids: [codec.decode(ids)],
        )

    def round_trip(
        self, docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Like :meth:`encode`, but also decode the token ids into a ``decoded`` column in the same pass."""

        def encode_and_decode(
            codec: _PartitionCodec, texts: pa.Array
        ) -> list[pa.Array]:
            ids = codec.encode(texts)
            return [ids, codec.decode(ids)]

        return self._map(
            docs_df,
            id_col,
            text_or_empty(text_col),
            "ids array<int>, decoded binary",
            encode_and_decode,
        )

    def _map(
        self,
        df: DataFrame,
        id_col: str,
        value: Column,
        output_schema: str,
        func: Callable,
    ) -> DataFrame:
        tokens, pattern = self.tokens, self.pattern
        column_names = [
            "key",
            *(field.split()[0] for field in output_schema.split(",")),
        ]

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with duckdb.connect(config=_DUCKDB_CONFIG) as connection:
                codec = _PartitionCodec(connection, tokens.value, pattern)
                for batch in batches:
                    for start, stop in _split_into_batches(
                        _get_lengths(batch["value"]), _TEXT_BYTES_AT_ONCE
                    ):
                        sub_batch = batch[start:stop]
                        yield pa.record_batch(
                            [sub_batch["key"], *func(codec, sub_batch["value"])],
                            column_names,
                        )

        input_df = df.select(F.col(id_col).alias("key"), value.alias("value"))
        result_df = input_df.mapInArrow(
            process_partition,
            f"key {input_df.schema['key'].dataType.simpleString()}, {output_schema}",
        )
        return result_df.withColumnRenamed("key", id_col)


class _PartitionCodec:
    """Per-partition encoder and decoder, with a DuckDB connection and a cache of token ids by word."""

    def __init__(
        self,
        connection: duckdb.DuckDBPyConnection,
        tokens: dict[int, bytes],
        pattern: str,
    ) -> None:
        self._database = connection
        self._split = regex.compile(pattern).findall
        ids = np.array(list(tokens), np.int32)
        token_bytes = list(tokens.values())
        connection.register(
            "vocabulary",
            pa.table({"id": ids, "hex": [token.hex() for token in token_bytes]}),
        )
        connection.execute("CREATE TABLE tokens AS FROM vocabulary").execute(
            bpe_sql.CREATE_MERGE_TABLE
        )
        # A word that is already a token is never split, so seed the cache with the vocabulary.
        self._words = pa.array(token_bytes, pa.binary())
        self._ids = _to_list_array(ids, np.ones(len(ids), int))
        self._n_tokens, self._n_bytes = len(ids), np.bincount(
            ids, _get_lengths(self._words)
        ).astype(np.int32)
        byte_token_indices = pc.index_in(
            pa.array([bytes([byte]) for byte in range(256)]), self._words
        )
        self._of_byte = ids[byte_token_indices.to_numpy()]
        # A merge can only span two bytes that are adjacent in at least one token.
        self._joinable = np.zeros((256, 256), bool)
        data, word_offsets = _flatten_word_bytes(self._words)
        non_start_indices = np.delete(np.arange(len(data)), word_offsets[:-1])
        self._joinable[data[non_start_indices - 1], data[non_start_indices]] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words_per_text = pa.array(
            (self._split(text.as_py()) for text in texts),
            pa.list_(pa.string()),
            size=len(texts),
        )
        words = words_per_text.flatten().cast(pa.binary())
        if len(self._words) > self._n_tokens + _MAX_CACHED_WORDS:
            n_retained = self._n_tokens + _MAX_CACHED_WORDS // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        dict_encoded = words.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_encoded.dictionary, self._words)
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = dict_encoded.dictionary.take(cache_misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._contract(new_words)])
        ids_per_word = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words_per_text.offsets), ids_per_word.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        lengths = _get_lengths(ids)
        decoded = [None if is_null else b"" for is_null in ids.is_null().to_pylist()]
        for start, stop in _split_into_batches(lengths, _IDS_PER_BATCH):
            flat_ids, counts = ids[start:stop].flatten(), lengths[start:stop]
            text_indices = np.repeat(np.arange(start, stop, dtype=np.int32), counts)
            self._database.register(
                "encoded",
                pa.table(
                    {
                        "text": text_indices,
                        "place": _positions_within_groups(counts),
                        "id": flat_ids,
                    }
                ),
            )
            decoded[start:stop] = [
                None if count else default
                for count, default in zip(counts, decoded[start:stop])
            ]
            for text_index, data, n_known in self._database.execute(
                bpe_sql.DECODE
            ).fetchall():
                decoded[text_index] = data if n_known == lengths[text_index] else None
        return pa.array(decoded, pa.binary())

    def _contract(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each word.

        The recursive query takes one iteration per merge, so words are split into segments wherever no merge is
        possible, and long segments into chunks that are encoded together. The result matches encoding the whole word
        if, at every chunk boundary, the two adjacent tokens are unchanged when their bytes are re-encoded together:
        the first merge across the boundary would also occur there. A window around each invalid boundary is
        re-encoded, and its ends become the next boundaries to check.
        """
        data, word_offsets = _flatten_word_bytes(words)
        is_segment_bound = np.zeros(len(data) + 1, bool)
        is_segment_bound[1:-1], is_segment_bound[word_offsets] = (
            ~self._joinable[data[:-1], data[1:]],
            True,
        )
        segment_bounds = np.flatnonzero(is_segment_bound)
        chunk_bounds = np.append(
            np.flatnonzero(
                _positions_within_groups(np.diff(segment_bounds)) % _LONG_WORD_BYTES
                == 0
            ),
            len(data),
        )
        # Store each token id at the offset of its first byte, which keeps the tokens in order.
        token_ids = np.full(len(data), -1, np.int32)
        starts = chunk_bounds[:-1]
        stops = chunk_bounds[1:]
        radius = _FIRST_REACH
        while len(starts):
            token_ids[expand_ranges(starts, stops)[1]] = self._tokens(
                data, starts, stops
            )
            token_offsets = np.append(np.flatnonzero(token_ids >= 0), len(data))
            invalid_bounds = self._failing(
                data,
                token_offsets,
                np.union1d(
                    starts[~is_segment_bound[starts]], stops[~is_segment_bound[stops]]
                ),
            )
            segment_indices = np.searchsorted(segment_bounds, invalid_bounds)
            starts = token_offsets[
                np.searchsorted(
                    token_offsets,
                    np.maximum(
                        invalid_bounds - radius, segment_bounds[segment_indices - 1]
                    ),
                    "right",
                )
                - 1
            ]
            stops = token_offsets[
                np.searchsorted(
                    token_offsets,
                    np.minimum(
                        invalid_bounds + radius, segment_bounds[segment_indices]
                    ),
                )
            ]
            is_disjoint = starts >= np.append(0, stops)[:-1]
            starts = starts[is_disjoint]
            stops = stops[np.roll(is_disjoint, -1)]
            radius = radius + min(3 * radius, _MOST_GROWTH)
        return _to_list_array(
            token_ids[token_ids >= 0], np.diff(offsets(token_ids >= 0)[word_offsets])
        )

    def _failing(
        self, data: np.ndarray, token_offsets: np.ndarray, chunk_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the chunk boundaries that a merge would cross if the two adjacent tokens were re-encoded together."""
        token_indices = np.searchsorted(token_offsets, chunk_bounds)
        starts = token_offsets[token_indices - 1]
        stops = token_offsets[token_indices + 1]
        return chunk_bounds[
            self._tokens(data, starts, stops)[
                offsets(stops - starts)[:-1] + chunk_bounds - starts
            ]
            < 0
        ]

    def _tokens(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Encode each byte range independently. Return, for each byte in the ranges, the token id starting there or -1."""
        lengths = stops - starts
        range_offsets = offsets(lengths)
        token_ids = np.full(lengths.sum(), -1, np.int32)
        is_long = lengths > _LONG_WORD_BYTES
        for query, mask in (
            (bpe_sql.APPLY_MERGES, ~is_long),
            (bpe_sql.APPLY_MERGES_TO_LONG_WORDS, is_long),
        ):
            for start, stop in _split_into_batches(lengths[mask], _SYMBOLS_PER_BATCH):
                range_indices = np.flatnonzero(mask)[start:stop].astype(np.int32)
                counts = lengths[range_indices]
                word = np.repeat(range_indices, counts)
                position = _positions_within_groups(counts)
                token = self._of_byte[data[starts[word] + position]]
                next_token = np.roll(token, -1)
                next_token[np.cumsum(counts) - 1] = -1
                symbols = {
                    "word": word,
                    "place": position,
                    "token": token,
                    "following": next_token,
                }
                self._database.register("symbols", pa.table(symbols))
                result = self._database.execute(query).fetchnumpy()
                token = result["token"][
                    np.argsort(range_offsets[result["word"]] + result["place"])
                ]
                token_ids[
                    (range_offsets[word] + position)[offsets(self._n_bytes[token])[:-1]]
                ] = token
        return token_ids


def _get_lengths(values: pa.Array) -> np.ndarray:
    lengths = (
        pc.list_value_length(values)
        if hasattr(values, "flatten")
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy()


def _split_into_batches(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Return consecutive (start, stop) ranges of items whose sizes sum to roughly ``target_size``."""
    batch_ids = (np.cumsum(sizes) - sizes) // target_size
    bounds = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(sizes)]
    return list(zip(bounds, bounds[1:]))


def _positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, for consecutive groups of the given sizes."""
    return (
        np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    ).astype(np.int32)


def _to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def _flatten_word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all words and their start offsets. The last offset is the total length."""
    return np.frombuffer(
        b"".join(words.to_numpy(zero_copy_only=False)), np.uint8
    ), offsets(_get_lengths(words))
