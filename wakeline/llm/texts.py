"""Executor-side text utilities: rebatching by size, byte concatenation and tokenization."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE_BYTE = ord(" ")


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], text_col: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` of text, regardless of input batching. Texts are not split."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch[text_col]).to_numpy() + 1)
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (
                byte_offsets[stop] - byte_offsets[start]
            )
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of (range index, value), with one entry per integer covered."""
    range_indices = np.repeat(np.arange(len(starts)), stops - starts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - offsets(stops - starts)[:-1])[range_indices],
    )


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their :func:`offsets`. The texts must not be null."""
    return b"".join(texts.cast(pa.large_binary()).to_pylist()), offsets(
        pc.binary_length(texts).to_numpy()
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts as indices into ``vocabulary``, with the token :func:`offsets` of each text."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: str) -> TokenizedTexts:
        """Tokenize into runs of non-ASCII characters and ASCII characters in ``alphabet``, lowercasing A to Z."""
        lowercased_bytes = bytes(range(256)).lower()
        translation_table = bytes(
            byte if byte > 127 or chr(byte) in alphabet else _SPACE_BYTE
            for byte in lowercased_bytes
        )
        data = np.frombuffer(
            b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""]).translate(
                translation_table
            ),
            "u1",
        )
        is_token_byte = data != _SPACE_BYTE
        boundaries = np.flatnonzero(is_token_byte[1:] != is_token_byte[:-1])
        token_starts = boundaries[::2]
        token_ends = boundaries[1::2]
        buffers = [
            None,
            pa.py_buffer(offsets(token_ends - token_starts)),
            pa.py_buffer(data[is_token_byte]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(token_starts), buffers
        ).dictionary_encode()
        text_starts = np.searchsorted(
            token_starts, offsets(pc.binary_length(texts).to_numpy() + 1)
        )
        return cls(encoded.indices.to_numpy(), encoded.dictionary, text_starts)

    @property
    def text(self) -> np.ndarray:
        """The index of the source text for each token."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
