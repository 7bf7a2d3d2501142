"""Fill-in-the-middle (FIM) text transformation for training data (Bavarian et al., 2022).

Each text is split at two unit boundaries and the middle span is moved to the end. A task indexes only the class of each
byte, in a wavelet matrix. Sums of rank queries count the boundaries and characters in any range, and a vectorized binary
search over those counts finds both split points for all texts at once. Random draws and string manipulation stay in the
JVM, and there is no shuffle. For a given seed, draws depend only on the document id, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import PACKED_ROW_COL, text_or_empty, unpack_rows
from wakeline.llm.texts import rebatch_by_bytes, concat_text_bytes
from wakeline.llm.wavelets import WaveletMatrix

PLAIN, PSM, SPM = "plain", "psm", "spm"

# A character's class is assigned to its last UTF-8 byte. Its other bytes are classed as _INNER.
_INNER, _ORDINARY, _BLANK, _NEWLINE = _CLASSES = range(4)
_BYTE_CLASSES = bytes(
    _NEWLINE if byte == 10 else _BLANK if bytes([byte]).isspace() else _ORDINARY
    for byte in range(256)
)
# A unit ends after a character in one of these classes, or at the end of the text.
_UNIT_TERMINATORS = {
    "line": (_NEWLINE,),
    "word": (_BLANK, _NEWLINE),
    "character": (_ORDINARY, _BLANK, _NEWLINE),
}
_TEXT_BYTES_AT_ONCE = 8 << 20


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the texts, using suffix-prefix-middle (SPM) order for ``spm_percent`` of those.

    ``unit`` is 'line' (including its line feed), 'word' (including one trailing ASCII whitespace character) or
    'character'. ``markers`` are the sentinel tokens placed before the prefix, suffix and middle. Change ``seed`` to get
    different split points, e.g. for another epoch.
    """

    unit: str = "line"
    percent: int = 100
    spm_percent: int = 50
    seed: int = 7
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_TERMINATORS:
            raise ValueError(f"A unit is one of {', '.join(_UNIT_TERMINATORS)}.")
        has_nested_marker = any(
            inner in outer for inner, outer in permutations(self.markers, 2)
        )
        marker_suffixes = (
            marker[start:] for marker in self.markers for start in range(1, len(marker))
        )
        if has_nested_marker or any(
            marker.startswith(suffix)
            for suffix, marker in product(marker_suffixes, self.markers)
        ):
            raise ValueError("Markers that can overlap could not be found again.")

    def apply(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return one row per document: id, unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

        Both split points are sampled uniformly from the n + 1 boundaries, so any span may be empty. A text that is
        empty, null or contains a marker stays plain: its output is the text itself (empty for null) and its span lengths
        are null. Long texts are never truncated. Rows with the same id get the same random draws, and a null id is
        treated as an empty string. Empty input returns no rows, and other columns are not read.
        """
        return self._outputs(docs, F.col(id_col), id_col, id_col, text_col)

    def rearrange(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Replace each text with its :meth:`apply` output, preserving all rows and columns regardless of column names.

        Texts that stay plain are left unchanged, including nulls. Does not shuffle.
        """
        output_df = self._outputs(docs, F.struct("*"), PACKED_ROW_COL, id_col, text_col)
        text = F.when(
            F.col("form") == PLAIN, F.col(PACKED_ROW_COL)[text_col]
        ).otherwise(F.col("output"))
        return unpack_rows(
            output_df.withColumn(
                PACKED_ROW_COL, F.col(PACKED_ROW_COL).withField(f"`{text_col}`", text)
            )
        )

    def restored(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from a FIM output, using only the markers to locate the spans."""
        prefix_marker, suffix_marker, middle_marker = self.markers

        def extract_between(start_marker: str, end_marker: str) -> Column:
            return F.substring_index(
                F.substring_index(output, end_marker, 1), start_marker, -1
            )

        middle = F.substring_index(output, middle_marker, -1)
        return (
            F.when(
                form == PSM,
                F.concat(
                    extract_between(prefix_marker, suffix_marker),
                    middle,
                    extract_between(suffix_marker, middle_marker),
                ),
            )
            .when(
                form == SPM,
                F.concat(
                    extract_between(prefix_marker, middle_marker),
                    middle,
                    extract_between(suffix_marker, prefix_marker),
                ),
            )
            .otherwise(output)
        )

    def _outputs(
        self,
        docs: DataFrame,
        passthrough: Column,
        passthrough_name: str,
        id_col: str,
        text_col: str,
    ) -> DataFrame:
        digest = F.sha2(F.concat(F.lit(f"{self.seed}:"), text_or_empty(id_col)), 256)
        input_df = docs.select(
            passthrough.alias("id"),
            text_or_empty(text_col).alias("text"),
            digest.alias("digest"),
        )
        draws = (
            F.conv(F.substring("digest", start, 8), 16, 10).cast("long")
            for start in (1, 9, 17, 25)
        )
        text, (first_draw, second_draw, fim_draw, spm_draw) = F.col("text"), draws
        is_plain = reduce(
            or_,
            map(text.contains, self.markers),
            (text == "") | (fim_draw % 100 >= self.percent),
        )
        form = (
            F.when(is_plain, PLAIN)
            .when(spm_draw % 100 < self.spm_percent, SPM)
            .otherwise(PSM)
        )
        split_df = input_df.select(
            "id",
            "text",
            form.alias("form"),
            self._cuts(text, first_draw, second_draw).alias("cuts"),
        )

        form = F.col("form")
        n_prefix = F.col("cuts.prefix_chars")
        n_middle = F.col("cuts.middle_chars")
        spans = (
            F.left(text, n_prefix),
            F.substr(text, n_prefix + n_middle + 1),
            F.substr(text, n_prefix + 1, n_middle),
        )
        prefix, suffix, middle = (
            F.concat(F.lit(marker), span) for marker, span in zip(self.markers, spans)
        )
        psm = F.concat(prefix, suffix, middle)
        spm = F.concat(suffix, prefix, middle)
        return split_df.select(
            F.col("id").alias(passthrough_name),
            "cuts.n",
            "form",
            F.when(form != PLAIN, n_prefix).alias("prefix_chars"),
            F.when(form != PLAIN, n_middle).alias("middle_chars"),
            F.when(form == PSM, psm)
            .when(form == SPM, spm)
            .otherwise(text)
            .alias("output"),
        )

    def _cuts(self, text: Column, first_draw: Column, second_draw: Column) -> Column:
        terminators = _UNIT_TERMINATORS[self.unit]

        @F.arrow_udf("struct<n: bigint, prefix_chars: bigint, middle_chars: bigint>")
        def split_points_udf(
            texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
        ) -> pa.Array:
            batch = pa.record_batch(
                [texts, first_draws, second_draws], ["text", "first", "second"]
            )
            return pa.concat_arrays(
                [
                    _compute_split_points(chunk, terminators)
                    for chunk in rebatch_by_bytes([batch], "text", _TEXT_BYTES_AT_ONCE)
                ]
            )

        return split_points_udf(text, first_draw, second_draw)


def _compute_split_points(
    batch: pa.RecordBatch, terminators: tuple[int, ...]
) -> pa.StructArray:
    data, offsets = concat_text_bytes(batch["text"])
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8).copy()
    byte_classes[:-1][np.frombuffer(data, np.uint8)[1:] >> 6 == 0b10] = _INNER
    matrix = WaveletMatrix(byte_classes, len(_CLASSES))
    starts = offsets[:-1]
    stops = offsets[1:]

    def count_units(
        end_offsets: np.ndarray, classes: tuple[int, ...] = terminators
    ) -> np.ndarray:
        return sum(
            matrix.count(byte_class, starts, end_offsets) for byte_class in classes
        )

    # The last byte of a text always ends a unit, regardless of its class.
    n_units = count_units(np.maximum(starts, stops - 1)) + (stops > starts)
    split_units = np.sort(
        [batch[name].to_numpy() % (n_units + 1) for name in ("first", "second")], axis=0
    )
    middle_start, middle_end = (
        count_units(
            _binary_search_counts(units, count_units, starts, stops),
            _UNIT_TERMINATORS["character"],
        )
        for units in split_units
    )
    return pa.StructArray.from_arrays(
        [n_units, middle_start, middle_end - middle_start],
        ["n", "prefix_chars", "middle_chars"],
    )


def _binary_search_counts(
    targets: np.ndarray,
    count_fn: Callable[[np.ndarray], np.ndarray],
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the first position in each range where a non-decreasing count reaches its target, or else the range end."""
    while (low < high).any():
        mid = (low + high) // 2
        search_left = (count_fn(mid) >= targets) | (low == high)
        low = np.where(search_left, low, mid + 1)
        high = np.where(search_left, mid, high)
    return low
