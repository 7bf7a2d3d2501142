"""Mix data sources to target weights using Pareto order sampling (Rosen, 1997).

A source whose target is 2.4 times its word count contributes two full copies of every document, plus a sample for the
remainder. The sample has a fixed size and unequal inclusion probabilities: each document's sampling key is its random
odds divided by its inclusion odds, and the lowest keys are selected. A fixed document count only yields a fixed word
count when documents have similar lengths, so each source is stratified by document size. This also preserves its
length distribution.

Sampling reduces to one key threshold per stratum that each row is compared against, so texts are not shuffled. Rows
are only numbered individually when duplicates tie at a threshold. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.columns import evaluate_once
from wakeline.llm.columns import PACKED_ROW_COL, packed, text_or_empty, unpack_rows
from wakeline.operators.lookup import LookupTable
from wakeline.operators.slicing import with_global_row_number
from wakeline.sources.scratch import ScratchSpace, materialize_to_scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STRATUM_KEYS = ["source", "size_class"]
_STRATA_PER_DOUBLING = 4


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def weights_by_source(
    weights: dict[str | None, float], others: float = 0.0
) -> Callable[[Column, Column], Column]:
    """Return a weight function that looks up each source in ``weights``, defaulting to ``others``."""

    def get_weight(source: Column, _index: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(others)))

    return get_weight


def round_robin_weights(*weights: float) -> Callable[[Column, Column], Column]:
    """Return a weight function that cycles through ``weights`` over the sources in code point order, nulls last."""
    cycle = [float(weight) for weight in weights]
    return lambda _source, index: F.get(F.lit(cycle), (index % len(cycle)).cast("int"))


@dataclass(frozen=True)
class SourceMixer:
    """Resamples a corpus to match per-source target weights.

    ``weigh`` maps a source's name and zero-based index to its weight; null or negative weights are treated as 0. A budget
    of ``share`` times the total word count is allocated by weight. Each target is capped at ``max_copies`` times the
    source's word count, and the excess is redistributed until no target exceeds its cap. Within a stratum, a document's
    probability of an extra copy is proportional to the ``importance`` column, or to its size by default. An importance
    that is not a positive number is replaced with the minimum.

    Null text is treated as empty, and documents with no words are excluded. Long texts are never truncated. A null source
    forms its own group. Random odds are hashed from id and text, so null or duplicate ids are supported. Duplicate rows
    get the same odds and are selected up to the sample size. Empty input returns no rows, and other columns may have any
    name. The result is deterministic for a given ``seed``, regardless of row order or partitioning.
    """

    weigh: Callable[[Column, Column], Column]
    share: float = 1.0
    max_copies: int = 3
    importance: str | None = None
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return one row per document: id, ``size`` in words, ``source_size``, the source's ``target`` and ``copies``."""
        doc_stats_df = materialize_to_scratch(self._measured(docs).drop(PACKED_ROW_COL))
        copies_df = _with_copy_counts(doc_stats_df, self._limits(doc_stats_df))
        return copies_df.select(
            F.col("id").alias(self.id_col), "size", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: each row of ``docs``, with all columns, repeated by its planned copy count."""
        doc_stats_df = self._measured(docs)
        scratch = ScratchSpace()
        copies_df = _with_copy_counts(
            doc_stats_df, self._limits(scratch.keep(doc_stats_df.drop(PACKED_ROW_COL)))
        )
        scratch.clear()
        return unpack_rows(
            copies_df.select(
                PACKED_ROW_COL, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
            )
        )

    def _measured(self, docs: DataFrame) -> DataFrame:
        packed_df = packed(
            docs,
            id=F.col(self.id_col),
            draw=F.xxhash64(self.id_col, self.text_col, F.lit(self.seed)),
            # Wrap in a struct to make the join key null-safe.
            source=F.struct(F.col(self.source_col).cast("string").alias("name")),
            given=(
                F.col(self.importance).cast("double")
                if self.importance
                else F.lit(None).cast("double")
            ),
        ).withColumn(
            "size",
            evaluate_once(
                word_count(text_or_empty(f"{PACKED_ROW_COL}.`{self.text_col}`"))
            ),
        )
        importance = F.col("given" if self.importance else "size").cast("double")
        uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2**52
        return packed_df.select(
            PACKED_ROW_COL,
            "id",
            "source",
            "size",
            F.floor(F.log2(F.col("size") + 1) * _STRATA_PER_DOUBLING).alias(
                "size_class"
            ),
            F.when(importance.between(1e-9, 1e18), importance)
            .otherwise(1e-9)
            .alias("importance"),
            (uniform / (1 - uniform)).alias("random_odds"),
        )

    def _limits(self, doc_stats_df: DataFrame) -> LookupTable:
        """Return each stratum's source statistics, sample size and threshold (the largest sampling key selected).

        ``n_surplus`` is the number of rows that tie at the threshold but exceed the sample size.
        """
        # Sum as decimals because floating-point sums depend on row order.
        importance = F.col("importance").cast("decimal(28, 9)")
        scratch = ScratchSpace()
        strata_df = scratch.keep(
            doc_stats_df.groupBy(*_STRATUM_KEYS).agg(
                F.count("*").alias("n_docs"),
                F.sum("size").alias("words"),
                F.sum(importance).cast("double").alias("importances"),
                F.sum((F.col("importance") * F.col("size")).cast("decimal(38, 9)"))
                .cast("double")
                .alias("weighted"),
            )
        )
        sample_sizes = LookupTable(
            _compute_sample_sizes(strata_df, self._targets(strata_df)), _STRATUM_KEYS
        )
        scratch.drop(strata_df)
        keyed_df = (
            sample_sizes.join(doc_stats_df)
            .filter("n_sampled > 0")
            .select(*_STRATUM_KEYS, "n_sampled", _pareto_sampling_key().alias("limit"))
        )
        numbered_df = with_global_row_number(
            keyed_df, "number", [F.col(name) for name in (*_STRATUM_KEYS, "limit")]
        )
        cutoff_positions_df = numbered_df.groupBy(*_STRATUM_KEYS).agg(
            (F.min("number") + F.min("n_sampled") - 1).alias("number")
        )
        cutoffs = LookupTable(cutoff_positions_df.select("number"), ["number"]).join(
            numbered_df, "semi"
        )
        cutoffs = LookupTable(
            cutoffs.select(*_STRATUM_KEYS, "limit", F.col("number").alias("last")),
            [*_STRATUM_KEYS, "limit"],
        )
        grouped_ties = cutoffs.join(numbered_df, "inner").groupBy(
            *_STRATUM_KEYS, "limit"
        )
        thresholds_df = grouped_ties.agg(
            F.count_if(F.col("number") > F.col("last")).alias("n_surplus")
        )
        return LookupTable(
            sample_sizes.table.join(thresholds_df, _STRATUM_KEYS, "left"), _STRATUM_KEYS
        )

    def _targets(self, strata_df: DataFrame) -> DataFrame:
        """Return (source, source_size, target) by water-filling: each pass caps full sources and reallocates the rest."""
        source_sizes_df = strata_df.groupBy("source").agg(
            F.sum("words").alias("source_size")
        )
        sources_df = with_global_row_number(
            source_sizes_df, "number", [F.col("source.name").asc_nulls_last()]
        )
        weight = self.weigh(F.col("source.name"), F.col("number") - 1).cast("double")
        sources_df = sources_df.withColumn(
            "weight", F.when((weight > 0) & ~F.isnan(weight), weight).otherwise(0.0)
        )
        cap = F.col("source_size") * self.max_copies
        words_per_weight = 0.0
        prev_n_capped = -1
        while True:
            is_capped = (F.col("weight") > 0) & (
                F.col("weight") * words_per_weight >= cap
            )
            n_capped, total_words, capped_words, uncapped_weight = sources_df.agg(
                F.count_if(is_capped),
                F.sum("source_size"),
                F.sum(F.when(is_capped, cap).otherwise(0)),
                F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
            ).first()
            if n_capped == prev_n_capped or not uncapped_weight:
                break
            words_per_weight = max(
                words_per_weight,
                (self.share * total_words - capped_words) / float(uncapped_weight),
            )
            prev_n_capped = n_capped
        return sources_df.select(
            "source",
            "source_size",
            F.least(F.col("weight") * words_per_weight, cap).alias("target"),
        )


def _compute_sample_sizes(strata_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Compute the number of full copies and the sample size for each stratum.

    Strata are processed in descending order of document size, carrying the rounding error forward to the next one.
    """
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    stratum_struct = F.struct(
        "size_class", "n_docs", "words", "importances", "weighted"
    )
    sources_df = strata_df.groupBy("source").agg(
        F.sort_array(F.collect_list(stratum_struct), asc=False).alias("classes")
    )
    sources_df = sources_df.join(targets_df, "source").withColumns(
        {
            "whole": F.floor(sampling_rate),
            "rest": sampling_rate - F.floor(sampling_rate),
        }
    )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        word_budget = acc["owed"] + F.col("rest") * stratum["words"]
        words_per_draw = stratum["weighted"] / stratum["importances"]
        n_draws = F.least(
            stratum["n_docs"],
            F.greatest(
                F.round(F.try_divide(word_budget, words_per_draw)), F.lit(0)
            ).cast("long"),
        )
        expected_words = F.when(
            n_draws == stratum["n_docs"], stratum["words"]
        ).otherwise(n_draws * words_per_draw)
        return F.struct(
            (word_budget - expected_words).alias("owed"),
            F.array_append(acc["draws"], n_draws).alias("draws"),
        )

    initial_acc = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<bigint>").alias("draws")
    )
    allocated_df = sources_df.withColumn(
        "n_sampled", F.aggregate("classes", initial_acc, allocate_stratum)["draws"]
    )
    source_cols = ["source", "source_size", "target", "whole"]
    exploded_df = allocated_df.select(
        *source_cols,
        F.inline(F.arrays_zip("classes", "n_sampled")).alias("of", "n_sampled"),
    )
    return exploded_df.select(
        *source_cols, "of.size_class", "of.importances", "n_sampled"
    )


def _pareto_sampling_key() -> Column:
    """Return the random odds divided by the inclusion odds, which is 0 when the inclusion probability is 1."""
    inclusion_prob = F.least(
        F.col("n_sampled") * F.col("importance") / F.col("importances"), F.lit(1.0)
    )
    return F.try_divide(F.col("random_odds") * (1 - inclusion_prob), inclusion_prob)


def _with_copy_counts(doc_stats_df: DataFrame, thresholds: LookupTable) -> DataFrame:
    flagged_df = thresholds.join(doc_stats_df).withColumn(
        "sampled", (_pareto_sampling_key() <= F.col("limit")).eqNullSafe(True)
    )
    if not thresholds.table.filter("n_surplus > 0").isEmpty():
        is_tied = (
            (_pareto_sampling_key() == F.col("limit")) & (F.col("n_surplus") > 0)
        ).eqNullSafe(True)
        flagged_df = flagged_df.filter(~is_tied).unionByName(
            _drop_surplus_ties(flagged_df.filter(is_tied))
        )
    copies = F.when(
        F.col("size") > 0, F.col("whole") + F.col("sampled").cast("int")
    ).otherwise(0)
    return flagged_df.withColumn("copies", copies.cast("int"))


def _drop_surplus_ties(tied_df: DataFrame) -> DataFrame:
    """Number the rows tied at their stratum's threshold and mark the first ``n_surplus`` as not sampled."""
    tiebreakers = (
        [F.xxhash64(F.to_json(PACKED_ROW_COL))]
        if PACKED_ROW_COL in tied_df.columns
        else []
    )
    scratch = ScratchSpace()
    numbered_df = with_global_row_number(
        scratch.keep(tied_df), "number", [*map(F.col, _STRATUM_KEYS), *tiebreakers]
    )
    scratch.clear()
    stratum_offsets = LookupTable(
        numbered_df.groupBy(*_STRATUM_KEYS).agg(F.min("number").alias("first")),
        _STRATUM_KEYS,
    )
    is_sampled = F.col("number") - F.col("first") >= F.col("n_surplus")
    return (
        stratum_offsets.join(numbered_df)
        .withColumn("sampled", is_sampled)
        .drop("number", "first")
    )
