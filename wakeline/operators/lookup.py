"""Join a very large table or a stream to a lookup table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.slicing import KeySkewStats
from wakeline.session import BROADCAST_BYTES, materialize


class LookupTable:
    """A lookup table that is materialized and sized once, then reused across joins.

    A small table is broadcast to avoid shuffling the large side. Otherwise both sides are shuffled on the join key.
    A few hot keys (the busiest ship, the most common destination) account for most rows, so the large side's keys
    are counted first. Hot keys are salted, with their lookup rows replicated in proportion to their row count; other
    keys are joined as they are. Streams cannot be counted, so their skew is left to adaptive query execution.
    """

    def __init__(
        self, table: DataFrame, join_keys: Sequence[str], may_broadcast: bool = True
    ) -> None:
        self.table = materialize(table)
        self.keys = list(join_keys)
        self.is_broadcast = may_broadcast and self._size() <= BROADCAST_BYTES.get(
            table.sparkSession
        )

    def join(self, df: DataFrame, how: str = "left", skewed: bool = True) -> DataFrame:
        """Join ``df`` to the lookup table on the join keys. ``how`` is 'left', 'inner', 'semi' or 'anti'.

        Pass ``skewed=False`` to skip skew detection when the keys are known to be evenly distributed.
        """
        if self.is_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)
        # Cast the join keys to the large side's types so that both sides produce the same hash.
        schema = df.schema.toNullable()
        key_hash = F.xxhash64(
            *(F.col(name).try_cast(schema[name].dataType) for name in self.keys)
        )
        skew_stats = (
            KeySkewStats.count(df, key_hash) if skewed and not df.isStreaming else None
        )
        if skew_stats is None or not skew_stats.heavy:
            return df.join(self.table.hint("merge"), self.keys, how)

        salt_map_args = [
            F.lit(n)
            for hot_key, count in skew_stats.heavy.items()
            for n in (hot_key, math.ceil(count / skew_stats.slice_rows))
        ]
        n_salts = F.when(
            key_hash.isin(*skew_stats.heavy), F.create_map(*salt_map_args)[key_hash]
        ).otherwise(1)
        # Salt by input partition ID, which needs no extra column and is stable across task retries.
        salted = df.withColumn("_salt", F.spark_partition_id() % n_salts)
        replicated = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def _size(self) -> int:
        return (
            self.table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
            or 0
        )
