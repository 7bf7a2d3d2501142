"""Intermediate tables materialized in the shared directory.

Like a checkpoint, a scratch table survives executor loss. Unlike a checkpoint, it is compressed, supports column
pruning and gives the optimizer its actual size, whereas estimates propagated through iterative joins grow unbounded.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from wakeline.session import resolve_output_dir
from wakeline.sources.folder import HadoopDirectory

# The scratch spaces created in the innermost ``tidied`` block.
_ACTIVE_SCRATCH_SPACES: ContextVar[list[ScratchSpace]] = ContextVar("begun")


class ScratchSpace:
    """Tracks the intermediate tables written by one computation."""

    def __init__(self) -> None:
        self._paths: dict[DataFrame, str] = {}
        _ACTIVE_SCRATCH_SPACES.get([]).append(self)

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` by writing it to Parquet and reading it back."""
        path = resolve_output_dir(df.sparkSession, None, "scratch")
        df.write.partitionBy(*partition_by).parquet(path)
        table = df.sparkSession.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def path(self, table: DataFrame) -> str:
        return self._paths[table]

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`keep`. They must not be read afterwards."""
        for table in tables:
            parent, _, name = self._paths.pop(table).rpartition("/")
            HadoopDirectory(table.sparkSession, parent).remove(name)

    def clear(self, but: Collection[DataFrame] = ()) -> None:
        """Delete all tables except those in ``but``, which should list the ones the result still depends on."""
        self.drop(*(self._paths.keys() - set(but)))


@contextmanager
def tidied() -> Iterator[None]:
    """On exit, delete the tables of every scratch space created in the block. Write results before the block ends."""
    scratch_spaces: list[ScratchSpace] = []
    token = _ACTIVE_SCRATCH_SPACES.set(scratch_spaces)
    try:
        yield
    finally:
        _ACTIVE_SCRATCH_SPACES.reset(token)
        for scratch in scratch_spaces:
            scratch.clear()


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and return the stored table."""
    return ScratchSpace().keep(df)
