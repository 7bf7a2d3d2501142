"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACKED_ROW_COL = "row"


def packed(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack each input row into a struct and add the working columns, so that their names cannot collide."""
    return df.select(
        F.struct("*").alias(PACKED_ROW_COL),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_rows(df: DataFrame) -> DataFrame:
    """Restore the original columns from the struct created by :func:`packed`."""
    return df.select(f"{PACKED_ROW_COL}.*")


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, treating null as empty. Invalid UTF-8 becomes the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))
