"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that selecting it evaluates it exactly once per row.

    Spark inlines an ordinary expression into every filter that references it, which multiplies the cost of parsing.
    Generator output is not inlined, so this explodes a single-element array.
    """
    return F.explode(F.array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(column(text), F.lit(""))


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only, so that 'ß' or 'ı' never become valid code characters."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def unicode_lower(text: ColumnOrName) -> Column:
    """Lowercase using the Unicode root locale, regardless of the system locale."""
    return F.collate(F.lower(F.collate(column(text), "UNICODE")), "UTF8_BINARY")


def descending_sort_key(text: ColumnOrName) -> Column:
    """Return a sort key that reverses code point order. Null gets the largest key.

    This lets an aggregation order a single struct by some fields ascending and others descending.
    """
    hex_digits = "0123456789ABCDEF"
    return F.coalesce(
        F.concat(F.translate(F.hex(text), hex_digits, hex_digits[::-1]), F.lit("G")),
        F.lit("H"),
    )


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8. Invalid sequences become the replacement character instead of failing the job."""
    return F.make_valid_utf8(column(data).cast("string"))
