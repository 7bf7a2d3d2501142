"""Parsing of free-text destinations entered by crews: location codes, routes and misspelled names."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, ascii_upper, column, null_if_empty

ROUTE_SEPARATOR = " > "


def first_leg(text: ColumnOrName) -> Column:
    """Return the text before the first ' > ', or the whole string if there is no separator."""
    return F.substring_index(text, ROUTE_SEPARATOR, 1)


def last_leg(text: ColumnOrName) -> Column:
    """Return the text after the last ' > ', or the whole string if there is no separator."""
    return F.substring_index(text, ROUTE_SEPARATOR, -1)


def parse_spaced_code(leg: ColumnOrName) -> tuple[Column, Column]:
    """Split 'XA BCD' on single spaces and return the first two parts as country and location, null if missing."""
    parts = F.split(leg, " ", 3)
    return F.get(parts, 0), F.get(parts, 1)


def parse_location_code(leg: ColumnOrName) -> tuple[Column, Column]:
    """Split 'XA BCD' or 'XABCD' into country and location as entered. Any five-character string without spaces is a code."""
    leg = column(leg)
    is_compact = (F.length(leg) == 5) & ~leg.contains(" ")
    country, location = parse_spaced_code(leg)
    return (
        F.when(is_compact, F.substring(leg, 1, 2)).otherwise(country),
        F.when(is_compact, F.substring(leg, 3, 3)).otherwise(location),
    )


def parse_route_codes(text: ColumnOrName) -> tuple[Column, Column]:
    """Extract a route's five-character origin and destination codes, ignoring case, spacing and trailing words."""
    text = column(text)

    def extract_code(leg: Column) -> Column:
        raw_code = F.regexp_extract(
            leg, r"\A *([A-Za-z]{2} *[A-Za-z0-9]{3})(?: |\z)", 1
        )
        return ascii_upper(F.replace(null_if_empty(raw_code), F.lit(" ")))

    origin = F.when(text.contains(">"), extract_code(F.substring_index(text, ">", 1)))
    return origin, extract_code(F.substring_index(text, ">", -1))


def normalize_code(text: ColumnOrName) -> Column:
    """Remove spaces and convert to uppercase, so that 'xa bcd' matches 'XABCD'."""
    return ascii_upper(F.replace(column(text), F.lit(" ")))


def normalize_place_name(text: ColumnOrName) -> Column:
    """Normalize a place name to uppercase ASCII letters and digits, stripping accents and dropping everything else."""
    accented, unaccented = _build_accent_mapping()
    return ascii_upper(
        F.regexp_replace(F.translate(text, accented, unaccented), "[^A-Za-z0-9]", "")
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return the characters whose canonical decomposition starts with an ASCII letter, and those base letters."""
    base_chars = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))[0]
        for code_point in range(0x80, 0xD800)
    }
    mapping = {
        char: base
        for char, base in base_chars.items()
        if base.isascii() and base.isalnum()
    }
    return "".join(mapping), "".join(mapping.values())
