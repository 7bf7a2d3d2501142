"""Validation of IMO ship numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, column


def imo_validation_error(imo: ColumnOrName = "imo") -> Column:
    """Return the reason an IMO number is invalid, or null if it is valid.

    A valid number has seven digits. The last is a check digit: the sum of the others, weighted 7 down to 2, modulo 10.
    """
    imo = column(imo)
    weighted_sum = sum(
        F.floor(imo / 10**position) % 10 * (position + 1) for position in range(1, 7)
    )
    return F.when(~imo.between(1_000_000, 9_999_999), "not_seven_digits").when(
        weighted_sum % 10 != imo % 10, "wrong_check_digit"
    )
