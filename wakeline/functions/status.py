"""Navigational status codes, their labels and the status classes shown on the map."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, column

# Labels for the AIS navigational status codes, spelled exactly as stored in the silver table.
STATUS_LABELS = {
    0: "Under way using engine",
    1: "At anchor",
    2: "Not under command",
    3: "Restricted manoeuverability",
    4: "Constrained by her draught",
    5: "Moored",
    6: "Aground",
    7: "Engaged in Fishing",
    8: "Under way sailing",
    9: "Reserved for future amendment of Navigational Status for HSC",
    10: "Reserved for future amendment of Navigational Status for WIG",
    11: "Reserved for future use",
    12: "Reserved for future use",
    13: "Reserved for future use",
    14: "AIS-SART is active",
    15: "Not defined (default)",
}
UNDER_ENGINE, AT_ANCHOR, NOT_UNDER_COMMAND, MOORED = (
    STATUS_LABELS[code] for code in (0, 1, 2, 5)
)

UNDER_WAY_CODES = (0, 8)
STATIONARY_CODES = (1, 5)
DISTRESS_CODES = (2, 6, 14)

STATUS_CLASSES = ("under_way", "at_anchor", "moored", "not_under_command", "other")


def status_label(code: ColumnOrName) -> Column:
    """Return the label for a status code, or null if the code is unknown."""
    return F.get(F.lit(list(STATUS_LABELS.values())), column(code))


def is_under_way(label: ColumnOrName = "navigational_status") -> Column:
    return column(label).contains("Under way")


def is_stationary(label: ColumnOrName = "navigational_status") -> Column:
    return column(label).isin(AT_ANCHOR, MOORED)


def map_status_class(label: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up a status label's class in ``mapping``. Unmapped classes and null labels fall back to 'other'."""
    label = column(label)
    under_way, at_anchor, moored, not_under_command, other = (
        mapping.get(name, mapping["other"]) for name in STATUS_CLASSES
    )
    return (
        F.when(is_under_way(label), under_way)
        .when(label == AT_ANCHOR, at_anchor)
        .when(label == MOORED, moored)
        .when(label == NOT_UNDER_COMMAND, not_under_command)
        .otherwise(other)
    )


def status_class(label: ColumnOrName = "navigational_status") -> Column:
    return map_status_class(label, {name: name for name in STATUS_CLASSES})


def is_port_stay() -> Column:
    """Check whether a silver row reports a ship that is anchored or moored at a named port."""
    return is_stationary() & (F.col("current_port") != "")
