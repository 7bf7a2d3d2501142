"""Text formatting and colours for the map display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.columns import ColumnOrName, column, null_if_empty
from wakeline.functions.status import map_status_class

MISSING_PLACEHOLDER = "N/A"

# The map's palette by status class: marker colour, badge name, badge background and badge text colour.
MARKER_COLORS = {
    "under_way": "#059669",
    "at_anchor": "#eab308",
    "moored": "#ea580c",
    "not_under_command": "#7c3aed",
    "other": "#4b5563",
}
BADGE_NAMES = {
    "under_way": "green",
    "at_anchor": "yellow",
    "moored": "orange",
    "other": "gray",
}
BADGE_BACKGROUNDS = {
    "under_way": "#d1fae5",
    "at_anchor": "#fef3c7",
    "moored": "#fed7aa",
    "other": "#e5e7eb",
}
BADGE_FOREGROUNDS = {
    "under_way": "#065f46",
    "at_anchor": "#92400e",
    "moored": "#9a3412",
    "other": "#374151",
}


def marker_color(status: ColumnOrName = "navigational_status") -> Column:
    return map_status_class(status, MARKER_COLORS)


def badge_name(status: ColumnOrName = "navigational_status") -> Column:
    return map_status_class(status, BADGE_NAMES)


def badge_background(status: ColumnOrName = "navigational_status") -> Column:
    return map_status_class(status, BADGE_BACKGROUNDS)


def badge_foreground(status: ColumnOrName = "navigational_status") -> Column:
    return map_status_class(status, BADGE_FOREGROUNDS)


def marker_rotation(course: ColumnOrName = "course") -> Column:
    """Return the rotation of a ship's marker: its course, or 0 (north) if the course is missing."""
    return F.coalesce(_normalize_number(course), F.lit(0.0))


def fill_missing_text(text: ColumnOrName) -> Column:
    return F.coalesce(null_if_empty(text), F.lit(MISSING_PLACEHOLDER))


def format_measurement(value: ColumnOrName, unit: str) -> Column:
    """Format a number in its shortest decimal form, followed by its unit: '12 kts', '87.5°'."""
    number = _normalize_number(value)
    default_format = number.cast("string")
    # Java formats very small and very large doubles in scientific notation, which the map should not show.
    fixed_point = F.format_string("%.30f", number)
    formatted = F.when(default_format.contains("E"), fixed_point).otherwise(
        default_format
    )
    trimmed = F.rtrim(F.rtrim(formatted, F.lit("0")), F.lit("."))
    return fill_missing_text(F.concat(trimmed, F.lit(unit)))


def format_coordinate(value: ColumnOrName) -> Column:
    """Format a coordinate with exactly six decimal places."""
    number = _normalize_number(value)
    return F.when(number.isNull(), MISSING_PLACEHOLDER).otherwise(
        F.format_string("%.6f", number)
    )


def format_port_label(city: ColumnOrName, country: ColumnOrName) -> Column:
    """Format as 'city - country', skipping null parts. Returns an empty string if both are null."""
    return F.concat_ws(" - ", city, country)


def _normalize_number(value: ColumnOrName) -> Column:
    """Replace NaN with null. Adding zero converts -0.0 to 0.0, so it is not printed with a sign."""
    return F.nanvl(column(value) + 0.0, F.lit(None).cast("double"))
