"""Spatial grids that turn a proximity join into an equi-join on cell keys.

Rows on one side are assigned to their containing cell; rows on the other are exploded to every cell they could match.
Each matching pair appears exactly once, and the exact predicate runs only on pairs that share a cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import KM_PER_DEGREE

CELL_KEYS = ["_cell_y", "_cell_x"]

# Pads each search area by about 0.1 mm so that floating-point rounding never excludes a cell.
_EPSILON_DEGREES = 1e-9


@dataclass(frozen=True)
class BoxGrid:
    """Grid for matching positions that differ by less than ``degrees`` in both latitude and longitude."""

    degrees: float

    def locate(self, df: DataFrame, latitude: Column, longitude: Column) -> DataFrame:
        return df.withColumns(
            dict(
                zip(
                    CELL_KEYS,
                    (self._row(latitude), self._wrapped(self._column(longitude))),
                )
            )
        )

    def cover(self, df: DataFrame, latitude: Column, longitude: Column) -> DataFrame:
        """Explode each row into one row per cell that its bounding box intersects."""
        half_width = self.degrees + _EPSILON_DEGREES
        west = self._column(longitude - half_width)
        east = F.least(self._column(longitude + half_width), west + self._columns - 1)
        return (
            df.withColumn(
                CELL_KEYS[0],
                F.explode(
                    F.sequence(
                        self._row(latitude - half_width),
                        self._row(latitude + half_width),
                    )
                ),
            )
            .withColumn(CELL_KEYS[1], F.explode(F.sequence(west, east)))
            .withColumn(CELL_KEYS[1], self._wrapped(F.col(CELL_KEYS[1])))
        )

    @property
    def _columns(self) -> int:
        return max(1, math.floor(360 / self.degrees))

    def _row(self, latitude: Column) -> Column:
        return F.floor(latitude / self.degrees)

    def _column(self, longitude: Column) -> Column:
        return F.floor(longitude / (360 / self._columns))

    def _wrapped(self, cell_x: Column) -> Column:
        return F.pmod(cell_x, F.lit(self._columns))


@dataclass(frozen=True)
class RadiusGrid:
    """Grid of cells about ``cell_km`` on a side, for matching positions on the globe within ``radius_km`` of each other.

    Grid rows near the poles have fewer cells, so a circle intersects about the same number of cells at any latitude.
    """

    radius_km: float
    cell_km: float

    def locate(self, df: DataFrame, latitude: Column, longitude: Column) -> DataFrame:
        df = df.withColumn(CELL_KEYS[0], self._row(latitude))
        return df.withColumn(
            CELL_KEYS[1], F.pmod(self._column(longitude), self._columns)
        )

    def cover(self, df: DataFrame, latitude: Column, longitude: Column) -> DataFrame:
        """Explode each row into one row per cell that its search circle may intersect."""
        radius_degrees = self.radius_km / KM_PER_DEGREE + _EPSILON_DEGREES
        south = F.greatest(latitude - radius_degrees, F.lit(-90.0))
        north = F.least(latitude + radius_degrees, F.lit(90.0))
        max_longitude_delta = F.degrees(
            F.asin(math.sin(math.radians(radius_degrees)) / F.cos(F.radians(latitude)))
        )
        half_width = F.when(
            F.abs(latitude) + radius_degrees < 90, max_longitude_delta
        ).otherwise(180.0)
        west = self._column(longitude - half_width)
        east = F.least(self._column(longitude + half_width), west + self._columns - 1)
        return (
            df.withColumn(
                CELL_KEYS[0], F.explode(F.sequence(self._row(south), self._row(north)))
            )
            .withColumn(CELL_KEYS[1], F.explode(F.sequence(west, east)))
            .withColumn(CELL_KEYS[1], F.pmod(CELL_KEYS[1], self._columns))
        )

    @property
    def _step(self) -> float:
        return self.cell_km / KM_PER_DEGREE

    @property
    def _columns(self) -> Column:
        """Number of cells in the current grid row."""
        center_latitude = (F.col(CELL_KEYS[0]) + 0.5) * self._step
        return F.greatest(
            F.floor(360 / self._step * F.cos(F.radians(center_latitude))), F.lit(1)
        )

    def _row(self, latitude: Column) -> Column:
        return F.floor(latitude / self._step)

    def _column(self, longitude: Column) -> Column:
        return F.floor(longitude / 360 * self._columns)
