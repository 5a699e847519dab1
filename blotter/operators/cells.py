"""A global grid of nearly square cells, used to run distance joins as equi-joins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import MILES_PER_DEGREE, max_longitude_delta

_ROW_STRIDE = 1 << 32
# Pads the search radius so that rounding never drops a point exactly on the boundary.
_MARGIN = 1 + 1e-6


@dataclass(frozen=True)
class CellGrid:
    """A grid of equal-height rows, each divided into cells at most ``miles`` wide.

    Cells do not narrow towards the poles, and rows wrap at the antimeridian. Coordinates must be in range.
    """

    miles: float

    def cell_of(self, lat: str, lon: str) -> Column:
        """Return the ID of the cell containing the point."""
        row = self._row(F.col(lat))
        num_columns = self._columns_in(row)
        return row * _ROW_STRIDE + F.pmod(
            self._column(F.col(lon), num_columns), num_columns
        )

    def with_cells_near(
        self,
        points: DataFrame,
        lat: str,
        lon: str,
        radius_miles: float,
        output_col: str,
    ) -> DataFrame:
        """Explode each point into one row per cell that may lie within ``radius_miles`` of it."""
        lat_delta = radius_miles * _MARGIN / MILES_PER_DEGREE
        rows = F.sequence(
            self._row(F.greatest(F.col(lat) - lat_delta, F.lit(-90.0))),
            self._row(F.least(F.col(lat) + lat_delta, F.lit(90.0))),
        )
        row = F.col("_row")
        num_columns = F.col("_columns")
        lon_delta = F.col("_east")
        first_column = self._column(F.col(lon) - lon_delta, num_columns)
        last_column = F.least(
            self._column(F.col(lon) + lon_delta, num_columns),
            first_column + num_columns - 1,
        )
        return (
            points.withColumn("_east", max_longitude_delta(lat, radius_miles * _MARGIN))
            .withColumn("_row", F.explode(rows))
            .withColumn("_columns", self._columns_in(row))
            .withColumn(output_col, F.explode(F.sequence(first_column, last_column)))
            .withColumn(output_col, row * _ROW_STRIDE + F.pmod(output_col, num_columns))
            .drop("_east", "_row", "_columns")
        )

    @property
    def _degrees(self) -> float:
        return self.miles / MILES_PER_DEGREE

    def _row(self, lat: Column) -> Column:
        return F.floor(lat / self._degrees)

    def _columns_in(self, row: Column) -> Column:
        """Return the number of cells in a row, based on its widest edge (the one nearest the equator)."""
        widest_lat = F.greatest(row, -1 - row) * self._degrees
        return F.greatest(
            F.ceil(F.cos(F.radians(widest_lat)) * (360 / self._degrees)), F.lit(1)
        )

    @staticmethod
    def _column(lon: Column, num_columns: Column) -> Column:
        return F.floor(lon / 360 * num_columns)
