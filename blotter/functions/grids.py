"""Spatial grids used for reporting: 1/200-degree cells and Web Mercator tiles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import as_column

CELLS_PER_DEGREE = 200


def map_cell(degrees: Column | str, raw_text: Column | str) -> Column:
    """Return the cell index floor(degrees * 200), matching exact decimal arithmetic.

    Floating-point error can select the wrong cell (34.035 * 200 is 6806.999...), so values on or very
    near a cell boundary are recomputed from ``raw_text``, the original coordinate string.
    """
    scaled = as_column(degrees) * CELLS_PER_DEGREE
    exact_cell = F.floor(
        as_column(raw_text).try_cast("decimal(34,31)") * CELLS_PER_DEGREE
    ).cast("int")
    near_boundary = F.abs(scaled - F.rint(scaled)) < 1e-6
    return F.coalesce(F.when(near_boundary, exact_cell), F.floor(scaled).cast("int"))


def web_mercator_tile(
    lat: Column | str, lon: Column | str, zoom: int
) -> tuple[Column, Column]:
    """Return the x and y of the Web Mercator tile containing a point. Latitude must be in [-85, 85]."""
    tiles_per_axis = 2**zoom
    x = F.least(
        F.floor(tiles_per_axis * (as_column(lon) + 180) / 360),
        F.lit(tiles_per_axis - 1),
    )
    y = F.floor(tiles_per_axis * (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2)
    return x.cast("int"), y.cast("int")


def surrounding_cells(cell_y: Column | str, cell_x: Column | str) -> Column:
    """Return the cell and its eight neighbours as structs of ``cell_y``, ``cell_x`` and ``is_own``."""
    rows = {
        offset: (as_column(cell_y) + offset).alias("cell_y") for offset in (-1, 0, 1)
    }
    columns = {
        offset: (as_column(cell_x) + offset).alias("cell_x") for offset in (-1, 0, 1)
    }
    return F.array(
        *(
            F.struct(row, column, F.lit(dy == dx == 0).alias("is_own"))
            for dy, row in rows.items()
            for dx, column in columns.items()
        )
    )
