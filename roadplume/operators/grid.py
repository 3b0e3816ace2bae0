"""A regular grid in projected coordinates (metres) covering a layer."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadplume.functions import geometry
from roadplume.functions.formulas import double
from roadplume.functions.projection import GAUSS_KRUGER_20, Projection
from roadplume.operators import layers

CELL_SIZE_M = 1000.0


@dataclass(frozen=True)
class Grid:
    """A grid of ``nx`` columns by ``ny`` rows.

    Cell IDs start at 1 and are in column-major order: south to north, then west to east.
    """

    xmin: float
    ymin: float
    width: float
    height: float
    nx: int
    ny: int
    projection: Projection = GAUSS_KRUGER_20

    @classmethod
    def covering(
        cls,
        layer: DataFrame,
        width: float = CELL_SIZE_M,
        height: float = CELL_SIZE_M,
        projection: Projection = GAUSS_KRUGER_20,
    ) -> "Grid":
        """Build a grid covering a layer given in degrees, anchored at its south-west corner."""
        if width <= 0 or height <= 0:
            raise ValueError("A cell's width and height must be positive.")
        bounds = layers.compute_extent(layer, projection).first()
        if bounds.xmin is None:
            return cls(0.0, 0.0, width, height, 0, 0, projection)
        nx = max(1, math.ceil((bounds.xmax - bounds.xmin) / width))
        ny = max(1, math.ceil((bounds.ymax - bounds.ymin) / height))
        return cls(bounds.xmin, bounds.ymin, width, height, nx, ny, projection)

    def cells(self, spark: SparkSession) -> DataFrame:
        """Return all cells, even empty ones, with bounds and polygon ``geometry`` in metres."""
        return self.outline(spark.range(1, self.nx * self.ny + 1).toDF("grid_id"))

    def outline(self, df: DataFrame) -> DataFrame:
        """Add the cell bounds and polygon ``geometry`` for each row's ``grid_id``, in metres."""
        ix = f"((grid_id - 1) DIV {self.ny})"
        iy = f"((grid_id - 1) % {self.ny})"
        x, y, width, height = map(
            double, (self.xmin, self.ymin, self.width, self.height)
        )
        return df.selectExpr(
            "*",
            f"{x} + {ix} * {width} AS xmin",
            f"{y} + {iy} * {height} AS ymin",
            f"{x} + ({ix} + 1) * {width} AS xmax",
            f"{y} + ({iy} + 1) * {height} AS ymax",
        ).selectExpr("*", f"{geometry.box('xmin', 'ymin', 'xmax', 'ymax')} AS geometry")

    def cell_id(self, ix: str, iy: str) -> str:
        """Return SQL for a cell ID, clamping indices so the outer boundary maps to edge cells."""
        column = f"greatest(0, least({ix}, {self.nx - 1}))"
        row = f"greatest(0, least({iy}, {self.ny - 1}))"
        return f"({column} * {self.ny} + {row} + 1)"
