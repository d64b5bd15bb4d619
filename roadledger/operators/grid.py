"""A hierarchical latitude-longitude grid index that turns bounding box predicates into equi-joins."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    when,
)

from roadledger.functions.geo import rectangles_intersect
from roadledger.operators.joins import broadcast_if_small

LEVEL_GROWTH_FACTOR = 16
MAX_CELLS_PER_AXIS = 8

# Coordinates beyond this, null and NaN are clamped to the outermost cells, where the exact predicate still applies.
_MAX_ABS_DEGREES = 180.0


def _clamp_degrees(degrees: Column) -> Column:
    return least(greatest(degrees, lit(-_MAX_ABS_DEGREES)), lit(_MAX_ABS_DEGREES))


def _cell_index(degrees: Column, width: Column | float) -> Column:
    return floor(_clamp_degrees(degrees) / width)


def _cell_id(lat_index: Column, lon_index: Column) -> Column:
    return lat_index * 2**32 + lon_index


@dataclass(frozen=True)
class Grid:
    """A grid whose cells are `cell_degrees` wide at level 0 and grow by `LEVEL_GROWTH_FACTOR` per level.

    A bounding box's home level is the finest level at which it is at most `MAX_CELLS_PER_AXIS` cells wide.
    This keeps the number of cells per box small regardless of its size.
    """

    cell_degrees: float = 1 / 64

    def __post_init__(self) -> None:
        if not 1e-6 <= self.cell_degrees <= 360:
            raise ValueError("The cell width must be from 0.000001 to 360 degrees.")

    @property
    def top_level(self) -> int:
        """The coarsest level, which can hold any bounding box."""
        return max(
            0,
            math.ceil(
                math.log(
                    2 * _MAX_ABS_DEGREES / MAX_CELLS_PER_AXIS / self.cell_degrees,
                    LEVEL_GROWTH_FACTOR,
                )
            ),
        )

    def _width(self, level: Column) -> Column:
        return F.pow(lit(LEVEL_GROWTH_FACTOR), level) * self.cell_degrees

    def home_level(self, box: Column) -> Column:
        """Return the finest level at which a valid bounding box is at most `MAX_CELLS_PER_AXIS` cells wide."""
        extent = greatest(
            *(
                _clamp_degrees(box[f"max_{axis}"]) - _clamp_degrees(box[f"min_{axis}"])
                for axis in ("lat", "long")
            )
        )
        level = ceil(
            log(
                float(LEVEL_GROWTH_FACTOR),
                extent / (MAX_CELLS_PER_AXIS * self.cell_degrees),
            )
        )
        return least(greatest(level, lit(0)), lit(self.top_level)).cast("int")

    def cell_of(self, lat: Column, lon: Column, level: Column) -> Column:
        """Return the ID of the cell that contains a position at the given level."""
        width = self._width(level)
        return _cell_id(_cell_index(lat, width), _cell_index(lon, width))

    def with_cells(self, df: DataFrame, box: Column) -> DataFrame:
        """Explode each row into one row per `cell` that its bounding box intersects at the row's `level`."""
        width = self._width(col("level"))
        for axis in ("lat", "long"):
            indices = sequence(
                _cell_index(box[f"min_{axis}"], width),
                _cell_index(box[f"max_{axis}"], width),
            )
            df = df.withColumn(f"_{axis}", explode(indices))
        return df.withColumn("cell", _cell_id(col("_lat"), col("_long"))).drop(
            "_lat", "_long"
        )

    def touching_pairs(
        self, left: DataFrame, left_box_col: str, right: DataFrame, right_box_col: str
    ) -> DataFrame:
        """Join rows whose valid bounding boxes overlap or touch. Put the smaller table on the right.

        Two boxes are matched at the home level of the larger one, and emitted only from the cell that
        contains the south-west corner of their intersection, so the result needs no deduplication.
        """
        left_box = col(left_box_col)
        right_box = col(right_box_col)
        level = col("level")
        is_home = col("level") == col("_home")

        def index_boxes(df: DataFrame, box: Column) -> DataFrame:
            with_home_level = df.withColumn("_home", self.home_level(box))
            levels = explode(sequence("_home", lit(self.top_level)))
            return self.with_cells(with_home_level.withColumn("level", levels), box)

        # At least one box must be at its home level; otherwise the pair is already matched at a finer level.
        match_flags = when(is_home & (level > 0), lit([True, False])).otherwise(
            lit([True])
        )
        left_cells = (
            index_boxes(left, left_box)
            .withColumn("_resident", explode(match_flags))
            .drop("_home")
        )
        right_cells = broadcast_if_small(
            index_boxes(right, right_box).withColumn("_resident", is_home).drop("_home")
        )
        sw_corner = (
            greatest(left_box[bound], right_box[bound])
            for bound in ("min_lat", "min_long")
        )
        return (
            left_cells.join(right_cells, ["level", "cell", "_resident"])
            .filter(
                rectangles_intersect(left_box, right_box)
                & (self.cell_of(*sw_corner, level) == col("cell"))
            )
            .drop("level", "cell", "_resident")
        )
