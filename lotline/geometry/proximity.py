"""Exact fixed-radius neighbour searches that remain efficient in dense areas."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.points import distance
from lotline.operators.partitioning import disable_broadcast, skew_join, union_all
from lotline.sources.scratch import materialize

# Cells with more points are split into SPLIT_FACTOR x SPLIT_FACTOR child cells, down to MIN_CELL_SIZE map units.
MAX_CELL_POINTS = 200
SPLIT_FACTOR = 4
MIN_CELL_SIZE = 1e-3
# Distances within this tolerance may be tied, so neither candidate is pruned.
TIE_TOLERANCE = 1e-5

_CELL_KEY = ["cell_x", "cell_y"]


@dataclass(frozen=True)
class _Grid:
    """One grid level: the `points` in dense areas and one summary row per cell in `cells`."""

    points: DataFrame
    cells: DataFrame


class RadiusSearch:
    """Finds the neighbours of query points by joining on a grid whose cell size equals the radius.

    Point-by-point comparisons are limited to cells with a bounded point count. Dense cells are
    recursively subdivided. In dense areas, each cell's bounding box is checked first, and the cell
    is expanded only if that check is inconclusive.

    `points` must be materialized and unique on `x`, `y`. Query points must also be unique on `x`, `y`;
    their other columns are passed through.
    """

    def __init__(
        self, points: DataFrame, radius: float, max_cell_points: int = MAX_CELL_POINTS
    ):
        self._radius = radius
        self._max_cell_points = max_cell_points
        weight = "weight" if "weight" in points.columns else "1L AS weight"
        grid = self._grid(points.selectExpr("struct(*) AS near", weight), scale=1)
        dense_cells = grid.cells.filter("crowded")
        self._sparse_points = grid.points
        self._dense_grids = []
        if not dense_cells.isEmpty():
            dense_cells = materialize(dense_cells)
            self._sparse_points = skew_join(
                grid.points, dense_cells, _CELL_KEY, "left_anti"
            )
            self._dense_grids = list(self._ever_finer(_Grid(grid.points, dense_cells)))

    def weights_within(self, queries: DataFrame) -> DataFrame:
        """Return (query point, `near`, `weight`) rows that sum to the total weight within each query's radius.

        Weights come from the points' `weight` column and default to 1. In dense areas, a cell is aggregated
        into one row if it lies entirely within the radius and its points are all within the radius of each other.
        """
        can_aggregate = F.expr(
            f"farthest <= {self._radius} AND hypot(xmax - xmin, ymax - ymin) < {self._radius}"
        )
        points, cells = self._search(
            queries, lambda cells: cells.filter(~can_aggregate)
        )
        matches = [*points, *(df.filter(can_aggregate) for df in cells)]
        return union_all(
            df.select(*queries.columns, "near", "weight") for df in matches
        )

    def nearest_candidates(self, queries: DataFrame) -> DataFrame:
        """Return (query point, `near`, `distance`) rows that include each query's two nearest points, with ties."""

        def prune_distant_cells(cells: DataFrame) -> DataFrame:
            upper_bound = f"min(IF(n_points > 1, farthest, {self._radius})) OVER (PARTITION BY x, y)"
            return cells.selectExpr("*", f"{upper_bound} AS bound").filter(
                f"closest <= bound + {TIE_TOLERANCE}"
            )

        points, _ = self._search(queries, prune_distant_cells)
        return union_all(
            df.select(*queries.columns, "near", "distance") for df in points
        )

    def _search(
        self,
        queries: DataFrame,
        select_cells_to_expand: Callable[[DataFrame], DataFrame],
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        """Join the queries to the points within the radius, and to the cells within it on each dense grid."""
        probes = queries.selectExpr("*", *self._cell_of("", scale=1))
        for column in _CELL_KEY:
            probes = probes.withColumn(
                column, F.expr(f"explode(sequence({column} - 1, {column} + 1))")
            )
        points = [self._in_reach(probes, self._sparse_points)]
        cells = []
        for grid in self._dense_grids:
            candidate_cells = skew_join(
                disable_broadcast(probes), grid.cells, _CELL_KEY
            )
            cells.append(
                _with_box_distances(candidate_cells).filter(
                    f"closest <= {self._radius}"
                )
            )
            to_expand = materialize(
                select_cells_to_expand(cells[-1]).select(
                    *queries.columns, *_CELL_KEY, "crowded"
                )
            )
            points.append(self._in_reach(to_expand.filter("NOT crowded"), grid.points))
            probes = to_expand.filter("crowded").drop("crowded")
            for column in _CELL_KEY:
                child_cells = f"sequence({column} * {SPLIT_FACTOR}, {column} * {SPLIT_FACTOR} + {SPLIT_FACTOR - 1})"
                probes = probes.withColumn(column, F.expr(f"explode({child_cells})"))
        return points, cells

    def _in_reach(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        pairs = skew_join(disable_broadcast(probes), points, _CELL_KEY)
        return pairs.withColumn(
            "distance", distance("x", "y", "near.x", "near.y")
        ).filter(f"distance <= {self._radius}")

    def _ever_finer(self, grid: _Grid) -> Iterator[_Grid]:
        yield grid
        scale = 1
        while not (dense_cells := grid.cells.filter("crowded")).isEmpty():
            scale *= SPLIT_FACTOR
            subgrid = self._grid(
                materialize(
                    skew_join(grid.points, dense_cells, _CELL_KEY, "left_semi")
                ),
                scale,
            )
            grid = _Grid(subgrid.points, materialize(subgrid.cells))
            yield grid

    def _grid(self, points: DataFrame, scale: int) -> _Grid:
        """Assign the points to a grid with a cell size of radius / `scale`."""
        indexed_points = points.selectExpr(
            "near", "weight", *self._cell_of("near.", scale)
        )
        cells = indexed_points.groupBy(*_CELL_KEY).agg(
            F.expr("count(*) AS n_points"),
            F.expr(
                f"count(*) > {self._max_cell_points} AND {self._radius / scale > MIN_CELL_SIZE} AS crowded"
            ),
            F.expr("sum(weight) AS weight"),
            F.expr("min(near) AS near"),
            *(
                F.expr(f"{agg}(near.{axis}) AS {axis}{agg}")
                for agg in ("min", "max")
                for axis in "xy"
            ),
        )
        return _Grid(indexed_points, cells)

    def _cell_of(self, prefix: str, scale: int) -> list[str]:
        return [
            f"floor({prefix}{axis} / {self._radius} * {scale}) AS cell_{axis}"
            for axis in "xy"
        ]


def _with_box_distances(df: DataFrame) -> DataFrame:
    """Add the minimum (`closest`) and maximum (`farthest`) distance from (x, y) to the bounding box."""
    closest = [f"least(greatest({axis}, {axis}min), {axis}max)" for axis in "xy"]
    farthest = [
        f"IF({axis} - {axis}min > {axis}max - {axis}, {axis}min, {axis}max)"
        for axis in "xy"
    ]
    return df.withColumns(
        {
            "closest": distance("x", "y", *closest),
            "farthest": distance("x", "y", *farthest),
        }
    )
