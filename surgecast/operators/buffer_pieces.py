"""Find the connected components of each storm's buffer to detect track gaps and outlier positions.

Two positions are linked when their discs overlap. To avoid comparing all pairs of positions, the map
is divided into grid cells small enough that all positions within a cell are linked. Nearby cells are
compared using the bounding boxes of their sub-cells, and only inconclusive pairs are refined at the
next level. The result is exact regardless of how many positions share a cell.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgecast.functions.arrow import apply_in_batches
from surgecast.lake.folders import materialize
from surgecast.operators.keyed import semi_join, anti_join
from surgecast.operators.proximity import (
    RISK_RADIUS_KM,
    validate_radius,
    project_to_mercator,
)

# At this ratio, a cell's diagonal is just under the link distance and links span at most two cells.
_CELL_SIZE_RATIO = 0.7
_NEIGHBOUR_OFFSETS = [
    (i, j) for i in range(-2, 3) for j in range(-2, 3) if (i, j) > (0, 0)
]
# Each cell has 16 x 16 sub-cells. Fourteen levels exhaust the precision of a double.
_BITS_PER_LEVEL = 4
_LEVELS = 14

_CELL_KEY = ["storm_id", "i", "j"]
_OTHER_CELL_KEY = ["storm_id", "other_i", "other_j"]


def find_buffer_components(
    points: DataFrame, radius_km: float = RISK_RADIUS_KM
) -> DataFrame:
    """Return each position with its component's number and size, numbering components by earliest timestamp."""
    return find_projected_components(points, radius_km).drop("x", "y")


def find_projected_components(points: DataFrame, radius_km: float) -> DataFrame:
    """Return the rows of :func:`find_buffer_components` with Web Mercator coordinates ``x`` and ``y``."""
    validate_radius(radius_km)
    link_distance = 2 * radius_km * 1000
    projected = materialize(
        project_to_mercator(points).select("storm_id", "pub_date", "x", "y"),
        "buffer-points",
    )
    indexed_points = _with_cell(projected, link_distance, level=0).withColumn(
        "cell", _top_level_cell_id("i", "j", level=0)
    )

    # A storm has at most twelve links per grid cell, regardless of its number of positions.
    roots = apply_in_batches(
        component_roots, F.col("links"), "array<struct<cell: bigint, root: bigint>>"
    )
    cell_roots = (
        _find_linked_cells(projected, link_distance)
        .groupBy("storm_id")
        .agg(F.collect_set(F.array("cell", "other_cell")).alias("links"))
        .withColumn("roots", roots)
        .select("storm_id", F.inline("roots"))
    )

    time_nulls_first = F.coalesce(F.unix_micros("pub_date"), F.lit(-(2**63)))
    component_window = Window.partitionBy("storm_id", "root")
    cells = (
        indexed_points.groupBy("storm_id", "cell")
        .agg(F.count("*").alias("points"), F.min(time_nulls_first).alias("start"))
        .join(cell_roots, ["storm_id", "cell"], "left")
        .withColumn("root", F.coalesce("root", "cell"))
        .repartition("storm_id")
        .withColumns(
            {
                "piece_points": F.sum("points").over(component_window),
                "piece_start": F.min("start").over(component_window),
            }
        )
        .withColumn(
            "piece_no",
            F.dense_rank().over(
                Window.partitionBy("storm_id").orderBy("piece_start", "root")
            ),
        )
    )
    labelled_points = indexed_points.join(cells, ["storm_id", "cell"])
    return labelled_points.select(
        "storm_id", "pub_date", "piece_no", "piece_points", "x", "y"
    )


def component_roots(links: list[list[int]]) -> list[tuple[int, int]]:
    """Pair each cell in ``links`` with the root of its connected component, using union-find."""
    parents = {cell: cell for link in links for cell in link}

    def find_root(cell: int) -> int:
        while parents[cell] != cell:
            parents[cell] = parents[parents[cell]]
            cell = parents[cell]
        return cell

    for cell, other_cell in links:
        min_root, max_root = sorted((find_root(cell), find_root(other_cell)))
        parents[max_root] = min_root
    return [(cell, find_root(cell)) for cell in parents]


def _with_cell(points: DataFrame, link_distance: float, level: int) -> DataFrame:
    # Scaling by a power of two is exact, so a sub-cell never straddles two cells.
    cell_size = link_distance * _CELL_SIZE_RATIO
    scale = 2.0 ** (_BITS_PER_LEVEL * level)
    return points.withColumns(
        {
            "i": F.floor(F.col("x") / cell_size * scale),
            "j": F.floor(F.col("y") / cell_size * scale),
        }
    )


def _top_level_cell_id(i_col: str, j_col: str, level: int) -> Column:
    bits = _BITS_PER_LEVEL * level
    return F.shiftleft(F.shiftright(i_col, bits), 32) + F.shiftright(j_col, bits)


def _bounding_boxes_by_cell(
    points: DataFrame, link_distance: float, level: int
) -> DataFrame:
    """For each cell at ``level``, collect the bounding boxes of its non-empty sub-cells (at most 256)."""
    bounds = [
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in "xy"
        for agg_fn in (F.min, F.max)
    ]
    boxes = (
        _with_cell(points, link_distance, level + 1).groupBy(*_CELL_KEY).agg(*bounds)
    )
    parent_indices = [
        F.shiftright(index_col, _BITS_PER_LEVEL).alias(index_col) for index_col in "ij"
    ]
    return boxes.groupBy("storm_id", *parent_indices).agg(
        F.collect_list(F.struct(boxes.columns[1:])).alias("boxes")
    )


def _box_distance(
    box: Column, other: Column, bound: str, opposite_bound: str
) -> Column:
    """Return the minimum distance between two boxes for ("min", "max"), or the maximum for ("max", "min")."""
    dx, dy = (
        F.greatest(
            box[f"{bound}_{axis}"] - other[f"{opposite_bound}_{axis}"],
            other[f"{bound}_{axis}"] - box[f"{opposite_bound}_{axis}"],
            F.lit(0.0),
        )
        for axis in "xy"
    )
    return F.sqrt(dx * dx + dy * dy)


def _compare_cell_pairs(
    pairs: DataFrame, cell_boxes: DataFrame, link_distance: float, level: int
) -> DataFrame:
    """Flag cell pairs that are definitely ``linked``, and list the ``undecided`` sub-cell pairs of the rest."""

    def is_definitely_linked(box: Column) -> Column:
        return F.exists(
            "other_boxes",
            lambda other: _box_distance(box, other, "max", "min") < link_distance,
        )

    def find_candidate_pairs(box: Column) -> Column:
        nearby_boxes = F.filter(
            "other_boxes",
            lambda other: _box_distance(box, other, "min", "max") < link_distance,
        )
        return F.transform(
            nearby_boxes,
            lambda other: F.struct(box["i"], box["j"], other["i"], other["j"]),
        )

    undecided = F.flatten(F.transform("boxes", find_candidate_pairs)).cast(
        "array<struct<i: bigint, j: bigint, other_i: bigint, other_j: bigint>>"
    )
    return (
        pairs.join(cell_boxes.toDF(*_OTHER_CELL_KEY, "other_boxes"), _OTHER_CELL_KEY)
        .join(cell_boxes, _CELL_KEY)
        .withColumn("linked", F.exists("boxes", is_definitely_linked))
        .select(
            "storm_id",
            _top_level_cell_id("i", "j", level).alias("cell"),
            _top_level_cell_id("other_i", "other_j", level).alias("other_cell"),
            "linked",
            F.when(~F.col("linked"), undecided).alias("undecided"),
        )
    )


def _find_linked_cells(points: DataFrame, link_distance: float) -> DataFrame:
    """Return each storm's top-level cell pairs that are linked by two positions closer than ``link_distance``."""
    i, j = F.col("i"), F.col("j")
    neighbours = F.array(
        *(
            F.struct((i + di).alias("other_i"), (j + dj).alias("other_j"))
            for di, dj in _NEIGHBOUR_OFFSETS
        )
    )
    pairs = (
        _with_cell(points, link_distance, level=0)
        .select(*_CELL_KEY)
        .distinct()
        .select("*", F.inline(neighbours))
    )
    pair_key = ["storm_id", "cell", "other_cell"]
    links, undecided_points = [], points
    for level in range(_LEVELS):
        comparisons = materialize(
            _compare_cell_pairs(
                pairs,
                _bounding_boxes_by_cell(undecided_points, link_distance, level),
                link_distance,
                level,
            ),
            "cell-links",
        )
        links.append(comparisons.filter("linked").select(*pair_key))
        undecided_pairs = anti_join(
            comparisons.filter("NOT linked"), links[-1], pair_key
        )
        pairs = undecided_pairs.select("storm_id", F.inline("undecided"))
        if pairs.isEmpty():
            return reduce(DataFrame.union, links)
        undecided_cells = pairs.select(*_CELL_KEY).union(pairs.select(*_OTHER_CELL_KEY))
        undecided_points = semi_join(
            _with_cell(points, link_distance, level + 1), undecided_cells, _CELL_KEY
        )
    raise ArithmeticError(
        f"{_LEVELS} levels of cells could not tell whether some positions are linked"
    )
