"""A two-dimensional map in which near neighbours stay near each other (t-SNE), laid out in distributed steps.

Each step pulls points along the edges of the neighbour graph and pushes them away
from all others. Points are dealt into blocks, and edges into cells by the blocks of
their two ends. Edges are packed into arrays once and stay where they are; a step
only sends each cell the places of its two blocks of points. For the push, points
are summed up in a grid of at most GRID x GRID squares; every point is pushed by the
middles of the squares, so a step costs as much as there are edges and points, not
pairs. A point's step is divided by the pull on it, which makes a few dozen steps enough.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.parallel import spread
from kiln.sources.workspace import materialize

GRID = 50
#: Positions are rounded, so that sums in another order don't change the map.
DIGITS = 9
#: A cell holds about so many edges at most, and no fewer than the second number if that leaves slots idle.
EDGES_PER_CELL, FEWEST_EDGES = 1_000_000, 50_000


def _cell(value: float | pd.Series, middle: float, width: float) -> np.ndarray:
    return np.clip(np.floor((value - middle) / width) + GRID // 2, 0, GRID - 1)


def _grid(points: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Middles of the occupied cells, number of points in each, cell widths and centre, and the sum of closeness over all pairs."""
    m = points.agg(*(f(c) for c in ("x", "y") for f in (F.avg, F.stddev_pop))).first()
    centre, width = np.array([m[0], m[2]]), np.maximum(6 * np.array([m[1], m[3]]) / GRID, 1e-9)
    place = [F.least(F.greatest(F.floor((F.col(c) - float(centre[i])) / float(width[i])) + GRID // 2, F.lit(0)), F.lit(GRID - 1)) for i, c in enumerate("xy")]
    cells = points.groupBy((place[0] * GRID + place[1]).alias("cell")).agg(F.count("*").alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y")).toPandas()
    cells = cells.sort_values("cell")
    middles, n = cells[["x", "y"]].to_numpy(), cells["n"].to_numpy(float)
    table = np.zeros((GRID * GRID, 3))
    table[cells["cell"]] = np.column_stack([n, middles])
    close = 1 / (1 + ((middles[:, None] - middles[None]) ** 2).sum(axis=2))
    return table, centre, width, float(n @ close @ n - n.sum())


def _block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _in_cells(points: DataFrame, blocks: int) -> DataFrame:
    """Every point once for each cell that may hold edges from it (side 0) or to it (side 1), dealt by cell."""
    block = _block_of("id", blocks)
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = points.where(F.col("id").isNotNull()).select("*", block.alias("_own"), other.alias("_other"))
    sides = F.array(
        F.struct((F.col("_own") * blocks + F.col("_other")).alias("cell"), F.lit(0).alias("side")),
        F.struct((F.col("_other") * blocks + F.col("_own")).alias("cell"), F.lit(1).alias("side")),
    )
    placed = rows.select(*points.columns, F.explode(sides).alias("_at")).select("_at.*", *points.columns)
    return placed.repartition(blocks * blocks, "cell")


def _side(points: pd.DataFrame, side: int) -> pd.DataFrame:
    return points[points["side"] == side].sort_values("id", kind="stable", ignore_index=True)


def _pack(edges: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
    """A cell's edges as arrays: positions of both ends among the cell's points by id, and affinities."""
    if edges.empty or points.empty:
        return pd.DataFrame({"cell": [], "src": [], "dst": [], "p": []})
    for side, end in enumerate(("src", "dst")):
        ids = _side(points, side)[["id"]]
        edges = edges.merge(ids.rename(columns={"id": end}).assign(**{f"{end}_at": ids.index}), on=end)
    edges = edges.sort_values(["src_at", "dst_at"])
    packed = [edges["src_at"].to_numpy(np.int32), edges["dst_at"].to_numpy(np.int32), edges["p"].to_numpy(float)]
    return pd.DataFrame({"cell": points["cell"].iloc[:1].to_numpy(), **{c: [x.tobytes()] for c, x in zip(("src", "dst", "p"), packed, strict=True)}})


def _pull(cells: pd.DataFrame, points: pd.DataFrame) -> pd.DataFrame:
    """For each point with edges in a cell: the sum of their strengths, and of strength times distance along x and y."""
    if cells.empty or points.empty:
        return pd.DataFrame({"id": [], "w": [], "px": [], "py": []})
    src, dst, p = (np.frombuffer(cells[c].iloc[0], kind) for c, kind in (("src", np.int32), ("dst", np.int32), ("p", float)))
    here, there = _side(points, 0), _side(points, 1)
    dx, dy = (here[c].to_numpy()[src] - there[c].to_numpy()[dst] for c in "xy")
    strength = p / (1 + dx * dx + dy * dy)
    sums = [np.bincount(src, weights, len(here)) for weights in (strength, strength * dx, strength * dy)]
    pulled = np.flatnonzero(np.bincount(src, minlength=len(here)))
    return pd.DataFrame({"id": here["id"].to_numpy()[pulled], **{c: x[pulled] for c, x in zip(("w", "px", "py"), sums, strict=True)}})


def block_count(n_edges: int, slots: int) -> int:
    """Blocks of points, the square root of the number of cells."""
    return max(1, math.ceil(math.sqrt(max(n_edges / EDGES_PER_CELL, min(3 * slots, n_edges / FEWEST_EDGES)))))


def map_neighbours(edges: DataFrame, start: DataFrame, steps: int = 25, momentum: float = 0.8) -> DataFrame:
    """(id, x, y) for each row of `start` (id, x, y), whose scale is free.

    edges: src, dst and p, the symmetric affinities, which sum to 1.
    """
    scale = start.agg(*(f(c) for c in ("x", "y") for f in (F.avg, F.stddev_pop))).first()
    scaled = [((F.col(c) - (scale[2 * i] or 0.0)) / (scale[2 * i + 1] or 1.0)).alias(c) for i, c in enumerate("xy")]
    points = materialize(start.select(F.col("id").cast("long"), *scaled, F.lit(0.0).alias("vx"), F.lit(0.0).alias("vy")), "map-points")
    edges = edges.select(F.col("src").cast("long"), F.col("dst").cast("long"), "p").dropna()
    edges = materialize(edges, "map-edges")
    blocks = block_count(edges.count(), start.sparkSession.sparkContext.defaultParallelism)
    dealt = edges.withColumn("cell", _block_of("src", blocks) * blocks + _block_of("dst", blocks))
    packed = dealt.groupBy("cell").cogroup(_in_cells(points.select("id"), blocks).groupBy("cell")).applyInPandas(_pack, "cell int, src binary, dst binary, p binary")
    # in the parts that points are dealt into, so that no step moves edges
    cells = materialize(packed, "map-cells").repartition(blocks * blocks, "cell").persist()
    cells.count()  # only a filled cache tells that it is dealt by cell
    for _ in range(0 if points.isEmpty() else steps):
        points = materialize(_step(points, cells, blocks, momentum), "map-points")
    cells.unpersist()
    return points.select("id", "x", "y")


def _step(points: DataFrame, cells: DataFrame, blocks: int, momentum: float) -> DataFrame:
    table, centre, width, total = _grid(points)
    occupied = table[table[:, 0] > 0]

    @F.pandas_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in "xy"]))
    def push(x: pd.Series, y: pd.Series) -> pd.DataFrame:
        at = np.column_stack([x, y])
        out = np.zeros((len(x), 2))
        for i in range(0, len(at), 64):  # few enough rows to stay in the processor's cache
            dx, dy = (at[i : i + 64, c, None] - occupied[:, c + 1] for c in (0, 1))
            weight = occupied[:, 0] / (1 + dx * dx + dy * dy) ** 2
            out[i : i + 64] = np.column_stack([np.einsum("ij,ij->i", weight, d) for d in (dx, dy)])
        # a point doesn't push itself: its own cell counts without it
        cell = (_cell(at[:, 0], centre[0], width[0]) * GRID + _cell(at[:, 1], centre[1], width[1])).astype(int)
        n, middle = table[cell, 0][:, None], table[cell, 1:]
        others = np.where(n > 1, (n * middle - at) / np.maximum(n - 1, 1), at)
        pushed = lambda n, to: n * (at - to) / (1 + ((at - to) ** 2).sum(axis=1, keepdims=True)) ** 2
        out += pushed(n - 1, others) - pushed(n, middle)
        return pd.DataFrame(out / max(total, 1e-9), columns=["x", "y"])

    found = cells.groupBy("cell").cogroup(_in_cells(points.select("id", "x", "y"), blocks).groupBy("cell")).applyInPandas(_pull, "id long, w double, px double, py double")
    pulls = found.groupBy("id").agg(*(F.sum(c).alias(f"_{c}") for c in ("w", "px", "py")))
    moved = spread(points.join(pulls, "id", "left"), as_many_as=points).withColumn("_push", push("x", "y"))
    speed = lambda c: F.coalesce(momentum * F.col(f"v{c}") - (F.col(f"_p{c}") - F.col(f"_push.{c}")) / F.col("_w"), F.lit(0.0))
    moved = moved.withColumns({"_vx": speed("x"), "_vy": speed("y")})
    place = [F.round(F.col(c) + F.col(f"_v{c}"), DIGITS).alias(c) for c in "xy"]
    return moved.select("id", *place, *(F.round(f"_v{c}", DIGITS).alias(f"v{c}") for c in "xy"))
