"""Map work: Web Mercator projection, line-drawing vertices and route rasterisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0


def _valid(lat: Column, lon: Column) -> Column:
    return (lat > -90) & (lat < 90) & (lon >= -180) & (lon <= 180)


def mercator_x(lat: Column, lon: Column) -> Column:
    return F.when(_valid(lat, lon), F.lit(EARTH_RADIUS_M) * F.radians(lon))


def mercator_y(lat: Column, lon: Column) -> Column:
    s = F.sin(F.radians(lat))
    return F.when(_valid(lat, lon), F.lit(EARTH_RADIUS_M / 2.0) * F.log((F.lit(1.0) + s) / (F.lit(1.0) - s)))


def path_vertices(df: DataFrame, key: str, ax: str, ay: str, bx: str, by: str) -> DataFrame:
    """Three rows per segment: start point, end point, then a separator with NULL coordinates."""
    pts = F.array(
        F.struct(F.col(ax).alias("x"), F.col(ay).alias("y")),
        F.struct(F.col(bx).alias("x"), F.col(by).alias("y")),
        F.struct(F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y")),
    )
    out = df.select(key, F.posexplode(pts).alias("vertex", "p"))
    return out.select(key, F.col("vertex").cast("int"), F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def rasterize(
    segments: DataFrame, ax: str, ay: str, bx: str, by: str, width: int, height: int,
    x_range: tuple[float, float], y_range: tuple[float, float],
) -> DataFrame:
    """(px, py, count): how many segments cross each pixel of a width x height grid over the given ranges.

    Equal segments are counted once and weighted; each distinct segment is
    sampled at one point per pixel step along its longer axis.
    """
    x0, x1 = x_range
    y0, y1 = y_range
    sx = (width - 1) / (x1 - x0) if x1 > x0 else 0.0
    sy = (height - 1) / (y1 - y0) if y1 > y0 else 0.0
    weighted = segments.groupBy(ax, ay, bx, by).agg(F.count(F.lit(1)).alias("_w"))
    pa_x = (F.col(ax) - x0) * sx
    pa_y = (F.col(ay) - y0) * sy
    pb_x = (F.col(bx) - x0) * sx
    pb_y = (F.col(by) - y0) * sy
    steps = F.greatest(F.ceil(F.greatest(F.abs(pb_x - pa_x), F.abs(pb_y - pa_y))), F.lit(1)).cast("int")
    pts = weighted.select(pa_x.alias("_ax"), pa_y.alias("_ay"), pb_x.alias("_bx"), pb_y.alias("_by"), "_w", steps.alias("_n"))
    pts = pts.withColumn("_seg", F.xxhash64("_ax", "_ay", "_bx", "_by"))
    sampled = pts.select("_seg", "_w", F.explode(
        F.transform(F.sequence(F.lit(0), F.col("_n")), lambda i: F.struct(
            F.round(F.col("_ax") + (F.col("_bx") - F.col("_ax")) * i / F.col("_n")).cast("int").alias("px"),
            F.round(F.col("_ay") + (F.col("_by") - F.col("_ay")) * i / F.col("_n")).cast("int").alias("py"),
        ))
    ).alias("p"))
    inside = sampled.where(F.col("p.px").between(0, width - 1) & F.col("p.py").between(0, height - 1))
    per_segment = inside.select("_seg", "_w", "p.px", "p.py").distinct()
    return per_segment.groupBy("px", "py").agg(F.sum("_w").alias("count"))


def equalize(grid: DataFrame, count: str = "count", levels: int = 256) -> DataFrame:
    """Histogram-equalised intensity 0..levels-1 of the lit pixels (the grid has at most width x height rows)."""
    w = Window.orderBy(count)
    return grid.withColumn("intensity", F.floor(F.cume_dist().over(w) * (levels - 1)).cast("int"))
