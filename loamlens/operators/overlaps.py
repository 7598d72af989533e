"""Districts whose boundaries cover the same ground.

Boxes around the boundaries find the pairs that can overlap; the areas of a pair are then
measured exactly. A horizontal line through every corner and crossing cuts the plane into
strips in which no edges cross, so that each strip consists of trapezoids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _edges(district: int, geom) -> tuple[np.ndarray, list[tuple[int, int, bool]]]:
    """Edges (x, y, x, y, ring) of a boundary from low to high, and each ring's district,
    polygon and whether it is a hole."""
    edges, rings = [], []
    for number, polygon in enumerate(geom):
        for place, ring in enumerate(polygon):
            points = np.stack(list(ring)).astype(float)
            edges.append(np.column_stack([points[:-1], points[1:], np.full(len(points) - 1, len(rings))]))
            rings.append((district, number, place > 0))
    found = np.concatenate(edges)
    found = found[found[:, 1] != found[:, 3]]
    down = found[:, 1] > found[:, 3]
    found[down, :4] = found[down][:, [2, 3, 0, 1]]
    return found, rings


def _crossings(edges: np.ndarray) -> np.ndarray:
    """Heights at which two edges cross."""
    x, y, dx, dy = edges[:, 0], edges[:, 1], edges[:, 2] - edges[:, 0], edges[:, 3] - edges[:, 1]
    heights = []
    for i in range(len(edges) - 1):
        rest = slice(i + 1, None)
        across = dx[i] * dy[rest] - dy[i] * dx[rest]
        across = np.where(across == 0, np.nan, across)
        own = ((x[rest] - x[i]) * dy[rest] - (y[rest] - y[i]) * dx[rest]) / across
        other = ((x[rest] - x[i]) * dy[i] - (y[rest] - y[i]) * dx[i]) / across
        heights.append(y[i] + own[(own > 0) & (own < 1) & (other > 0) & (other < 1)] * dy[i])
    return np.concatenate(heights) if heights else np.zeros(0)


def covered_areas(a, b) -> tuple[float, float, float]:
    """Area of boundary ``a``, of ``b``, and of the ground they share, in squared units of the
    coordinates. Ground counts once however many polygons of a boundary cover it."""
    (edges, rings), (more, others) = _edges(0, a), _edges(1, b)
    more[:, 4] += len(rings)
    edges, rings = np.concatenate([edges, more]), rings + others
    x, low, dx, high, ring = edges[:, 0], edges[:, 1], edges[:, 2] - edges[:, 0], edges[:, 3], edges[:, 4].astype(int)
    cuts = np.unique(np.concatenate([low, high, _crossings(edges)]))
    areas = np.zeros(3)
    for bottom, top in zip(cuts[:-1], cuts[1:]):
        middle = (bottom + top) / 2
        here = np.flatnonzero((low < middle) & (high > middle))
        if not len(here):
            continue
        at = x[here] + (middle - low[here]) / (high[here] - low[here]) * dx[here]
        order = np.argsort(at, kind="stable")
        # Right of an edge, the inside of its ring turns into the outside or back.
        inside = np.cumsum(ring[here][order][:, None] == np.arange(len(rings)), axis=0)[:-1] % 2 == 1
        polygons: dict[tuple[int, int], np.ndarray] = {}
        for number, (district, polygon, hole) in enumerate(rings):
            own = inside[:, number]
            polygons[district, polygon] = polygons[district, polygon] & ~own if hole else own
        covered = np.zeros((2, len(inside)), bool)
        for (district, _), own in polygons.items():
            covered[district] |= own
        areas += np.vstack([covered, covered[0] & covered[1]]) @ np.diff(at[order]) * (top - bottom)
    return tuple(areas.tolist())


def _shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        shares = []
        for a, b in zip(batch["geom_a"], batch["geom_b"]):
            own, other, both = covered_areas(a, b)
            # Rounding hides the last digits, in which equal areas can differ.
            shares.append(round(both / min(own, other), 12) if min(own, other) > 0 else 0.0)
        yield batch[["district_a", "district_b"]].assign(share=np.array(shares, float))


def near_boxes(boxes: DataFrame) -> DataFrame:
    """Pairs (district_a below district_b) of overlapping boxes: district_id, west, east,
    south and north.

    A box lies in at most four cells of a grid that is no finer than the box. Each box is looked
    up in its own grid and the coarser ones, so large and small boxes meet without being cut up.
    """
    size = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    boxes = boxes.withColumn("size", size).where((F.col("size") > 0) & (F.col("size") < float("inf")))
    boxes = boxes.withColumn("grid", F.ceil(F.log2("size")).cast("int")).drop("size")
    coarsest = boxes.agg(F.max("grid")).first()[0] or 0

    def in_cells(frame: DataFrame) -> DataFrame:
        for column, (least, most) in {"column": ("west", "east"), "row": ("south", "north")}.items():
            first, last = (F.floor(F.col(side) / F.pow(F.lit(2.0), "grid")) for side in (least, most))
            frame = frame.withColumn(column, F.explode(F.sequence(first, last)))
        return frame

    own = in_cells(boxes)
    looked_up = in_cells(boxes.withColumn("grid", F.explode(F.sequence("grid", F.greatest("grid", F.lit(coarsest))))))
    looked_up = looked_up.select("grid", "column", "row", *[F.col(c).alias(f"_{c}") for c in ("district_id", "west", "east", "south", "north")])
    meet = own.join(looked_up, ["grid", "column", "row"]).where(
        "district_id <> _district_id and west < _east and _west < east and south < _north and _south < north"
    )
    return meet.select(
        F.least("district_id", "_district_id").alias("district_a"), F.greatest("district_id", "_district_id").alias("district_b")
    ).distinct()


def boundary_overlaps(boundaries: DataFrame, min_share: float) -> DataFrame:
    """Pairs of districts that share at least ``min_share`` of the smaller one's ground.

    ``boundaries`` holds district_id and geom. Coordinates are taken as a plane. Common borders
    and districts that fill another's hole share nothing.
    """
    points = F.flatten(F.flatten("geom"))
    x, y = F.transform(points, lambda p: p[0]), F.transform(points, lambda p: p[1])
    sides = {"west": F.array_min(x), "east": F.array_max(x), "south": F.array_min(y), "north": F.array_max(y)}
    pairs = near_boxes(boundaries.select("district_id", *[c.alias(name) for name, c in sides.items()]))
    shapes = boundaries.select("district_id", "geom")
    pairs = pairs.join(shapes.toDF("district_a", "geom_a"), "district_a").join(shapes.toDF("district_b", "geom_b"), "district_b")
    kind = shapes.schema["district_id"].dataType.simpleString()
    shares = pairs.mapInPandas(_shares, f"district_a {kind}, district_b {kind}, share double")
    return shares.where(F.col("share") >= min_share)
