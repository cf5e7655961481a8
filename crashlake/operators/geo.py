"""Map positions: bounding-box filter and grid cells."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.columns import grid_snap


def in_box(lat: str, lon: str, box: Mapping[str, tuple[float, float]]) -> Column:
    """Inclusive box test on unrounded coordinates; NULL coordinates are outside."""
    (lat_lo, lat_hi), (lon_lo, lon_hi) = box["lat"], box["lon"]
    return (F.coalesce(F.col(lat).between(lat_lo, lat_hi) & F.col(lon).between(lon_lo, lon_hi),
                       F.lit(False)))


def within_bbox(df: DataFrame, lat: str, lon: str, box: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Keep rows inside the box; the filter is simple enough to be pushed into the scan."""
    return df.where(in_box(lat, lon, box))


def grid_counts(df: DataFrame, lat: str, lon: str, keys: Sequence[str],
                aggs: Sequence[Column], digits: int = 1, min_count: int | None = None,
                count_col: str = "n") -> DataFrame:
    """Aggregate rows per grid cell (coordinates rounded to ``digits``) and extra ``keys``.

    The rounded coordinates keep the names ``lat`` and ``lon``.  ``min_count`` drops groups
    with fewer rows, judged at this grain (a cell split over two keys may vanish).
    """
    cells = df.select(*keys, grid_snap(lat, digits).alias(lat), grid_snap(lon, digits).alias(lon),
                      *[c for c in df.columns if c not in (lat, lon, *keys)])
    out = cells.groupBy(*keys, lat, lon).agg(F.count(F.lit(1)).alias(count_col), *aggs)
    if min_count is not None:
        out = out.where(F.col(count_col) >= min_count)
    return out
