"""Black spots: places where accidents cluster within street distance.

Accidents at the same position are added up first.  Positions are then grouped by square tiles of
some kilometres, each with the positions just outside it, so that a tile finds its core accidents and
joins them into spots on its own.  Only a row for each spot of a tile and the links along its edges
go on, and spots that continue in the next tile are put together at the end.

Within a tile, positions fall into cells so small that any two in a cell are near each other: a cell
with enough accidents needs no distances, and the core accidents of a cell always belong together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.operators.components import connected_components
from crashlake.operators.geo import within_bbox
from crashlake.plans import codebook as cb
from crashlake.plans.deliveries import distinct_accidents
from crashlake.plans.silver import build_silver
from crashlake.sources.tables import stage

EARTH_M = 6_371_000.0


#: Cells along each side of a tile.
TILE = 64
#: Pairs of positions that are compared at a time, and positions whose neighbours are looked up at a time.
PAIRS, PLACES = 1 << 20, 1 << 15
#: Positions of two cells that are compared first, as most cells that belong together show it by these.
FIRST = 8
FOUND = "spot long, other long, core boolean, lat double, lon double, unfaelle long, toedliche long, schwer long"


def _cell(row: Column, column: Column) -> Column:
    return F.shiftleft(row.cast("long"), 32) + column.cast("long")


def _near(lat: np.ndarray, lon: np.ndarray, metres: float, places: np.ndarray, first: np.ndarray,
          n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which of ``places`` are near which positions, by great-circle distance on a sphere: each is compared
    with the ``n`` positions from ``first`` on.  Yields numbers in ``places`` with both positions."""
    upto = np.cumsum(n)
    cuts = np.searchsorted(upto, np.arange(PAIRS, upto[-1] if len(n) else 0, PAIRS))
    for part in np.split(np.arange(len(n)), np.unique(cuts)):
        which = np.repeat(part, n[part])
        ends = np.cumsum(n[part])
        b = np.arange(len(which)) - np.repeat(ends - n[part], n[part]) + first[which]
        a = places[which]
        half_lat, half_lon = np.sin(np.radians(lat[b] - lat[a]) / 2), np.sin(np.radians(lon[b] - lon[a]) / 2)
        h = half_lat * half_lat + np.cos(np.radians(lat[a])) * np.cos(np.radians(lat[b])) * half_lon * half_lon
        near = np.arcsin(np.sqrt(np.minimum(h, 1.0))) * (2 * EARTH_M) <= metres
        yield which[near], a[near], b[near]


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, the lowest member of everything's group, after the groups of each ``a`` and ``b`` are joined."""
    while (root[a] != root[b]).any():
        lowest = np.minimum(root[a], root[b])
        for end in (root[a], root[b]):
            np.minimum.at(root, end, lowest)
        while (root[root] != root).any():
            root = root[root]
    return root


def tile_spots(places: pa.Table, side: float, width: float, metres: float, least: int) -> pa.Table:
    """The black spots of a tile, from its positions and those within twice ``metres`` around it.

    Returns one row for each spot, with the sums over its core accidents in the tile, one for each
    accident that is near a spot without being a core accident, and links (with ``other``) between
    spots and the cells by which neighbouring tiles know them."""
    lat, lon, inside = (places[c].to_numpy() for c in ("lat", "lon", "inside"))
    row, column = np.floor(lat / side).astype(np.int64), np.floor(lon / width).astype(np.int64)
    order = np.argsort((row << 32) + column, kind="stable")
    lat, lon, inside, row, column = (x[order] for x in (lat, lon, inside, row, column))
    counts = [places[c].to_numpy()[order] for c in ("unfaelle", "toedliche", "schwer")]
    cells, first, cell, size = np.unique((row << 32) + column, return_index=True, return_inverse=True, return_counts=True)

    # The cells that positions within ``metres`` can lie in, with a millimetre to spare for rounding.
    angle = (metres + 0.001) / EARTH_M
    rows = math.ceil(math.degrees(angle) / side)
    columns = math.ceil(math.degrees(math.asin(min(1.0, math.sin(angle) / math.cos(math.radians(np.abs(lat).max()))))) / width)
    steps = np.add.outer(np.arange(-rows, rows + 1) << 32, np.arange(-columns, columns + 1)).ravel()

    def beside(own: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers in the cells ``own`` with each neighbour they have at one of ``steps``."""
        wanted = np.add.outer(cells[own], steps)
        there = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
        held = np.nonzero(cells[there] == wanted)
        return held[0], there[held]

    # In a cell with few accidents each position counts what is near.
    core = (np.bincount(cell, counts[0]) >= least)[cell]
    near, pairs, asking = np.zeros(len(lat)), [], np.flatnonzero(~core)
    for start in range(0, len(asking), PLACES):
        some = asking[start:start + PLACES]
        held, there = beside(cell[some], steps)
        for _, a, b in _near(lat, lon, metres, some[held], first[there], size[there]):
            near += np.bincount(a, counts[0][b], len(near))
            few = near[a] < least
            pairs.append((a[few], b[few]))
    core |= near >= least

    # Core accidents in neighbouring cells are compared only until their cells are known to belong together.
    cores = np.flatnonzero(core)
    n_cores = np.bincount(cell[cores], minlength=len(cells))
    first_core, own = np.cumsum(n_cores) - n_cores, np.flatnonzero(n_cores)
    held, b = beside(own, steps[steps > 0])
    a = own[held]
    wanted = (inside[first[a]] | inside[first[b]]) & (n_cores[b] > 0)
    a, b, root = a[wanted], b[wanted], np.arange(len(cells))
    for most in (FIRST, len(lat)):
        n, others = np.minimum(n_cores[a], most), np.minimum(n_cores[b], most)
        pair = np.repeat(np.arange(len(a)), n)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n) + first_core[a[pair]]
        for which, _, _ in _near(lat[cores], lon[cores], metres, place, first_core[b[pair]], others[pair]):
            root = _joined(root, a[pair[which]], b[pair[which]])
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]

    home = np.flatnonzero(core & inside)
    spots, spot = np.unique(root[cell[home]], return_inverse=True)
    sums = [np.bincount(spot, c[home], len(spots)).astype(np.int64) for c in counts]
    southward = np.lexsort((lon[home], lat[home], spot))
    south = home[southward[np.searchsorted(spot[southward], np.arange(len(spots)))]]
    a, b = (np.concatenate([np.zeros(0, np.int64), *[p[i] for p in pairs]]) for i in (0, 1))
    touching = ~core[a] & inside[a] & core[b]
    edge, touched = np.unique(np.stack([a[touching], root[cell[b[touching]]]]), axis=1)
    at_edge = (np.minimum(row % TILE, TILE - 1 - row % TILE) < rows) | (np.minimum(column % TILE, TILE - 1 - column % TILE) < columns)
    shared = own[(at_edge | ~inside)[first[own]] & np.isin(root[own], spots) & (root[own] != own)]

    at = np.concatenate([south, edge])
    both = [np.concatenate([s, c[edge]]) for s, c in zip(sums, counts)]
    none = np.zeros(len(shared), bool)
    return pa.table({
        "spot": cells[np.concatenate([spots, touched, root[shared]])],
        "other": pa.array(np.concatenate([np.zeros(len(at), np.int64), cells[shared]]), mask=np.arange(len(at) + len(shared)) < len(at)),
        "core": np.concatenate([np.arange(len(at)) < len(spots), none]),
        **{name: np.concatenate([x, none.astype(x.dtype)]) for name, x in
           zip(("lat", "lon", "unfaelle", "toedliche", "schwer"), (lat[at], lon[at], *both))}})


def black_spots(current: DataFrame, metres: float = 100.0, least: int = 3,
                box: Mapping[str, tuple[float, float]] = cb.GERMANY_BOX) -> DataFrame:
    """One row for each black spot in the raw records ``current``, repeated records counted once.

    A core accident has at least ``least`` accidents within ``metres``, itself included.  Core
    accidents that a chain of near ones connects form a black spot, named by the position of its
    southernmost, then westernmost one.  It counts all accidents near one of its core accidents,
    so an accident between two black spots counts for both.  Positions outside ``box`` are left out.
    """
    severity, weight = F.col("unfallkategorie"), F.col("gewicht")
    accidents = within_bbox(build_silver(distinct_accidents(current), keyed=False, keep=["gewicht"]), "lat", "lon", box)
    # At the southern edge, where cells are widest, a cell's diagonal is 0.94 times ``metres``.
    side = math.degrees(0.66 * metres / EARTH_M)
    width = side / math.cos(math.radians(box["lat"][0]))
    places = accidents.groupBy("lat", "lon").agg(
        F.sum(weight).alias("unfaelle"),
        F.sum(F.when(severity == cb.SEVERITIES[1], weight).otherwise(0)).alias("toedliche"),
        F.sum(F.when(severity == cb.SEVERITIES[2], weight).otherwise(0)).alias("schwer"))

    # A tile gets what is near its accidents, and what decides whether those are core accidents.
    angle = 2 * (metres + 0.001) / EARTH_M
    far_lat, far_lon = math.degrees(angle), F.degrees(F.asin(math.sin(angle) / F.cos(F.radians("lat"))))

    def tile(degrees: Column, cell: float) -> Column:
        return F.floor(F.floor(degrees / cell) / TILE)

    lat, lon = F.col("lat"), F.col("lon")
    rows = F.sequence(tile(lat - far_lat, side), tile(lat + far_lat, side))
    columns = F.sequence(tile(lon - far_lon, width), tile(lon + far_lon, width))
    around = F.explode(F.flatten(F.transform(rows, lambda i: F.transform(columns, lambda j: _cell(i, j)))))
    dealt = places.withColumn("tile", around).withColumn("inside", F.col("tile") == _cell(tile(lat, side), tile(lon, width)))
    found = stage(dealt.groupBy("tile").applyInArrow(lambda t: tile_spots(t, side, width, metres, least), FOUND), "tile_spots")

    roots = connected_components(found.where("other is not null").select(F.col("spot").alias("a"), F.col("other").alias("b")))
    # An accident between two tiles' parts of a spot counts once.
    members = (found.where("other is null").join(roots.withColumnRenamed("vertex", "spot"), "spot", "left")
               .select(F.coalesce("root", "spot").alias("root"), "core", "lat", "lon", "unfaelle", "toedliche", "schwer").distinct())
    return (members.groupBy("root").agg(F.min(F.when(F.col("core"), F.struct("lat", "lon"))).alias("at"),
                                        *[F.sum(c).alias(c) for c in ("unfaelle", "toedliche", "schwer")])
            .select("at.lat", "at.lon", "unfaelle", "toedliche", "schwer")
            .orderBy(F.col("unfaelle").desc(), "lat", "lon"))
