"""Full refresh: rebuild every layer in order and report each layer's row count.

Every layer is written with overwrite, and each is built from the stored layer before it,
so a rerun (also after a stop midway) ends in the same tables.  Generated keys are derived
from row content and therefore survive a rerun unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.plans import dashboard, datasets
from crashlake.plans.ingest import load_bronze
from crashlake.plans.silver import build_bridge, build_silver, write_bridge, write_silver
from crashlake.sources.tables import load_table, name_table, publish_view, save_table

LAYERS = ["bronze", "silver", "beteiligte", "einwohner", "ds_unfaelle", "ds_verkehrsmittel",
          "ds_karte", "ds_bundesland"]

#: Each dashboard tile and the dataset that answers it.
TILES = {
    dashboard.weekday_hour_heatmap: "ds_unfaelle", dashboard.yearly_trend: "ds_unfaelle",
    dashboard.total_accidents: "ds_unfaelle", dashboard.total_fatal_accidents: "ds_unfaelle",
    dashboard.fatality_rate: "ds_unfaelle", dashboard.state_rate_per_100k: "ds_bundesland",
    dashboard.involvements_by_mode: "ds_verkehrsmittel", dashboard.fatality_rate_by_mode: "ds_verkehrsmittel",
    dashboard.accident_types_by_mode: "ds_verkehrsmittel",
}


def full_refresh(spark: SparkSession, export_folder: str, population: DataFrame,
                 target: str) -> DataFrame:
    """Rebuild bronze, silver, bridge, population and the four datasets below ``target``.

    The datasets are stored as tables and published as views of the same name.  Returns
    (layer, zeilen) computed from the stored tables.
    """
    stored: dict[str, DataFrame] = {}
    stored["bronze"] = load_bronze(spark, export_folder, f"{target}/bronze")
    stored["silver"] = write_silver(build_silver(stored["bronze"]), f"{target}/silver")
    stored["beteiligte"] = write_bridge(build_bridge(stored["silver"]), f"{target}/beteiligte")
    stored["einwohner"] = save_table(population.select("bundesland", "einwohner"), f"{target}/einwohner")
    builds = {
        "ds_unfaelle": datasets.dataset_accidents(stored["silver"]),
        "ds_verkehrsmittel": datasets.dataset_modes(stored["beteiligte"]),
        "ds_karte": datasets.dataset_geo_grid(stored["silver"]),
        "ds_bundesland": datasets.dataset_states(stored["silver"], stored["einwohner"]),
    }
    for name, df in builds.items():
        stored[name] = publish_view(save_table(df, f"{target}/{name}"), name)
    counts = None
    for layer in LAYERS:
        part = stored[layer].agg(F.lit(layer).alias("layer"), F.count(F.lit(1)).alias("zeilen"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def answer_tiles(stored: Mapping[str, DataFrame]) -> DataFrame:
    """All dashboard tiles from the datasets, in long form: the tile's name (``kachel``), up to two
    columns that it groups by, as text, and its measure (``wert``)."""
    def long_form(tile: DataFrame, name: str) -> DataFrame:
        *keys, measure = tile.columns
        texts = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
        return tile.select(F.lit(name).alias("kachel"), texts[0].alias("merkmal_1"), texts[1].alias("merkmal_2"),
                           F.col(measure).cast("double").alias("wert"))

    return reduce(DataFrame.unionByName, [long_form(tile(stored[ds]), tile.__name__) for tile, ds in TILES.items()])


def refresh_dashboard(spark: SparkSession, export_folder: str, population: DataFrame, target: str,
                      database: str = "default") -> DataFrame:
    """Rebuild all layers, enter them in the catalog under lasting names, and answer every tile.

    The tables are named ``<database>.<layer>``; with a shared catalog, later sessions find them.
    The tiles read the stored datasets only, never the raw records."""
    full_refresh(spark, export_folder, population, target)
    by_year = {"silver": ["jahr"], "beteiligte": ["jahr"]}
    named = {layer: name_table(load_table(spark, f"{target}/{layer}"), f"{database}.{layer}", f"{target}/{layer}",
                               by_year.get(layer, ())) for layer in LAYERS}
    return answer_tiles(named)
