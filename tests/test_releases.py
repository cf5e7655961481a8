"""Releases: what readers find while deliveries are checked, published, turned down or interrupted."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from crashlake.plans import releases
from crashlake.plans.datasets import dataset_accidents, dataset_geo_grid, dataset_modes, dataset_states
from crashlake.plans.releases import release_deliveries
from crashlake.sources.releases import Releases


@pytest.fixture(scope="module")
def tables(spark, small_tables):
    return [spark.read.parquet(f"{small_tables}/{name}.parquet") for name in ("unfall_roh", "einwohner_land")]


@pytest.fixture()
def database(spark):
    name = f"freigaben_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def files(bronze, *years):
    return bronze.where(F.col("quelldatei").isin([f"unfaelle_{y}.csv" for y in years]))


def test_a_corrected_delivery_replaces_its_year(spark, tables, scratch, database):
    bronze, population = tables
    old = files(bronze, 2021)
    new = old.limit(old.count() - 5).withColumns({"quelldatei": F.lit("unfaelle_2021_neu.csv"), "datei_zeit": F.expr("datei_zeit + interval 1 day")})
    rows = release_deliveries(old.unionByName(new), population, scratch, database).collect()
    assert sorted(r["release"] for r in rows) == [1, 2]
    assert {r[0] for r in spark.table(f"{database}.bronze").select("quelldatei").distinct().collect()} == {"unfaelle_2021_neu.csv"}
