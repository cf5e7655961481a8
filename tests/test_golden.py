"""A hand-checked run: six records in three header layouts, written as Latin-1 export files."""

from __future__ import annotations

import os

import pytest

from crashlake.plans import  datasets
from tests.rows import RESIDENTS

# Six made-up records, checked by hand.
Y2019 = """OBJECTID;ULAND;UREGBEZ;UKREIS;UJAHR;UMONAT;USTUNDE;UWOCHENTAG;UKATEGORIE;UART;UTYP1;ULICHTVERH;IstRad;IstPKW;IstFuss;IstKrad;IstGkfz;IstSonstige;XGCSWGS84;YGCSWGS84;STRZUSTAND
1;01;0;02;2019;01;05;1;1;5;3;2;1;0;0;0;1;0;10,1349;54,3233;2
2;09;1;62;2019;06;06;2;3;2;6;0;0;1;0;0;0;0;11,5755;48,1374;0
"""
Y2022 = """OID_;UIDENTSTLAE;ULAND;UREGBEZ;UKREIS;UJAHR;UMONAT;USTUNDE;UWOCHENTAG;UKATEGORIE;UART;UTYP1;ULICHTVERH;IstStrassenzustand;IstRad;IstPKW;IstFuss;IstKrad;IstGkfz;IstSonstige;XGCSWGS84;YGCSWGS84
1;0922000000000000001;09;1;62;2022;03;16;7;2;6;4;1;1;0;1;1;0;0;0;11,55;48,25
2;1622000000000000002;16;0;51;2022;08;23;4;3;8;1;2;0;0;0;0;1;0;0;0,0;0,0
"""
Y2025 = """UIDENTSTLAE;ULAND;UREGBEZ;UKREIS;UJAHR;UMONAT;USTUNDE;UWOCHENTAG;UKATEGORIE;UART;UTYP1;ULICHTVERH;IstStrassenzustand;IstRad;IstPKW;IstFuss;IstKrad;IstGkfz;IstSonstige;XGCSWGS84;YGCSWGS84
0825000000000000001;08;1;11;2025;11;10;6;1;5;2;0;1;1;1;0;0;0;0;9,1829;48,7758
;01;0;02;2025;12;19;3;3;0;7;2;0;0;0;0;0;0;0;10,1349;54,3233
"""


def test_full_refresh_is_rerunnable(spark, tmp_path_factory):
    from crashlake.plans.refresh import full_refresh
    from crashlake.sources.tables import load_table

    folder = str(tmp_path_factory.mktemp("refresh_in"))
    for name, text in [("y2019.csv", Y2019), ("y2022.csv", Y2022), ("y2025.csv", Y2025)]:
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(text.encode("iso-8859-1"))
    target = str(tmp_path_factory.mktemp("refresh_out"))
    population = datasets.population_table(spark, RESIDENTS)
    first = {r["layer"]: r["zeilen"] for r in full_refresh(spark, folder, population, target).collect()}
    assert first == {"bronze": 6, "silver": 6, "beteiligte": 8, "einwohner": 16, "ds_unfaelle": 6,
                     "ds_verkehrsmittel": 8, "ds_karte": 0, "ds_bundesland": 6}
    silver_rows = sorted(map(tuple, load_table(spark, f"{target}/silver").collect()), key=repr)
    # a run stopped midway: the silver layer holds only part of its rows
    partial = load_table(spark, f"{target}/silver").limit(2)
    partial.write.mode("overwrite").partitionBy("jahr").parquet(f"{target}/silver_partial")
    spark.read.parquet(f"{target}/silver_partial").write.mode("overwrite").partitionBy("jahr").parquet(
        f"{target}/silver")
    again = {r["layer"]: r["zeilen"] for r in full_refresh(spark, folder, population, target).collect()}
    assert again == first
    assert sorted(map(tuple, load_table(spark, f"{target}/silver").collect()), key=repr) == silver_rows
