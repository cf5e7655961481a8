"""Build small raw-record frames for tests; every column not given is NULL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crashlake.plans import codebook as cb

RAW_SCHEMA = (
    "OBJECTID bigint, OID_ bigint, UIDENTSTLAE string, ULAND int, UREGBEZ int, UKREIS int, "
    "UGEMEINDE int, UJAHR int, UMONAT int, USTUNDE int, UWOCHENTAG int, UKATEGORIE int, UART int, "
    "UTYP1 int, ULICHTVERH int, STRZUSTAND int, IstStrassenzustand int, IstRad int, IstPKW int, "
    "IstFuss int, IstKrad int, IstGkfz int, IstSonstige int, XGCSWGS84 string, YGCSWGS84 string, "
    "_rescued_data string, quelldatei string, datei_zeit timestamp"
)
COLUMNS = [c.strip().split(" ")[0] for c in RAW_SCHEMA.split(",")]

# A made-up accident record; tests override single fields.
BASE = {"ULAND": 9, "UREGBEZ": 1, "UKREIS": 62, "UJAHR": 2022, "UMONAT": 5, "USTUNDE": 12,
        "UWOCHENTAG": 3, "UKATEGORIE": 3, "UART": 1, "UTYP1": 1, "ULICHTVERH": 0,
        "IstStrassenzustand": 0, "IstRad": 0, "IstPKW": 1, "IstFuss": 0, "IstKrad": 0, "IstGkfz": 0,
        "IstSonstige": 0, "XGCSWGS84": "11,5", "YGCSWGS84": "48,1", "quelldatei": "unfaelle_2022.csv",
        "datei_zeit": dt.datetime(2023, 7, 1, 6, 30)}


def raw_rows(spark: SparkSession, rows: list[dict], base: bool = True) -> DataFrame:
    full = [{**(BASE if base else {}), **r} for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in full], RAW_SCHEMA)


# Residents made up for the tests, one number for every state.
RESIDENTS = {state: 1_000_000 + 100_000 * code for code, state in cb.STATES.items()}
