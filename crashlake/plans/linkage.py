"""Following preliminary accident records to their final versions without the official id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.linkage import link_records
from crashlake.plans import codebook as cb
from crashlake.plans.deliveries import is_header_line
from crashlake.sources.tables import stage

#: Values that are corrected together.  The official id and row numbers are none of them.
GROUPS = {
    "position": ["XGCSWGS84", "YGCSWGS84"],
    "district": ["ULAND", "UREGBEZ", "UKREIS", "UGEMEINDE"],
    "date": ["UJAHR", "UMONAT", "UWOCHENTAG"],
    "hour": ["USTUNDE", "ULICHTVERH"],
    "severity": ["UKATEGORIE"],
    "kind": ["UART", "UTYP1", "STRZUSTAND", "IstStrassenzustand"],
    "modes": ["IstRad", "IstPKW", "IstFuss", "IstKrad", "IstGkfz", "IstSonstige"],
}
SHOWN = ["UIDENTSTLAE", "USTUNDE", "UKATEGORIE", "XGCSWGS84", "YGCSWGS84"]


def _records(bronze: DataFrame, file: str) -> DataFrame:
    """The file's distinct records, numbered and stored."""
    rows = bronze.where((F.col("quelldatei") == file) & ~is_header_line()).distinct()
    return stage(stage(rows, "delivery_records").withColumn("id", F.monotonically_increasing_id()), "numbered_records")


def link_deliveries(bronze: DataFrame, preliminary: str = cb.PRELIMINARY_FILE, final: str = cb.FINAL_FILE) -> DataFrame:
    """Each preliminary record that is found again in the final delivery, with values of both.

    The official id never decides a link, so records without one are followed too."""
    sides = {"vorab": _records(bronze, preliminary), "final": _records(bronze, final)}
    links = link_records(sides["vorab"], sides["final"], GROUPS)
    for key, (name, rows) in zip(("left_id", "right_id"), sides.items()):
        links = links.join(rows.select(F.col("id").alias(key), *[F.col(c).alias(f"{c}_{name}") for c in SHOWN]), key)
    return links.select(*[f"{c}_{name}" for c in SHOWN for name in sides])


def link_quality(bronze: DataFrame, links: DataFrame, preliminary: str = cb.PRELIMINARY_FILE,
                 final: str = cb.FINAL_FILE) -> DataFrame:
    """One row with ``trefferquote``, the share of ids held by one record of each delivery whose records
    are linked, and ``genauigkeit``, the share of links between equal ids where both records have one.

    The ids were hidden from the linkage, so they measure it."""
    rows = bronze.where(F.col("quelldatei").isin(preliminary, final) & ~is_header_line() & F.col("UIDENTSTLAE").isNotNull()).distinct()
    is_first = F.col("quelldatei") == preliminary
    single = rows.groupBy("UIDENTSTLAE").agg(F.count_if(is_first).alias("a"), F.count_if(~is_first).alias("b")).where("a = 1 and b = 1")
    known = links.where("UIDENTSTLAE_vorab is not null and UIDENTSTLAE_final is not null")
    right = known.where("UIDENTSTLAE_vorab = UIDENTSTLAE_final")
    found = single.join(right, F.col("UIDENTSTLAE") == F.col("UIDENTSTLAE_vorab"), "left")
    precision = known.agg(F.avg((F.col("UIDENTSTLAE_vorab") == F.col("UIDENTSTLAE_final")).cast("int"))).scalar()
    return found.agg(F.avg(F.col("UIDENTSTLAE_vorab").isNotNull().cast("int")).alias("trefferquote")).withColumn("genauigkeit", precision)
