"""The history of records: any past moment can be read back, however the deliveries were added."""

from __future__ import annotations

import datetime as dt

from crashlake.plans.history import records_at, update_history
from tests.conftest import as_rows
from tests.rows import raw_rows

DAYS = [dt.datetime(2024, 1, day) for day in (1, 2, 3, 4)]
# Made-up deliveries of two years: accident numbers and severities; the first 2024 record leaves and returns.
DELIVERIES = {("unfaelle_2024.csv", DAYS[0]): [(1, 3), (2, 3), (2, 3)], ("unfaelle_2024_b.csv", DAYS[1]): [(2, 1), (3, None)],
              ("unfaelle_2024.csv", DAYS[2]): [(1, 3), (2, 1), (3, None)], ("unfaelle_2023.csv", DAYS[3]): [(9, 2)],
              ("unfaelle.csv", DAYS[0]): [(7, 2)]}


def _rows(spark, keys):
    header = {"XGCSWGS84": "XGCSWGS84", "quelldatei": "unfaelle_2024.csv", "datei_zeit": DAYS[0]}
    return raw_rows(spark, [header] + [{"OBJECTID": i, "UKATEGORIE": kind, "quelldatei": name, "datei_zeit": time}
                                       for name, time in keys for i, kind in DELIVERIES[name, time]])


def _periods(history):
    return sorted(map(tuple, history.select("lieferjahr", "OBJECTID", "UKATEGORIE", "gueltig_ab", "gueltig_bis").collect()), key=repr)


def test_periods_and_past_moments(spark, scratch):
    a, b, c, d = DAYS
    history = update_history(_rows(spark, DELIVERIES), f"{scratch}/history")
    assert _periods(history) == sorted([
        (2024, 1, 3, a, b), (2024, 1, 3, c, None), (2024, 2, 3, a, b), (2024, 2, 1, b, None), (2024, 3, None, b, None),
        (2023, 9, 2, d, None), (None, 7, 2, a, None)], key=repr)
    assert sorted(r["OBJECTID"] for r in records_at(history, b).collect()) == [2, 3, 7]


def test_deliveries_added_one_by_one_late_and_again(spark, scratch):
    want = as_rows(update_history(_rows(spark, DELIVERIES), f"{scratch}/whole").collect())
    keys = list(DELIVERIES)
    for part in ([keys[0], keys[4]], [keys[2]], [keys[1], keys[3]], [keys[0]]):  # the second delivery arrives late
        history = update_history(_rows(spark, part), f"{scratch}/parts")
    assert as_rows(history.collect()) == want
