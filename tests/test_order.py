"""Row order of the queries whose order is part of their meaning."""

from __future__ import annotations

from crashlake import jobs

DAYS = ["So", "Sa", "Fr", "Do", "Mi", "Di", "Mo"]


def _pos(day):
    return DAYS.index(day) if day in DAYS else len(DAYS)


def test_heatmap_order(spark, odd_tables):
    rows = jobs.weekday_hour_heatmap(spark, odd_tables).collect()
    keys = [(_pos(r["wochentag_kuerzel"]), -1 if r["stunde"] is None else r["stunde"]) for r in rows]
    assert keys == sorted(keys)


def test_rates_highest_first_ties_by_name(spark, odd_tables):
    rows = jobs.state_rate_per_100k(spark, odd_tables).collect()
    keys = [(-r["unfaelle_je_100k"], r["bundesland"]) for r in rows]
    assert keys == sorted(keys)
    modes = jobs.involvements_by_mode(spark, odd_tables).collect()
    assert [-r["beteiligungen"] for r in modes] == sorted(-r["beteiligungen"] for r in modes)
    fatal = jobs.fatality_rate_by_mode(spark, odd_tables).collect()
    assert [-r[1] for r in fatal] == sorted(-r[1] for r in fatal)


def test_year_order_null_first(spark, odd_tables):
    for job, col in [(jobs.check_rows_per_year, "UJAHR"), (jobs.check_schema_drift, "UJAHR"),
                     (jobs.check_key_unique_by_year, "jahr"), (jobs.check_code_frequency, "UTYP1")]:
        values = [r[col] for r in job(spark, odd_tables).collect()]
        assert values[0] is None and values[1:] == sorted(values[1:])
