"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds one Parquet dataset per table (``unfall_roh.parquet`` raw accident
records, ``einwohner_land.parquet`` population per state, ``export_zeilen.parquet`` raw
export lines).  Jobs that store tables write them below the session's shared folder
(``spark.checkpoint.dir``), in ``crashlake/<input folder name>-<digest>/<table>``, replacing earlier
versions; they return the stored table.  All other jobs return a lazy DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from crashlake.operators import dependencies
from crashlake.operators.joins import unmatched
from crashlake.plans import (adaptive_map, analysis, black_spots, checks, circumstances, clusters, dashboard, datasets,
                             deliveries, history, ingest, layout_changes, level_breaks, linkage, odds, releases, sketches,
                             yearbook)
from crashlake.plans.silver import build_bridge, build_silver, write_bridge, write_silver
from crashlake.session import shared_folder
from crashlake.sources.tables import publish_view, save_table


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def output_folder(spark: SparkSession, tables_dir: str) -> str:
    """Where the jobs store tables derived from ``tables_dir``: one folder per input folder,
    named after it plus a short digest of its full path, so two input folders with the same
    name never share stored state."""
    path = tables_dir.rstrip("/")
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    return f"{shared_folder(spark)}/crashlake/{os.path.basename(path)}-{digest}"


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "unfall_roh")


def population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "einwohner_land")


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "export_zeilen")


def silver(spark: SparkSession, tables_dir: str, keyed: bool = False) -> DataFrame:
    """Silver rows computed from the raw records; ``keyed=False`` skips the key step."""
    return build_silver(bronze(spark, tables_dir), keyed=keyed)


def bridge(spark: SparkSession, tables_dir: str, keyed: bool = False) -> DataFrame:
    return build_bridge(silver(spark, tables_dir, keyed=keyed))


def ds_unfaelle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ds_unfaelle``: accidents and fatal accidents by year, month, weekday, hour, state."""
    return datasets.dataset_accidents(silver(spark, tables_dir))


def ds_verkehrsmittel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ds_verkehrsmittel``: involvements (not accidents) by year, state, mode, type."""
    return datasets.dataset_modes(bridge(spark, tables_dir))


def ds_bundesland(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ds_bundesland``: accidents per year and state with the state's population."""
    return datasets.dataset_states(silver(spark, tables_dir), population(spark, tables_dir))


# -- pipeline layers ------------------------------------------------------------------------

def silver_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store silver (partitioned by year) from the raw records."""
    return write_silver(silver(spark, tables_dir, keyed=True),
                        f"{output_folder(spark, tables_dir)}/silver")


def involvement_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the involvement bridge (partitioned by year)."""
    return write_bridge(bridge(spark, tables_dir, keyed=True),
                        f"{output_folder(spark, tables_dir)}/beteiligte")


def population_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the population table unchanged as the state dimension."""
    dim = population(spark, tables_dir).select("bundesland", "einwohner")
    return save_table(dim, f"{output_folder(spark, tables_dir)}/einwohner")


def dataset_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ds_unfaelle``: accidents and fatal accidents by year, month, weekday, hour and state,
    published as a view."""
    return publish_view(ds_unfaelle(spark, tables_dir), "ds_unfaelle")


def dataset_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ds_verkehrsmittel``: involvements by year, state, mode and accident type, published as
    a view."""
    return publish_view(ds_verkehrsmittel(spark, tables_dir), "ds_verkehrsmittel")


def dataset_geo_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ds_karte``: accidents per year, state and grid cell inside the box."""
    return publish_view(datasets.dataset_geo_grid(silver(spark, tables_dir)), "ds_karte")


def dataset_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ds_bundesland``: accidents per year and state with the state's population, published as
    a view."""
    return publish_view(ds_bundesland(spark, tables_dir), "ds_bundesland")


# -- dashboard -------------------------------------------------------------------------------

def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents by hour and two-letter weekday, ordered So, Sa, ..., Mo, then by hour."""
    return dashboard.weekday_hour_heatmap(ds_unfaelle(spark, tables_dir))


def yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per year."""
    return dashboard.yearly_trend(ds_unfaelle(spark, tables_dir))


def total_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All accidents, one row."""
    return dashboard.total_accidents(ds_unfaelle(spark, tables_dir))


def total_fatal_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fatal accidents (accidents with at least one death), one row."""
    return dashboard.total_fatal_accidents(ds_unfaelle(spark, tables_dir))


def fatality_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatal share of accidents in percent, one row."""
    return dashboard.fatality_rate(ds_unfaelle(spark, tables_dir))


def state_rate_per_100k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly accidents per 100,000 residents by state, highest first."""
    return dashboard.state_rate_per_100k(ds_bundesland(spark, tables_dir))


def involvements_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Involvements per short mode label, highest first."""
    return dashboard.involvements_by_mode(ds_verkehrsmittel(spark, tables_dir))


def fatality_rate_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of involvements per mode that were in fatal accidents, highest first."""
    return dashboard.fatality_rate_by_mode(ds_verkehrsmittel(spark, tables_dir))


def accident_types_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Involvements by accident type and short mode label, long form."""
    return dashboard.accident_types_by_mode(ds_verkehrsmittel(spark, tables_dir))


def state_rate_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest state rate over the lowest, among states with a rate; NULL if the minimum is 0."""
    return dashboard.state_rate_spread(state_rate_per_100k(spark, tables_dir))


def filtered_state_rate_per_100k(spark: SparkSession, tables_dir: str,
                                 years: tuple[int, ...] = (2023, 2024)) -> DataFrame:
    """State rates under the shared filter on years (default 2023 and 2024)."""
    return dashboard.state_rate_per_100k(ds_bundesland(spark, tables_dir), {"jahr": years})


def filtered_heatmap(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = (2025,),
                     states: tuple[str, ...] = ("Berlin",)) -> DataFrame:
    """The heatmap under the shared filter on years and states (default 2025, Berlin)."""
    return dashboard.weekday_hour_heatmap(ds_unfaelle(spark, tables_dir),
                                          {"jahr": years, "bundesland": states})


def filtered_mode_fatality(spark: SparkSession, tables_dir: str,
                           states: tuple[str, ...] = ("Bayern", "Nordrhein-Westfalen")) -> DataFrame:
    """Fatal involvement share per mode under the shared filter on states."""
    return dashboard.fatality_rate_by_mode(ds_verkehrsmittel(spark, tables_dir),
                                           {"bundesland": states}, with_counts=True)


def fatality_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fatal-share measure at the grain of year and state."""
    return dashboard.fatality_by_state_year(ds_unfaelle(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents and fatal accidents per year and month."""
    return dashboard.monthly_trend(ds_unfaelle(spark, tables_dir))


def state_year_rate_per_100k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per 100,000 residents for every state and year (one year per row, so no
    division by a number of years; a NULL year keeps its own row)."""
    return dashboard.state_year_rate_per_100k(ds_bundesland(spark, tables_dir))


def mode_yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Involvements and fatal involvements per mode and year."""
    return dashboard.mode_yearly_trend(ds_verkehrsmittel(spark, tables_dir))


def fatality_by_mode_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fatal involvement share per short mode label and year."""
    return dashboard.fatality_by_mode_year(ds_verkehrsmittel(spark, tables_dir))


def mode_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mode's share of its state's involvements; the shares of a state sum to 100."""
    return dashboard.mode_share_by_state(ds_verkehrsmittel(spark, tables_dir))


# -- analyses --------------------------------------------------------------------------------

def district_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents and fatal accidents per district and year, with the district's state label
    (the smallest non-NULL label if rows disagree)."""
    return analysis.district_accidents(silver(spark, tables_dir))


def top_districts_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` districts with most accidents per year (ties by district key)."""
    return analysis.top_districts_per_year(silver(spark, tables_dir))


def grid_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``n`` grid cells with most fatal accidents over all years and states."""
    return analysis.grid_hotspots(silver(spark, tables_dir))


def yearly_change_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents per state and year with the previous year's count and the change in percent."""
    return analysis.yearly_change_by_state(silver(spark, tables_dir))


def mode_pair_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents involving both modes of every ordered pair of different modes."""
    return analysis.mode_pair_matrix(silver(spark, tables_dir))


def single_mode_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents with exactly one mode involved, per mode, with their fatal share."""
    return analysis.single_mode_accidents(silver(spark, tables_dir))


def mode_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Involvements by mode, hour and two-letter weekday."""
    return analysis.mode_heatmap(bridge(spark, tables_dir))


def fatality_by_daypart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, fatal accidents and fatal share by part of day and weekend."""
    return analysis.fatality_by_daypart(silver(spark, tables_dir))


def fatality_by_light_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, fatal accidents and fatal share by light and road surface."""
    return analysis.fatality_by_light_road(silver(spark, tables_dir))


def fatality_by_accident_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents, severity mix and fatal share per accident type."""
    return analysis.fatality_by_accident_type(silver(spark, tables_dir))


def coordinate_quality_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: positions unreadable, at 0/0, outside the box, or usable."""
    return analysis.coordinate_quality_by_state(silver(spark, tables_dir))


def accidents_without_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents naming no mode: all flags false ('ohne_flag') or some unknown ('unbestimmt')."""
    return analysis.accidents_without_flag(silver(spark, tables_dir, keyed=True))


def approx_grid_cells_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated occupied grid cells per year (HyperLogLog++, about ``rsd`` relative error)."""
    return analysis.approx_grid_cells_by_year(silver(spark, tables_dir))


def severity_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accidents by worst outcome (killed, seriously, slightly injured) per state and year."""
    return analysis.severity_by_state_year(silver(spark, tables_dir))


def coordinate_outliers_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district, positions far from the district's median position (likely mistyped)."""
    return analysis.coordinate_outliers_by_district(silver(spark, tables_dir))


def hourly_share_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mode's involvements per hour of day and their share of the mode's involvements, to
    compare the daily rhythm of cyclists, pedestrians and motor vehicles."""
    return analysis.hourly_share_by_mode(bridge(spark, tables_dir))


def district_rate_per_100k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly accidents per 100,000 residents by district, highest first.  District keys of
    accidents that the population table lacks are published as ``kreise_ohne_einwohner``."""
    accidents, residents = silver(spark, tables_dir), read_input(spark, tables_dir, "einwohner_kreis")
    publish_view(unmatched(accidents.select("kreis_ags").distinct(), residents, "kreis_ags"), "kreise_ohne_einwohner")
    return analysis.district_rate_per_100k(accidents, residents)


def accident_black_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places where accidents cluster within 100 m, with their severity, for road inspections."""
    return black_spots.black_spots(deliveries.current_deliveries(bronze(spark, tables_dir)))


def fatality_odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each mode, darkness, weekend and a wet or icy road change the odds that an accident
    is fatal, adjusted for the others."""
    return odds.fatality_odds_ratios(deliveries.current_deliveries(bronze(spark, tables_dir)))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.current_deliveries(bronze(spark, tables_dir))


def accident_yearbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistical yearbook: accidents by severity for country, states and districts, per year and
    transport mode, with totals that count each accident once."""
    return yearbook.yearbook(_current(spark, tables_dir))


def fatal_circumstances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of circumstances under which accidents are fatal unusually often."""
    return circumstances.fatal_circumstances(_current(spark, tables_dir))


def accident_level_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods between the months in which the country's or a state's accident level lastingly changed."""
    return level_breaks.level_breaks(_current(spark, tables_dir))


def emerging_accident_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas where accidents have lately become more frequent than elsewhere, and how likely that is chance."""
    return clusters.emerging_clusters(_current(spark, tables_dir))


def dataset_adaptive_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ds_karte_adaptiv``: accidents by year, state and map cells that are small where accidents are dense."""
    cells = adaptive_map.adaptive_map(silver(spark, tables_dir))
    return publish_view(save_table(cells, f"{output_folder(spark, tables_dir)}/ds_karte_adaptiv"), "ds_karte_adaptiv")


def distinct_ids_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct official ids for all data, each year, each state and both, from stored sketches."""
    stored = save_table(sketches.id_sketches(bronze(spark, tables_dir)), f"{output_folder(spark, tables_dir)}/ds_kennungen")
    return sketches.distinct_ids(publish_view(stored, "ds_kennungen"))


# -- checks ----------------------------------------------------------------------------------

def check_rows_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per accident year, NULL first (repeated header lines land in the NULL year)."""
    return checks.check_rows_per_year(bronze(spark, tables_dir))


def check_year_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each accident year against the median year, to find missing, half-loaded and doubly
    loaded years."""
    return checks.check_year_completeness(bronze(spark, tables_dir))


def check_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accident year, filled values of the drifting columns and rescued rows."""
    return checks.check_schema_drift(bronze(spark, tables_dir))


def check_key_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows versus exact distinct keys."""
    return checks.check_key_unique(silver(spark, tables_dir, keyed=True))


def check_key_unique_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows versus exact distinct keys, per year."""
    return checks.check_key_unique_by_year(silver(spark, tables_dir, keyed=True))


def check_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the decoded labels and the coordinate pair."""
    return checks.check_null_profile(silver(spark, tables_dir))


def null_profile_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The NULL profile per year, to trace a fault to its yearly export."""
    return checks.null_profile_by_year(silver(spark, tables_dir))


def check_code_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of one raw code column, NULL first."""
    return checks.check_code_frequency(bronze(spark, tables_dir))


def code_frequency_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequencies of every raw code column's values, flagging values the code books lack."""
    return checks.code_frequency_all(bronze(spark, tables_dir))


def check_bridge_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows, bridge rows, accidents in the bridge and accidents without any flag."""
    s = silver(spark, tables_dir, keyed=True)
    return checks.check_bridge_integrity(s, build_bridge(s))


def check_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States and accidents that survive the exact join with the population table."""
    return checks.check_join_coverage(silver(spark, tables_dir), population(spark, tables_dir))


def check_unmatched_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct silver state values (NULL included) without an exact population match."""
    return checks.check_unmatched_keys(silver(spark, tables_dir), population(spark, tables_dir))


def key_source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, which column supplied the key, with rows and distinct keys."""
    return checks.key_source_profile(silver(spark, tables_dir, keyed=True))


def file_delivery_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: time, rows, years covered, rescued rows and rows without any id."""
    return checks.file_delivery_profile(bronze(spark, tables_dir))


def approx_distinct_ids_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct ids per year (HyperLogLog++); monitoring, not proof."""
    return checks.approx_distinct_ids_by_year(bronze(spark, tables_dir))


def check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All checks judged against their expectations.  Silver is stored once (in the shared
    folder) so the key step runs once; the report then reduces each layer to a summary."""
    folder = output_folder(spark, tables_dir)
    s = write_silver(silver(spark, tables_dir, keyed=True), f"{folder}/report_silver")
    return checks.check_report(bronze(spark, tables_dir), s, build_bridge(s), population(spark, tables_dir))


# -- deliveries ------------------------------------------------------------------------------

def latest_delivery_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all deliveries to the stored current bronze; return the current rows."""
    current, _years = deliveries.upsert_deliveries(
        bronze(spark, tables_dir), f"{output_folder(spark, tables_dir)}/bronze_aktuell")
    return current


def current_accidents_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly accidents and fatal accidents on current deliveries, exact repeats and repeated
    header lines removed."""
    return deliveries.current_accidents_by_year(deliveries.current_deliveries(bronze(spark, tables_dir)))


def record_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every version of every record with its period of validity; new deliveries are added."""
    return history.update_history(bronze(spark, tables_dir), f"{output_folder(spark, tables_dir)}/historie")


def checked_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each delivery that has about as many rows as expected, all tables and datasets at once,
    under lasting names, and report the decision on every delivery."""
    return releases.release_deliveries(bronze(spark, tables_dir), population(spark, tables_dir),
                                       f"{output_folder(spark, tables_dir)}/freigaben", _database(spark, tables_dir))


def _database(spark: SparkSession, tables_dir: str) -> str:
    """The catalog database for the releases of an input folder."""
    name = "freigaben_" + os.path.basename(output_folder(spark, tables_dir)).rpartition("-")[2]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def delivery_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare a preliminary and a final delivery by official id: kept, withdrawn, added, and
    ids whose severity differs between the two (NULL counts as a value of its own)."""
    return deliveries.delivery_comparison(bronze(spark, tables_dir))


def delivery_layout_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each yearly delivery's columns against the year before: kept, renamed, dropped or added, and how
    far their values shifted."""
    return layout_changes.delivery_layout_changes(_current(spark, tables_dir))


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the raw records determine which others, such as the official id the place of an
    accident, with the number of rows that break the rule.  Row numbers, which restart in each file, are
    left out."""
    records = bronze(spark, tables_dir).where(~deliveries.is_header_line()).drop("OBJECTID", "OID_", "_rescued_data")
    return dependencies.column_dependencies(records)


def link_preliminary_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preliminary 2025 records with their final versions, found without the official id.  How well is
    published as the view ``verknuepfung_guete``."""
    links = save_table(linkage.link_deliveries(bronze(spark, tables_dir)), f"{output_folder(spark, tables_dir)}/verknuepfung")
    publish_view(linkage.link_quality(bronze(spark, tables_dir), links), "verknuepfung_guete")
    return links


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of raw rows identical in every column (NULLs equal), with their copy count."""
    return deliveries.duplicate_record_report(bronze(spark, tables_dir))


def export_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Official ids held by more than one distinct record in the final deliveries."""
    return deliveries.export_id_collisions(bronze(spark, tables_dir))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose accident year differs from the delivery year of their file."""
    return deliveries.late_record_report(bronze(spark, tables_dir))


def rescued_rows_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the quarantined rows; the clean remainder is published as ``bronze_sauber``."""
    raw = bronze(spark, tables_dir)
    publish_view(deliveries.clean_rows(raw), "bronze_sauber")
    return save_table(deliveries.quarantine_rows(raw), f"{output_folder(spark, tables_dir)}/quarantaene")


def silver_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the current bronze and silver up to date with the deliveries, rebuilding only
    the silver year partitions that a newer delivery touches."""
    folder = output_folder(spark, tables_dir)
    current, _years = deliveries.upsert_deliveries(bronze(spark, tables_dir), f"{folder}/silver_bronze_aktuell")
    return deliveries.refresh_silver_partitions(current, f"{folder}/silver_aktuell")


# -- raw export lines ------------------------------------------------------------------------

def csv_header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file's header, field count and number of non-empty data lines."""
    return ingest.csv_header_layouts(export_lines(spark, tables_dir))


def csv_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines repeating the header or with too few or too many fields."""
    return ingest.csv_malformed_lines(export_lines(spark, tables_dir))


# -- streaming -------------------------------------------------------------------------------

def _run_stream(spark: SparkSession, tables_dir: str, name: str, start) -> DataFrame:
    """Run a dataset stream over the raw records until they are all processed, and return the
    maintained table.  Checkpoint and output stay in place, so the next call goes on from there."""
    from crashlake.streaming import aggregates

    run = f"{output_folder(spark, tables_dir)}/stream-{name}"
    raw = aggregates.raw_stream(spark, f"{tables_dir.rstrip('/')}/unfall_roh.parquet")
    query = start(raw, f"{run}/result", f"{run}/checkpoint")
    query.awaitTermination()
    return aggregates.read_result(spark, f"{run}/result")


def streaming_accident_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ds_unfaelle`` maintained by a stream over the raw records."""
    from crashlake.streaming.aggregates import start_accident_counts
    return _run_stream(spark, tables_dir, "unfaelle", start_accident_counts).select(
        *datasets.ACCIDENT_KEYS, "unfaelle", "toedliche")


def streaming_geo_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ds_karte`` maintained by a stream over the raw records (threshold on final counts)."""
    from crashlake.streaming.aggregates import start_geo_grid
    return _run_stream(spark, tables_dir, "karte", start_geo_grid).select(
        "jahr", "bundesland", "lat", "lon", "unfaelle", "toedliche")


def streaming_delivery_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-file delivery profile maintained by a stream over the raw records."""
    from crashlake.streaming.aggregates import start_delivery_monitor
    return _run_stream(spark, tables_dir, "lieferungen", start_delivery_monitor).select(
        "quelldatei", "datei_zeit", "zeilen", "jahre", "min_jahr", "max_jahr", "rescued", "ohne_id")


def streaming_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw record once, from a feed that a stream over the raw records appends to."""
    from crashlake.streaming import aggregates, distinct

    run = f"{output_folder(spark, tables_dir)}/stream-datensaetze"
    raw = aggregates.raw_stream(spark, f"{tables_dir.rstrip('/')}/unfall_roh.parquet")
    distinct.start_distinct_records(raw, f"{run}/result", f"{run}/checkpoint").awaitTermination()
    return distinct.read_distinct_records(spark, f"{run}/result")
