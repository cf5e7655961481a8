"""Bronze ingest of the yearly export files and inspection of raw export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlake.plans import codebook as cb
from crashlake.sources.export_files import header_layouts, malformed_lines, read_export_folder
from crashlake.sources.tables import save_table


def read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line of every ``*.csv`` export in ``folder``, merged by column name.

    Known columns get their declared types (ids and coordinates stay text, so leading zeros
    and decimal commas survive); any other header column is an integer code.  Unreadable
    fields go to ``_rescued_data``; ``quelldatei`` is the plain file name.
    """
    return read_export_folder(spark, folder, type_hints=cb.RAW_TYPE_HINTS,
                              default_type=cb.RAW_DEFAULT_TYPE, required=cb.BRONZE_COLUMNS)


def load_bronze(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Read the export folder and store it as the bronze table, replacing it."""
    return save_table(read_bronze(spark, folder), target)


def csv_header_layouts(export_lines: DataFrame) -> DataFrame:
    """Each export file's header, field count and number of non-empty data lines."""
    return header_layouts(export_lines)


def csv_malformed_lines(export_lines: DataFrame) -> DataFrame:
    """Data lines repeating the header or with too few or too many fields."""
    return malformed_lines(export_lines)


# Header layouts in plain SQL (DuckDB dialect) over ``export_zeilen``; headers are ASCII.
CSV_HEADER_LAYOUTS_SQL = """
SELECT quelldatei, rtrim(decode(max(zeile) FILTER (WHERE zeile_nr = 1)), chr(13)) AS header,
       CAST(len(string_split(rtrim(decode(max(zeile) FILTER (WHERE zeile_nr = 1)), chr(13)), ';')) AS INTEGER)
         AS spalten,
       CAST(count(*) FILTER (WHERE zeile_nr > 1 AND octet_length(zeile) > 0 AND zeile <> '\\x0D'::BLOB) AS BIGINT)
         AS zeilen
FROM export_zeilen WHERE quelldatei LIKE '%.csv' GROUP BY quelldatei
"""
