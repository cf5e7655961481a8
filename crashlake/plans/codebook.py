"""Code books of the police accident exports: raw integer codes and their German labels.

These values are the data contract between the exports and every table built from them.
A code that is not listed (or NULL) decodes to NULL unless a function says otherwise.
"""

from __future__ import annotations

# Weekday code -> name; the exports count 1 = Sunday.
WEEKDAYS = {1: "Sonntag", 2: "Montag", 3: "Dienstag", 4: "Mittwoch", 5: "Donnerstag",
            6: "Freitag", 7: "Samstag"}

# Weekday code -> two-letter abbreviation, same numbering (1 = Sunday).
WEEKDAY_ABBREVIATIONS = {1: "So", 2: "Mo", 3: "Di", 4: "Mi", 5: "Do", 6: "Fr", 7: "Sa"}

# The dashboard's own weekday abbreviations, shifted by one day against the exports
# (1 is labelled Monday).  Kept only as an option for reproducing old dashboard output.
WEEKDAY_ABBREVIATIONS_SHIFTED = {1: "Mo", 2: "Di", 3: "Mi", 4: "Do", 5: "Fr", 6: "Sa", 7: "So"}

# Heatmap row order of the weekday abbreviations.
WEEKDAY_DISPLAY_ORDER = ["So", "Sa", "Fr", "Do", "Mi", "Di", "Mo"]

# Hour of day -> part of day, inclusive ranges; any other hour, NULL included, is night.
DAYPARTS = [(6, 9, "Morgen (6-9)"), (10, 15, "Tag (10-15)"), (16, 19, "Feierabend (16-19)"),
            (20, 23, "Abend (20-23)")]
DAYPART_DEFAULT = "Nacht (0-5)"

# State code (ULAND) -> state name.
STATES = {1: "Schleswig-Holstein", 2: "Hamburg", 3: "Niedersachsen", 4: "Bremen",
          5: "Nordrhein-Westfalen", 6: "Hessen", 7: "Rheinland-Pfalz", 8: "Baden-Württemberg",
          9: "Bayern", 10: "Saarland", 11: "Berlin", 12: "Brandenburg",
          13: "Mecklenburg-Vorpommern", 14: "Sachsen", 15: "Sachsen-Anhalt", 16: "Thüringen"}

# Worst outcome of the accident (UKATEGORIE).
SEVERITIES = {1: "Getötete", 2: "Schwerverletzte", 3: "Leichtverletzte"}

# Accident type (UTYP1).
ACCIDENT_TYPES = {1: "Fahrunfall", 2: "Abbiegeunfall", 3: "Einbiegen/Kreuzen",
                  4: "Überschreiten", 5: "Ruhender Verkehr", 6: "Längsverkehr",
                  7: "Sonstiger Unfall"}

# Light conditions (ULICHTVERH).
LIGHT = {0: "Tageslicht", 1: "Dämmerung", 2: "Dunkelheit"}

# Road surface (STRZUSTAND until 2020, IstStrassenzustand from 2021).
ROAD_CONDITIONS = {0: "trocken", 1: "nass/feucht", 2: "winterglatt"}

# Silver flag column -> raw flag column.
FLAG_SOURCES = {"ist_rad": "IstRad", "ist_pkw": "IstPKW", "ist_fuss": "IstFuss",
                "ist_krad": "IstKrad", "ist_lkw": "IstGkfz", "ist_sonstige": "IstSonstige"}

# Silver flag column -> transport mode label, in bridge order.
MODES = {"ist_rad": "Fahrrad", "ist_pkw": "PKW", "ist_fuss": "Fußgänger",
         "ist_krad": "Motorrad", "ist_lkw": "Güterkraftfahrzeug", "ist_sonstige": "Sonstige"}

# Transport mode label -> short dashboard label; other values pass through unchanged.
MODE_SHORT = {"Fahrrad": "Rad", "PKW": "PKW", "Fußgänger": "Fuß", "Motorrad": "Moto",
              "Güterkraftfahrzeug": "LKW", "Sonstige": "Sonst"}

# Raw id columns that can key an accident, in order of preference.
ID_CANDIDATES = ["OBJECTID", "OID_", "UIDENTSTLAE"]

# Germany's bounding box for map positions, inclusive.
GERMANY_BOX = {"lat": (47.0, 56.0), "lon": (5.0, 16.0)}

# Raw code columns and the values their code books know.
KNOWN_CODES = {
    "ULAND": sorted(STATES),
    "UKATEGORIE": sorted(SEVERITIES),
    "UTYP1": sorted(ACCIDENT_TYPES),
    "ULICHTVERH": sorted(LIGHT),
    "UWOCHENTAG": sorted(WEEKDAYS),
    "USTUNDE": list(range(24)),
    "STRZUSTAND": sorted(ROAD_CONDITIONS),
    "IstStrassenzustand": sorted(ROAD_CONDITIONS),
    "IstRad": [0, 1], "IstPKW": [0, 1], "IstFuss": [0, 1],
    "IstKrad": [0, 1], "IstGkfz": [0, 1], "IstSonstige": [0, 1],
}

# Column types of the raw export records; every other header column is an integer code.
RAW_TYPE_HINTS = {"OBJECTID": "bigint", "OID_": "bigint", "UIDENTSTLAE": "string",
                  "XGCSWGS84": "string", "YGCSWGS84": "string"}
RAW_DEFAULT_TYPE = "int"

# Bronze column order: the known export columns, then rescue and lineage columns.
BRONZE_COLUMNS = ["OBJECTID", "OID_", "UIDENTSTLAE", "ULAND", "UREGBEZ", "UKREIS", "UGEMEINDE",
                  "UJAHR", "UMONAT", "USTUNDE", "UWOCHENTAG", "UKATEGORIE", "UART", "UTYP1",
                  "ULICHTVERH", "STRZUSTAND", "IstStrassenzustand", "IstRad", "IstPKW",
                  "IstFuss", "IstKrad", "IstGkfz", "IstSonstige", "XGCSWGS84", "YGCSWGS84"]

# Names of the preliminary and final deliveries of the last year.
PRELIMINARY_FILE = "unfaelle_2025_vorab.csv"
FINAL_FILE = "unfaelle_2025.csv"
