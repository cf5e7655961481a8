"""Reading folders of delimited export files whose headers drift from file to file.

Spark's CSV reader applies one header to every file by position, which silently shifts
values into the wrong columns when layouts differ.  This reader instead resolves every field
by name against its own file's header, in two steps:

* headers: the folder is listed with the binary-file source without reading contents, and a
  small Arrow-batched task reads only the first line of each file (one row per file);
* data: all files as decoded lines (the CSV source with a separator that never occurs, so the
  charset is honoured and each file's first line is dropped; lines of white space, which that
  source leaves out, come from the text source), joined to the header table by file path.
  The header table is stored once in the shared folder, so the planner sees its real size and
  broadcasts it when it is small, or shuffles otherwise.

Fields are typed with ``try_cast``; anything unreadable, surplus or missing is kept in a JSON
rescue column, so no input is lost or silently shifted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.columns import plain_file_name
from crashlake.sources.tables import stage

# A field separator that never occurs in text lines, so each line is read as one field.
_WHOLE_LINE_SEP = "\u0001"
_CHUNK = 1 << 16
# Lines that the CSV source takes for empty.
BLANK = r"^[\x00-\x20]*$"


def _line_reader(spark: SparkSession, encoding: str, glob: str, header: bool):
    return (spark.read.format("csv")
            .schema("line string")
            .option("sep", _WHOLE_LINE_SEP)
            .option("quote", "\u0000")
            .option("escape", "\u0000")
            .option("header", "true" if header else "false")
            .option("encoding", encoding)
            .option("pathGlobFilter", glob)
            .option("mode", "PERMISSIVE")
            .option("nullValue", "\u0000"))


def read_lines(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1",
               glob: str = "*.csv", skip_header: bool = False) -> DataFrame:
    """Non-empty lines of the matching files, decoded: (file_path, file, line).

    A trailing carriage return is removed by the line reader; with ``skip_header`` the first
    line of every file that is not blank is dropped (repeated header lines later in a file
    stay).  Lines of white space only are kept.
    """
    place = [F.col("_metadata.file_path").alias("file_path"), plain_file_name(F.col("_metadata.file_name")).alias("file")]
    filled = _line_reader(spark, encoding, glob, skip_header).load(folder).select(*place, "line")
    blank = (spark.read.format("text").option("pathGlobFilter", glob).load(folder)
             .where(F.col("value").rlike(BLANK)).select(*place, F.col("value").alias("line")))
    return filled.union(blank).where(F.col("line").isNotNull() & (F.col("line") != ""))


def pyarrow_address(uri: Column) -> Column:
    """The address as pyarrow names it: Hadoop's ``s3a`` and ``s3n`` are its ``s3``."""
    return F.regexp_replace(uri, "^s3[an]://", "s3://")


def first_line_reader(encoding: str = "ISO-8859-1", chunk: int = _CHUNK):
    """A function (path, uri) -> first line of the file that is not blank, decoded, without its line end.

    It is built as a closure so that tasks receive it by value and need nothing but pyarrow.
    """
    white = bytes(range(33))

    def first_line(path: str, uri: str) -> str | None:
        """``path`` is the plain path, ``uri`` the same location percent-encoded."""
        from pyarrow import fs

        if path.startswith("file:"):
            stream = fs.LocalFileSystem().open_input_stream("/" + path[len("file:"):].lstrip("/"))
        else:
            filesystem, inner = fs.FileSystem.from_uri(uri)
            stream = filesystem.open_input_stream(inner)
        with stream:
            buf = b""
            while True:
                data = stream.read(chunk)
                buf += data
                while b"\n" in buf:
                    line, buf = buf.split(b"\n", 1)
                    line = line.rstrip(b"\r")
                    if line.strip(white):
                        return line.decode(encoding)
                if not data:
                    line = buf.rstrip(b"\r")
                    return line.decode(encoding) if line.strip(white) else None

    return first_line


def file_headers(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1",
                 glob: str = "*.csv") -> DataFrame:
    """One row per matching file: (file_path, header).  File contents are not scanned; each
    task reads the first line of its files."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
             .select(F.col("_metadata.file_path").alias("file_path"), "path",
                     pyarrow_address(F.col("_metadata.file_path")).alias("address")))
    first_line = first_line_reader(encoding)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"file_path": pdf["file_path"],
                                "header": [first_line(p, u) for p, u in zip(pdf["path"], pdf["address"])]})

    return files.mapInPandas(read, "file_path string, header string").where(F.col("header").isNotNull())


def _typed(raw: Column, dtype: str) -> Column:
    if dtype == "string":
        return raw
    return raw.try_cast(dtype)


def parse_by_header(lines: DataFrame, headers: DataFrame, columns: Sequence[str],
                    type_hints: Mapping[str, str], default_type: str = "string",
                    sep: str = ";", rescue_col: str = "_rescued_data",
                    file_col: str = "quelldatei") -> DataFrame:
    """Split data lines at ``sep`` and resolve each output column by name in the line's own
    file header.  A column absent from a file is NULL; an empty field is NULL; a field that
    does not read as its type is NULL and recorded in ``rescue_col`` (field name -> raw
    text), as are surplus fields (``_c<position>``) and missing ones (``_fehlende_felder``).
    """
    # Field positions are resolved once per file on the small header table, so each data
    # line only indexes into its split fields.
    names = F.split(F.col("header"), _regex_literal(sep), -1)
    positions = headers.select("file_path", F.size(names).alias("__n"),
                               *[F.array_position(names, F.lit(c)).cast("int").alias(f"__p{i}")
                                 for i, c in enumerate(columns)])
    joined = lines.join(positions, "file_path", "inner")
    fields = F.split(F.col("line"), _regex_literal(sep), -1)
    staged = joined.select("file", fields.alias("__f"), "__n", *[f"__p{i}" for i in range(len(columns))])
    values, problems = [], []
    for i, c in enumerate(columns):
        idx = F.col(f"__p{i}")
        raw = F.when(idx > 0, F.try_element_at(F.col("__f"), idx))
        raw = F.when(raw != "", raw)
        dtype = type_hints.get(c, default_type)
        val = _typed(raw, dtype)
        values.append(val.alias(c))
        if dtype != "string":
            problems.append(F.when(raw.isNotNull() & val.isNull(),
                                   F.struct(F.lit(c).alias("k"), raw.alias("v"))))
    n_fields, n_names = F.size(F.col("__f")), F.col("__n")
    surplus = F.when(n_fields > n_names, F.struct(
        F.concat(F.lit("_c"), n_names.cast("string")).alias("k"),
        F.array_join(F.slice(F.col("__f"), n_names + 1, n_fields), sep).alias("v")))
    missing = F.when(n_fields < n_names, F.struct(
        F.lit("_fehlende_felder").alias("k"), (n_names - n_fields).cast("string").alias("v")))
    entries = F.filter(F.array(*problems, surplus, missing), lambda e: e.isNotNull())
    rescue = F.when(F.size(entries) > 0, F.to_json(F.map_from_entries(entries)))
    return staged.select(*values, rescue.alias(rescue_col), F.col("file").alias(file_col))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)


def header_columns(headers: DataFrame, preferred: Sequence[str] = (), sep: str = ";") -> list[str]:
    """The union of all header names: ``preferred`` order first, then the others in
    first-seen order.  Collects only the distinct headers (one per layout)."""
    layouts = [r["header"] for r in headers.select("header").distinct().collect()]
    seen: list[str] = []
    for h in sorted(layouts):
        for name in h.split(sep):
            if name and name not in seen:
                seen.append(name)
    ordered = [c for c in preferred if c in seen]
    return ordered + [c for c in seen if c not in ordered]


def _raw_fields(lines: DataFrame, headers: DataFrame, columns: Sequence[str], sep: str) -> DataFrame:
    names = F.split(F.col("header"), _regex_literal(sep), -1)
    positions = headers.select("file_path", *[F.array_position(names, F.lit(c)).cast("int").alias(f"__p{i}")
                                              for i, c in enumerate(columns)])
    fields = F.split(F.col("line"), _regex_literal(sep), -1)
    joined = lines.join(positions, "file_path", "inner")
    raws = []
    for i, _c in enumerate(columns):
        idx = F.col(f"__p{i}")
        raw = F.when(idx > 0, F.try_element_at(fields, idx))
        raws.append(F.when(raw != "", raw).alias(f"__r{i}"))
    return joined.select(*raws)


def infer_types(lines: DataFrame, headers: DataFrame, columns: Sequence[str], sep: str = ";") -> dict[str, str]:
    """Infer a type per column from all of its non-empty fields, in one aggregate pass.

    ``int`` when every value reads as an integer; ``bigint`` when every value reads as a
    64-bit integer and none has a leading zero; otherwise ``string``, so long ids keep
    their leading zeros and decimal-comma numbers keep their text.
    """
    raws = _raw_fields(lines, headers, columns, sep)
    aggs = []
    for i, _c in enumerate(columns):
        r = F.col(f"__r{i}")
        aggs += [F.count_if(r.isNotNull() & r.try_cast("int").isNull()).alias(f"ni{i}"),
                 F.count_if(r.isNotNull() & (r.try_cast("bigint").isNull() | r.rlike(r"^\s*[+-]?0\d"))).alias(f"nl{i}")]
    row = raws.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        out[c] = "int" if row[f"ni{i}"] == 0 else "bigint" if row[f"nl{i}"] == 0 else "string"
    return out


def read_export_folder(spark: SparkSession, folder: str, type_hints: Mapping[str, str],
                       default_type: str = "string", required: Sequence[str] = (),
                       encoding: str = "ISO-8859-1", glob: str = "*.csv", sep: str = ";",
                       rescue_col: str = "_rescued_data", file_col: str = "quelldatei") -> DataFrame:
    """Load a folder of drifting delimited files into one frame, merged by column name.

    Columns are the ``required`` ones (NULL where no file has them) plus every header
    name, in that order, followed by ``rescue_col`` and ``file_col``.  Columns without a
    type hint get ``default_type``; ``default_type='infer'`` infers them from the data
    (one extra aggregate pass, see ``infer_types``).
    """
    headers = stage(file_headers(spark, folder, encoding=encoding, glob=glob), "headers")
    lines = read_lines(spark, folder, encoding=encoding, glob=glob, skip_header=True)
    found = header_columns(headers, preferred=required, sep=sep)
    columns = list(required) + [c for c in found if c not in required]
    if default_type == "infer":
        unhinted = [c for c in columns if c not in type_hints]
        type_hints = {**infer_types(lines, headers, unhinted, sep), **type_hints} if unhinted else type_hints
        default_type = "string"
    return parse_by_header(lines, headers, columns, type_hints, default_type, sep=sep,
                           rescue_col=rescue_col, file_col=file_col)


# -- raw line tables -------------------------------------------------------------------------

def decoded_lines(lines: DataFrame, encoding: str = "ISO-8859-1", glob_suffix: str = ".csv",
                  file_col: str = "quelldatei", number_col: str = "zeile_nr",
                  bytes_col: str = "zeile") -> DataFrame:
    """Lines of a table of raw file lines, decoded, without a trailing carriage return."""
    text = F.regexp_replace(F.decode(F.col(bytes_col), encoding), "\r$", "")
    return (lines.where(F.col(file_col).endswith(glob_suffix))
            .select(file_col, number_col, text.alias("text")))


def header_layouts(lines: DataFrame, sep: str = ";", **kw) -> DataFrame:
    """One row per file: its header, the header's field count and the non-empty data lines.

    The header is taken by filtering line 1 and the count by a hash aggregate; the two small
    per-file results are joined, so no aggregate carries text (which would force a sort).
    """
    dec = decoded_lines(lines, **kw)
    file_col, number_col = kw.get("file_col", "quelldatei"), kw.get("number_col", "zeile_nr")
    headers = dec.where(F.col(number_col) == 1).select(file_col, F.col("text").alias("header"))
    counts = dec.groupBy(file_col).agg(
        F.count_if((F.col(number_col) > 1) & (F.col("text") != "")).alias("zeilen"))
    return (counts.join(headers, file_col, "left")
            .select(file_col, "header",
                    F.size(F.split("header", _regex_literal(sep), -1)).cast("int").alias("spalten"),
                    "zeilen")
            .orderBy(file_col))


def malformed_lines(lines: DataFrame, sep: str = ";", **kw) -> DataFrame:
    """Data lines that repeat their file's header or whose field count differs from it."""
    file_col, number_col = kw.get("file_col", "quelldatei"), kw.get("number_col", "zeile_nr")
    dec = decoded_lines(lines, **kw)
    headers = stage(dec.where(F.col(number_col) == 1).select(file_col, F.col("text").alias("header")),
                    "headers")
    data = dec.where((F.col(number_col) > 1) & (F.col("text") != ""))

    def count(c: Column) -> Column:
        return F.size(F.split(c, _regex_literal(sep), -1)).cast("int")

    out = data.join(headers, file_col, "inner").select(
        file_col, number_col, count(F.col("text")).alias("felder"),
        count(F.col("header")).alias("erwartet"), (F.col("text") == F.col("header")).alias("same"))
    art = (F.when(F.col("same"), F.lit("kopfzeile"))
           .when(F.col("felder") < F.col("erwartet"), F.lit("zu_wenig"))
           .when(F.col("felder") > F.col("erwartet"), F.lit("zu_viel")))
    return (out.select(file_col, number_col, art.alias("art"), "felder", "erwartet")
            .where(F.col("art").isNotNull()).orderBy(file_col, number_col))
