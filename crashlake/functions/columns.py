"""Column expressions: code decoding, range bucketing, padded keys and text parsing.

All functions return ``Column`` objects made of built-in expressions, so they stay inside
whole-stage code generation and Catalyst can fold, prune and push them down.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: str | Column, mapping: Mapping, default: Column | str | None = None) -> Column:
    """Map codes to labels with a CASE expression.

    Unlisted codes and NULL give ``default``: NULL when it is None, the input itself when it
    is the string ``"passthrough"``, otherwise the given Column or literal.
    """
    col = _col(c)
    expr = None
    for code, label in mapping.items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        raise ValueError("decode needs at least one mapping entry")
    if default is None:
        return expr
    if isinstance(default, str) and default == "passthrough":
        return expr.otherwise(col)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def bucket(c: str | Column, ranges: Sequence[tuple[int, int, str]], default: str) -> Column:
    """Label a number by inclusive ranges ``(low, high, label)``; anything else is ``default``."""
    col = _col(c)
    expr = None
    for low, high, label in ranges:
        cond = col.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def padded_key(parts: Iterable[tuple[str | Column, int]]) -> Column:
    """Concatenate integer parts, each left-padded with zeros to its width (0 = as is).

    NULL in any part gives NULL.  Like SQL ``lpad``, a longer value is cut to the width.
    """
    cols = []
    for c, width in parts:
        text = _col(c).cast("string")
        cols.append(F.lpad(text, width, "0") if width else text)
    return F.concat(*cols)


def parse_decimal(c: str | Column, strict: bool = False) -> Column:
    """Parse text with a decimal comma (``'13,40495'``) to a double.

    Surrounding spaces are ignored.  Unreadable text gives NULL, or raises when ``strict``.
    """
    text = F.replace(F.trim(_col(c)), F.lit(","), F.lit("."))
    return text.cast("double") if strict else text.try_cast("double")


def coalesce_present(columns: Sequence[str], aliases: Sequence[str]) -> Column:
    """First non-NULL of the alias columns that exist in ``columns``; NULL if none exists."""
    present = [F.col(a) for a in aliases if a in columns]
    if not present:
        return F.lit(None)
    return present[0] if len(present) == 1 else F.coalesce(*present)


def to_flag(c: str | Column) -> Column:
    """0/1 integer flag to boolean: 0 is false, any other value true, NULL stays NULL."""
    return _col(c).cast("int").cast("boolean")


def grid_snap(c: str | Column, digits: int = 1) -> Column:
    """Round a coordinate to ``digits`` decimals, halves away from zero.

    Spark rounds a double through its shortest decimal text, so a value written as 52,45
    rounds to 52.5 as it reads, not as its binary approximation would.
    """
    return F.round(_col(c), digits)


def plain_file_name(c: str | Column) -> Column:
    """Decode the percent-encoded file name from ``_metadata.file_name``; a literal '+' stays."""
    return F.url_decode(F.replace(_col(c), F.lit("+"), F.lit("%2B")))


def value_hash(columns: Iterable[str]) -> Column:
    """A 64-bit hash of the values that tells NULL from any value, and one column from the next."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def delivery_year(file_name: str | Column) -> Column:
    """The four-digit year in a delivery's file name, as an integer (NULL if there is none)."""
    year = F.regexp_extract(_col(file_name), r"(\d{4})", 1)
    return F.when(year != "", year.cast("int"))
