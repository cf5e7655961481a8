"""Judging URLs by lists of allowed and blocked hosts and paths.

Every URL is expanded into expressions: an ending of its host and a beginning of its path.  A rule
is such an expression too, so a URL fits a rule if one of its expressions equals it.  Expressions
meet rules in a join on the first 32 bits of their SHA-256 digests, where the whole digest is then
compared.  Only lengths that occur in the rules are expanded: the work for a URL depends on the
rules, not on how many labels or characters the URL has.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What precedes the host, the host, and the path.
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """The host, with A-Z lower-cased, and the path of a URL; both empty without ``://``."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    return _lower(F.regexp_extract(text, PARTS, 1)), F.regexp_extract(text, PARTS, 2)


def _digested(rows: DataFrame) -> DataFrame:
    """Adds the digest of the expression, and its beginning, on which the join is made."""
    digest = F.sha2("rule", 256)
    return rows.withColumns({"digest": digest, "short": F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")})


def _expressions(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Each place with its expressions of the lengths that rules have.

    The lengths are one small value: host lengths with the path lengths beside them, at most as
    many as URLs have characters."""
    by_host = rules.groupBy(F.length("host").alias("host")).agg(F.collect_set(F.length("path")).alias("paths"))
    lengths = by_host.agg(F.collect_list(F.struct("host", "paths"))).scalar()
    size = F.length("host")

    def at_label(x: Column) -> Column:
        return (x["host"] == size) | ((x["host"] < size) & (F.substr("host", size - x["host"], F.lit(1)) == "."))

    fits = places.withColumn("_lengths", lengths).withColumn("_at", F.explode(F.filter("_lengths", at_label)))
    begins = fits.withColumn("_path", F.explode(F.filter("_at.paths", lambda n: n <= F.length("path"))))
    rule = F.concat(F.right("host", F.col("_at.host")), F.left("path", F.col("_path")))
    return begins.select("host", "path", rule.alias("rule"))


def verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``).  A rule fits its host
    and all subdomains if the URL's path starts with the rule's; the longest rule wins, a longer
    host among equals, and ``block`` if a list holds both actions.  ``rule`` is null and ``verdict``
    is ``default`` where none fits, as for a URL that is null or empty.  Repeated pages stay
    repeated, and other columns are not read.  Rules without host, path or action are passed over.

    Each different host and path is judged once.  Spark broadcasts the rules if they are small; a
    longer list is joined by shuffling short rows, where adaptive execution splits frequent ones.
    """
    host, path = host_and_path()
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = rules.where("host is not null and path is not null and action is not null").select(
        _lower(F.col("host")).alias("host"), "path", "action").distinct()
    listed = _digested(known.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "action"))
    asked = _digested(_expressions(judged.select("host", "path").distinct(), known))
    best = F.max(F.struct(F.length("rule"), "host_length", "action", "rule"))
    found = (asked.join(listed.withColumnRenamed("rule", "_rule"), ["short", "digest"]).groupBy("host", "path")
             .agg(best.alias("best")).select("host", "path", "best.rule", F.col("best.action").alias("verdict")))
    return judged.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
