"""Allow and block rules for URLs, found by a sort-merge range join.

A rule names a host, with all its subdomains, and a path prefix.  Written with the host's labels
reversed, a rule is a prefix of the keys that it covers, and thus an interval in their order.
Intervals of prefixes are nested or apart: a sweep over their ends keeps the stack of open rules,
whose top is the longest rule that covers the keys up to the next end.  URLs are sorted among
these ends, and each takes the top of the stack at the last end before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowpaw.session import checkpoint_root

# These bytes occur in no UTF-8 text: one ends the host in a key, one follows all keys of a prefix.
_HOST_END, _LAST = b"\xfe", b"\xff"


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def key(self) -> bytes:
        return ".".join(reversed(self.host.lower().split("."))).encode() + _HOST_END + self.path.encode()


def sweep(rules: Sequence[UrlRule]) -> list[tuple[bytes, str | None, str | None]]:
    """(key, rule, verdict) from which each longest open rule holds; None where no rule is open.

    Of rules with the same host and path, the first holds.
    """
    first = {}
    for rule in rules:
        first.setdefault(rule.key, rule)
    ends: list[tuple[bytes, str | None, str | None]] = []
    stack: list[tuple[bytes, str, str]] = []

    def close(key: bytes | None) -> None:
        while stack and (key is None or not key.startswith(stack[-1][0])):
            prefix = stack.pop()[0]
            ends.append((prefix + _LAST, *(stack[-1][1:] if stack else (None, None))))

    for key in sorted(first):
        close(key)
        rule = first[key]
        stack.append((key, rule.host.lower() + rule.path, rule.verdict))
        ends.append(stack[-1])
    close(None)
    return ends


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row: id, host, path, rule (its host and path; null if none fits) and verdict.

    The rule with the longest text wins; without one, the verdict is ``default``.  A URL that is
    null or has no ``://`` has an empty host and path.  Each distinct host and path is judged
    once, so rows that repeat a URL don't meet in one task.  Other columns are ignored.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = rows.fillna("", ["host", "path"])
    ends = spark.createDataFrame(sweep(rules), "key binary, rule string, verdict string").select(
        "key", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"), F.struct("rule", "verdict").alias("open"))

    # One key for each number of host labels that a rule has.
    depths = sorted({r.host.count(".") + 1 for r in rules})
    labels = F.reverse(F.split("host", r"\."))
    depth = F.explode(F.array(*[F.lit(d) for d in depths]).cast("array<int>"))
    keys = rows.select("host", "path").distinct().select("host", "path", depth.alias("depth")).where(F.size(labels) >= F.col("depth")).select(
        F.concat(F.array_join(F.slice(labels, F.lit(1), F.col("depth")), ".").cast("binary"), F.lit(_HOST_END), F.col("path").cast("binary")).alias("key"),
        "host", "path", F.lit(None).cast("struct<rule: string, verdict: string>").alias("open"))

    order = ["key", F.col("host").asc_nulls_first(), "path"]  # an end stands before URLs of the same key
    merged = keys.unionByName(ends).repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # What is open where a partition begins: one row for each partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = merged.groupBy("part").agg(F.max(F.when(F.col("open").isNotNull(), F.struct("key", "open"))).alias("last")).select(
        "part", F.last("last.open", ignorenulls=True).over(earlier).alias("carried"))
    found = (
        merged.withColumn("open", F.last("open", ignorenulls=True).over(before)).where("host is not null")
        .join(F.broadcast(carried), "part").select("host", "path", F.coalesce("open", "carried").alias("open"))
        .where("open.rule is not null").groupBy("host", "path")
        .agg(F.max(F.struct(F.length("open.rule").alias("n"), "open.rule", "open.verdict")).alias("best"))
    )
    return rows.join(found, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
