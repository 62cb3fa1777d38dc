"""Allow and block rules for URLs, by a sorted sweep over prefix intervals.

A rule covers a host, its subdomains, and paths that start with the rule's. As a
key, host labels reversed and followed by the path, a rule is a prefix, and a
prefix is an interval of the sorted keys. Each URL looks from its own host and
from every parent domain; a sweep over the sorted keys passes on the rules that
are open, and the longest that still covers the key decides.

The sweep is a window within ranges of the key space. A rule that covers
several ranges is opened in each, so a host with a large share of all URLs is
cut at its paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keys per range that the sweep aims at, the most ranges, and keys sampled to place their borders.
RANGE_ROWS, MOST_RANGES, SAMPLE_ROWS = 100_000, 2_000, 20_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow",
                url_column: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are ``(verdict, host, path)``. Of the rules that cover a URL the
    longest decides: ``rule`` is its host and path together, ``verdict`` its
    verdict. Equally long ones don't both cover a URL unless they are equal;
    then the alphabetically first verdict holds. A URL that no rule covers,
    among them null and those without ``://``, has a null ``rule`` and the
    verdict ``default``. All rows stay; columns of these names are replaced.
    """
    spark = pages.sparkSession
    pages = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    seen = pages.select("host", "path").distinct()
    labels = F.reverse(F.split("host", r"\."))
    domain = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, 1, n), ".")))
    # A blank sorts before all that a host may hold, so a domain's paths are one interval.
    keys = seen.select("host", "path", domain.alias("domain")).withColumn("key", F.concat_ws(" ", "domain", "path"))

    given = spark.createDataFrame(list(rules), "verdict string, host string, path string") \
        .groupBy("host", "path").agg(F.min("verdict").alias("verdict")) \
        .select(F.concat_ws(" ", _reversed(F.col("host")), "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict")
    # The stack that is open at each rule: itself and the rules whose keys start its own.
    starts = given.select(F.col("key").alias("at"), F.explode(F.transform(
        F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", F.lit(1), n))).alias("key"))
    stacks = starts.join(given, "key").groupBy("at").agg(F.collect_list(F.struct(
        F.length("key").alias("size"), "key", "rule", "verdict")).alias("stack"))

    total = seen.count()
    ranges = max(1, min(MOST_RANGES, total // RANGE_ROWS * 3))
    sample = [] if ranges == 1 else sorted(r["key"] for r in keys.where(
        F.pmod(F.xxhash64("key"), F.lit(1 << 20)) <= (1 << 20) * min(1.0, SAMPLE_ROWS / (3 * total)))
        .select("key").limit(2 * SAMPLE_ROWS).collect())
    borders = sorted({sample[len(sample) * i // ranges] for i in range(1, ranges)} if sample else set())
    place = lambda key: F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= key)) if borders else F.lit(0)

    opened = stacks.withColumn("range", F.explode(F.sequence(
        place(F.col("at")), place(F.concat("at", F.lit("\U0010ffff")))))).withColumn("looks", F.lit(0))
    swept = keys.select(F.col("key").alias("at"), "host", "path", place(F.col("key")).alias("range"), F.lit(1).alias("looks")) \
        .unionByName(opened, allowMissingColumns=True)
    sweep = Window.partitionBy("range").orderBy("at", "looks").rowsBetween(Window.unboundedPreceding, 0)
    # The last rule opened may have closed; those below it that still cover the key are all that do.
    covering = F.filter(F.last("stack", ignorenulls=True).over(sweep), lambda r: F.startswith(F.col("at"), r["key"]))
    longest = F.struct(F.length("rule.rule").alias("size"), "rule.rule", "rule.verdict")
    decided = swept.withColumn("rule", F.array_max(covering)).where("looks = 1 and rule is not null") \
        .groupBy("host", "path").agg(F.max(longest).alias("found"))
    return pages.drop("rule", "verdict", "found").join(decided, ["host", "path"], "left").select(
        *[c for c in pages.columns if c not in ("rule", "verdict", "found")], F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
