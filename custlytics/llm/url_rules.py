"""Allow and block rules on URLs.

A rule names a host with all its subdomains and the start of a path.  With the
labels of hosts in reverse order, the subdomains of a host are one interval of
the sorted keys, and intervals of rules are nested or apart.  So one sweep over
URLs and rules in key order judges everything: a stack holds the rules whose
interval is open, and a URL takes the longest of them whose path fits.

The keys are cut into ranges of about equal numbers of URLs.  A range gets its
own URLs and every rule whose interval reaches into it, and sweeps alone.  The
path and a hash follow the host in the key, so a host with many URLs spans
several ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from custlytics.llm.frames import lower_ascii, read_text_table

#: Rules for the shop's crawl: verdict, host, path.
CRAWL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
DEFAULT_VERDICT = "allow"

#: Sampled keys per range, and the largest number of ranges.
SAMPLED_PER_RANGE, MOST_RANGES = 100, 2000
AFTER_ALL = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z
    in lower case; empty for null and for URLs without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _range_bounds(urls: DataFrame) -> list[str]:
    """Keys that cut the URLs into ranges of about equal size.

    They come from a sample of about SAMPLED_PER_RANGE keys for each range.
    Where they fall decides which task judges a URL, never the verdict.
    """
    partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(partitions, MOST_RANGES)
    if ranges < 2:
        return []
    share = min(1.0, SAMPLED_PER_RANGE * ranges / max(1, urls.count()))
    keys = sorted(row.key for row in urls.select("key").sample(share, seed=3).collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []


def _ranges_of(first: Column, last: Column, bounds: list[str]) -> Column:
    """Numbers of the ranges from the one with ``first`` to the one with ``last``."""

    @F.pandas_udf("array<int>")
    def placed(lows: pd.Series, highs: pd.Series) -> pd.Series:
        return pd.Series(
            [
                list(range(bisect_right(bounds, low), bisect_right(bounds, high) + 1))
                for low, high in zip(lows, highs)
            ]
        )

    return placed(first, last)


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge the URLs of sorted ranges; rules come before the URLs they cover."""
    within, stack = None, []
    for batch in batches:
        rules, verdicts = [], []
        for part, key, is_url, path, rule, verdict in zip(
            batch["part"], batch["key"], batch["is_url"], batch["path"], batch["rule"], batch["verdict"]
        ):
            if part != within:
                within, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            fits = [r for r in stack if path.startswith(r[1])] if is_url else []
            best = max(fits, key=lambda r: (len(r[2]), len(r[0])), default=(None,) * 4)
            if not is_url:
                stack.append((key, path, rule, verdict))
            rules.append(best[2])
            verdicts.append(best[3])
        judged = batch[["page_id", "host", "path"]].assign(rule=rules, verdict=verdicts)
        yield judged[batch["is_url"]]


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT
) -> DataFrame:
    """The verdict on every row of ``pages``.

    Reads page_id and url of ``pages``; verdict, host and path of ``rules``
    (hosts in lower case).  Returns page_id, host, path, rule (host and path of
    the rule that decides) and verdict.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest wins, of
    equally long ones the one with the longer host.  URLs that no rule fits get
    ``default``, as do null URLs and those without a host.  Repeated rows are
    judged each; rules may be in any order and may repeat.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    spread = F.concat(
        host_key(F.col("host")), F.lit("\0"), "path", F.lit("\0"), F.hex(F.xxhash64("page_id"))
    )
    urls = urls.withColumn("key", spread)
    bounds = _range_bounds(urls)
    id_type = urls.schema["page_id"].dataType
    # pandas would read whole numbers beside nulls as floats, which round large ids.
    page_id = "string" if isinstance(id_type, IntegralType) else id_type.simpleString()
    urls = urls.withColumn("page_id", F.col("page_id").cast(page_id))
    columns = ["part", "key", "is_url", "page_id", "host", "path", "rule", "verdict"]
    none = F.lit(None).cast("string")
    key = F.when(F.col("host") == "", "").otherwise(host_key(F.col("host")))
    placed_rules = (
        rules.select("verdict", "host", "path", key.alias("key"))
        .distinct()
        .withColumn("part", F.explode(_ranges_of(F.col("key"), F.concat("key", F.lit(AFTER_ALL)), bounds)))
        .withColumns(
            {
                "is_url": F.lit(False),
                "page_id": F.lit(None).cast(page_id),
                "rule": F.concat("host", "path"),
            }
        )
        .select(columns)
    )
    placed_urls = (
        urls.withColumn("part", _ranges_of(F.col("key"), F.col("key"), bounds)[0])
        .withColumns({"is_url": F.lit(True), "rule": none, "verdict": none})
        .select(columns)
    )
    judged = (
        placed_urls.unionByName(placed_rules)
        .repartition("part")
        .sortWithinPartitions("part", "key", "is_url", "path", "verdict")
        .mapInPandas(_sweep, f"page_id {page_id}, host string, path string, rule string, verdict string")
    )
    return judged.withColumn("page_id", F.col("page_id").cast(id_type)).fillna(default, ["verdict"])


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URLs of all pages by the crawl rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string")
    return judge_urls(read_text_table(spark, data_dir, "pages"), rules)
