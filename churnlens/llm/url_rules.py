"""Allow and block rules for URLs, matched by a range join on reversed hosts.

``news.example.net`` becomes ``net.example.news.``; a host and all its
subdomains then share a prefix, which is an interval of the sorted keys.  Such
intervals are nested or apart.  A sweep over hosts and rules in key order
therefore needs only a stack of the rules whose interval is still open.

Only distinct hosts are swept, so a host with most of the pages is one row.
Key ranges are dealt over tasks, and a rule goes to every range that its
interval reaches.  A host's open rules are then joined to its pages, where the
path decides.

Defined results: a null URL or one without ``://`` has an empty host and path
and gets the default verdict; so does an empty table's every (absent) row.
Among the rules that fit, the one with the longest text wins; ties go to the
longer host, then to the block rule.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path)
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Sorts after every character a host can hold.
_LAST = "\U0010ffff"


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host (up to ``/``, ``?``, ``#``) and path (up to ``?``, ``#``) after the first ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def host_key(host: Column) -> Column:
    """Labels from the last to the first, each closed by a full stop."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def open_rules(hosts: DataFrame, rules: DataFrame, ranges: int) -> DataFrame:
    """``(host, fits)``: for each distinct host with any, the rules whose host is the same or above it."""
    hosts = hosts.select("host").distinct().select("host", host_key(F.col("host")).alias("key"))
    # At most 50 keys for each range come to the driver, chosen by hash: they only place the borders.
    sample = hosts.orderBy(F.xxhash64("key")).limit(50 * ranges).orderBy("key").collect()
    borders = [row.key for row in sample[50::50]]

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(borders, k)).astype("int32")

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: list(range(bisect_right(borders, k), bisect_left(borders, k + _LAST) + 1)))

    rule = F.struct("verdict", F.col("host").alias("rule_host"), "path")
    events = hosts.select(range_of("key").alias("range"), "key", "host", F.lit(None).cast("struct<verdict:string,rule_host:string,path:string>").alias("rule")).unionByName(
        rules.withColumn("key", host_key(F.col("host"))).select(F.explode(ranges_of("key")).alias("range"), "key", F.lit(None).cast("string").alias("host"), rule.alias("rule"))
    )

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, stack = None, []
        for batch in batches:
            found = []
            for part, key, host, rule in zip(batch["range"], batch["key"], batch["host"], batch["rule"]):
                if part != place:
                    place, stack = part, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    stack.append((key, rule))
                elif stack:
                    found.append((host, [r for _, r in stack]))
            yield pd.DataFrame(found, columns=["host", "fits"])

    in_order = events.repartition(ranges, "range").sortWithinPartitions("range", "key", F.col("rule").isNull())
    return in_order.mapInPandas(sweep, "host string, fits array<struct<verdict:string,rule_host:string,path:string>>")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", ranges: int | None = None) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, the winning ``rule`` (or null) and the ``verdict``.

    ``ranges`` is the number of key ranges to sweep side by side, by default as many as a shuffle has partitions.
    """
    ranges = ranges or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    fitting = F.filter(F.col("fits"), lambda r: F.col("path").startswith(r["path"]))
    ranked = F.transform(fitting, lambda r: F.struct((F.length(r["rule_host"]) + F.length(r["path"])).alias("n"), F.length(r["rule_host"]).alias("m"), r["verdict"].alias("verdict"), F.concat(r["rule_host"], r["path"]).alias("rule")))
    judged = pages.join(open_rules(pages, rules, ranges), "host", "left").withColumn("best", F.array_max(ranked))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of ``pages`` under the standing rules."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rule_table(spark))
