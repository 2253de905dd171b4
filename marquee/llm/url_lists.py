"""URL filtering against lists that change over time.

A list is a log of dated entries that add, allow or remove a rule.  Each entry
holds until the next one for the same rule, which gives validity intervals.
Every capture is then judged by the rules that were active when it was
fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

URL_PARTS = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(rule, action, valid_from, valid_to) from a log of (rule, action, listed_at).

    ``action`` is ``block``, ``allow`` or ``remove``.  An interval includes its
    start and ends before ``valid_to``, which is null while it lasts.  Entries of
    the same rule and time count as the last one by name, so ``remove`` wins over
    ``block`` and that over ``allow``.  Entries with a null are left out.
    """
    known = (entries.select(F.lower(F.trim("rule")).alias("rule"), "action", "listed_at").dropna()
             .groupBy("rule", "listed_at").agg(F.max("action").alias("action")))
    following = F.lead("listed_at").over(Window.partitionBy("rule").orderBy("listed_at"))
    return (known.withColumn("valid_to", following).where(F.col("action") != "remove")
            .select("rule", "action", F.col("listed_at").alias("valid_from"), "valid_to"))


def matching_rules(url: Column) -> Column:
    """All rules that would cover a URL, the most general first.

    They are the host without any of its leading labels, and the host with each
    leading part of the path.
    """
    host = F.lower(F.regexp_extract(url, URL_PARTS, 1))
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, URL_PARTS, 2)), "/"), lambda s: s != "")
    hosts = F.transform(F.sequence(F.size(labels), F.lit(1), F.lit(-1)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size(steps)),
                        lambda i: F.concat_ws("/", host, F.slice(steps, 1, i)))
    return F.when(host != "", F.array_distinct(F.concat(hosts, paths)))


def filter_urls(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url",
                fetched_at: str = "fetched_at") -> DataFrame:
    """Judge every capture by the list as it was at its fetch time.

    Returns key, url, fetched_at, blocked, rule and valid_from.  Of the active
    rules that cover a URL the longest decides; rule and valid_from are null
    where there is none.  Captures with a null time, or a URL that is null or has
    no host, are covered by no rule.  Rows that are equal in all three columns
    give one row.  Rule text is compared without case.

    The join is on the rule, so Spark sends a small list to all tasks and splits
    a host that most captures share; a rule's intervals don't overlap, so a
    capture meets each rule at most once.
    """
    rows = captures.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(fetched_at).alias("at"))
    asked = rows.withColumn("asked", F.explode_outer(matching_rules(F.col("url"))))
    lists = validity_intervals(entries)
    active = ((F.col("asked") == F.col("rule")) & (F.col("at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to"))))
    # Length decides; equal lengths can't differ, as all rules of a URL share its host.
    deciding = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule"), "rule", "action", "valid_from")))
    return (asked.join(lists, active, "left").groupBy("key", "url", "at").agg(deciding.alias("by"))
            .select(F.col("key").alias(key), F.col("url").alias(url), F.col("at").alias(fetched_at),
                    F.coalesce(F.col("by.action") == "block", F.lit(False)).alias("blocked"), "by.rule", "by.valid_from"))
