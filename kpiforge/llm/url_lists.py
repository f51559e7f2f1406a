"""URL lists over time: captures judged by the list entries active when they were fetched.

A list is a history of dated entries for hosts and paths.  The entries of one key
become validity intervals, and every capture looks up its host, parent domains and
path beginnings as of its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from kpiforge.llm.frames import free_name


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals ``(key, action, valid_from, valid_to)`` from ``entries(key, action, listed_at)``.

    An entry holds until the next one of its key; ``valid_to`` is NULL for the last.
    The action ``remove`` ends an entry without a successor.  Of entries with one key
    and time the last action in alphabetical order counts, so ``remove`` wins.  Keys
    are compared in lower case without a final slash; entries without key, action or
    time are ignored.
    """
    cleaned = entries.select(F.regexp_replace(F.lower("key"), "/+$", "").alias("key"), "action", F.col("listed_at").alias("valid_from"))
    dated = cleaned.dropna().groupBy("key", "valid_from").agg(F.max("action").alias("action"))
    until = F.lead("valid_from").over(Window.partitionBy("key").orderBy("valid_from"))
    return dated.withColumn("valid_to", until).where("action <> 'remove'").select("key", "action", "valid_from", "valid_to")


def url_keys(url: Column) -> Column:
    """Keys under which a list may hold a URL: its host, the domains above it, and the host with each path beginning."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    path = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1))
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    paths = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Verdict for every row of ``captures(url, fetched_at, ...)`` by the entries active at its fetch time.

    Adds ``matched_key``, ``action`` and ``listed_since`` of the longest active key,
    all NULL if none is active, and ``blocked``.  Columns of ``captures`` with these
    names are replaced.  Captures without a readable URL or a time match nothing.

    Distinct pairs of URL and time are looked up once, so repeated captures of a
    common page cost one lookup; keys with many captures are split by the join.
    """
    captures = captures.drop("matched_key", "action", "listed_since", "blocked")
    url, at = free_name(captures, "_url"), free_name(captures, "_at")
    lookups = captures.select(F.col("url").alias(url), F.col("fetched_at").alias(at)).dropna().distinct()
    keys = lookups.select(url, at, F.explode_outer(url_keys(F.col(url))).alias("key"))
    active = (F.col(at) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    hits = keys.join(validity_intervals(entries).withColumnRenamed("key", "matched_key"), (F.col("key") == F.col("matched_key")) & active)
    found = F.struct(F.length("matched_key").alias("n"), "matched_key", "action", F.col("valid_from").alias("listed_since"))
    best = hits.groupBy(url, at).agg(F.max(found).alias("best"))
    best = best.select(url, at, "best.matched_key", "best.action", "best.listed_since")
    judged = captures.join(best, (F.col("url") == F.col(url)) & (F.col("fetched_at") == F.col(at)), "left").drop(url, at)
    return judged.withColumn("blocked", F.coalesce(F.col("action") == "block", F.lit(False)))
