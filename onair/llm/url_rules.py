"""URL filtering by a sort-merge join of URLs with nested host rules.

A host's labels in reverse (``com.example.www.``) turn "this host and all its
subdomains" into an interval of sort keys, and the intervals of two rules nest
or lie apart.  URLs and rules are sorted together and swept once: a stack
keeps the rules whose interval is still open, each with its paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from onair.llm.batches import keep_batches_small
from onair.llm.ranges import first_and_last_range, split_points
from onair.session import shuffle_partitions

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _OpenRules:
    """The stack of host rules around the current sort key."""

    def __init__(self) -> None:
        #: Host key, rules by path, and the lengths of these paths.
        self._stack: list[tuple[str, dict[str, tuple[int, str, str]], set[int]]] = []

    def _close(self, key: str) -> None:
        while self._stack and not key.startswith(self._stack[-1][0]):
            self._stack.pop()

    def add(self, key: str, host: str, path: str, verdict: str) -> None:
        self._close(key)
        if not self._stack or self._stack[-1][0] != key:
            self._stack.append((key, {}, set()))
        _, paths, sizes = self._stack[-1]
        if path not in paths or verdict == "block":
            paths[path] = (len(host) + len(path), host + path, verdict)
            sizes.add(len(path))

    def longest(self, key: str, path: str) -> tuple[str | None, str | None]:
        """Rule and verdict of the longest fitting rule; of equally long ones, that of the longer host."""
        self._close(key)
        best = (0, None, None)
        for _, paths, sizes in self._stack:
            fitting = [paths[path[:n]] for n in sizes if n <= len(path) and path[:n] in paths]
            best = max(fitting + [best], key=lambda rule: rule[0])
        return best[1:]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules = _OpenRules()
    for batch in batches:
        rows, found = [], []
        keys, hosts, paths, verdicts = (batch.column(c).to_pylist() for c in ("key", "host", "path", "verdict"))
        for i, (key, host, path, verdict) in enumerate(zip(keys, hosts, paths, verdicts)):
            if verdict is not None:
                rules.add(key, host, path, verdict)
            else:
                rows.append(i)
                found.append(rules.longest(key, path))
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("page").take(rows), batch.column("host").take(rows), batch.column("path").take(rows),
             pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())],
            ["page", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of every URL.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule
    fits its host and all subdomains where the URL's path starts with the
    rule's.  The longest fitting rule decides, ``default`` where none fits; of
    rules with one host and path, block wins.  A null URL, or one without
    ``://``, has an empty host and path and gets ``default``.  Repeated rows are
    judged each on its own.  Columns of ``pages`` with one of the four names are
    replaced.  All columns of ``pages`` are shuffled, so pass only those needed.

    Rows are dealt to ranges of the sort key that hold about equally many
    URLs; a host with more URLs than that has several ranges.  A rule goes to
    each range that its interval touches.
    """
    keep_batches_small(pages.sparkSession)
    parts = shuffle_partitions(pages.sparkSession)
    urls = pages.select(F.struct(*pages.columns).alias("page"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path")).withColumn("key", host_key(F.col("host")))
    splits = split_points(urls.select("key"), parts)
    spread = F.pmod(F.xxhash64("path", "page"), F.lit(parts))
    urls = (urls.withColumn("_at", first_and_last_range(F.col("key"), splits))
                .withColumn("range", (F.col("_at.first") + F.pmod(spread, F.col("_at.last") - F.col("_at.first") + 1)).cast("int"))
                .select("range", "key", "host", "path", F.lit(None).cast("string").alias("verdict"), "page"))
    named = rules.select(F.lower("host").alias("host"), "path", "verdict").where(
        "host is not null and path is not null and verdict is not null").withColumn("key", host_key(F.col("host")))
    # An interval ends before the key whose last dot is replaced by the next character.
    end = F.expr("concat(left(key, length(key) - 1), '/')")
    named = (named.withColumn("_from", first_and_last_range(F.col("key"), splits)).withColumn("_to", first_and_last_range(end, splits))
                  .select(F.explode(F.sequence("_from.first", "_to.last")).alias("range"), "key", "host", "path", "verdict",
                          F.lit(None).cast(urls.schema["page"].dataType).alias("page")))
    result = urls.select("page", "host", "path", F.lit("").alias("rule"), F.lit("").alias("verdict")).schema
    for field in result:
        field.nullable = True
    judged = (named.unionByName(urls).repartitionById(parts, "range")
                   .sortWithinPartitions("key", F.col("verdict").isNull())
                   .mapInArrow(_sweep, result))
    kept = [F.col("page").getField(c).alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
