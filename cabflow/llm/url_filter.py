"""Allow and block rules for URLs, applied by a sort-merge range join.

A host is written with its labels reversed and a dot after each
(``www.example.com`` is ``com.example.www.``). The hosts a rule covers, its
own and all subdomains, are then exactly the keys that start with the rule's
key: an interval in sorted order. Intervals of rules are nested or disjoint,
so one sweep over pages and rules in key order meets all rules of a page as
a stack, from the widest to the narrowest, and the page's path picks among
them.

Pages are dealt into ranges of the order. A range gets the rules that begin
in it and those still open at its start, which all contain one another; a
host has few labels, so these are few, however many rules there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import common

#: Host, path and verdict of the rules applied to the crawl.
CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Pages sampled for each range to find where ranges begin.
SAMPLES_PER_RANGE = 64
PAGES_PER_RANGE = 500_000
MAX_RANGES = 10_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _range_starts(pages: DataFrame) -> list[tuple[str, int]]:
    """First key of each range but the first, from a sample whose size follows the number of ranges."""
    count = pages.count()
    ranges = min(MAX_RANGES, max(pages.sparkSession.sparkContext.defaultParallelism, count // PAGES_PER_RANGE + 1))
    wanted = ranges * SAMPLES_PER_RANGE
    sample = sorted(tuple(r) for r in pages.select("key", "spread")
                    .orderBy(F.xxhash64("key", "spread")).limit(wanted).collect())
    step = max(1, len(sample) // ranges)
    return sorted(set(sample[step::step]))


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (with its leading slash) and
    ``verdict``. A rule fits a page on its host or a subdomain whose path
    starts with the rule's. Of several, the longest (host and path
    together) wins, then the one with the longer host, then the smaller
    verdict. Without a rule, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has empty host and path and no rule.
    Repeated pages are judged alike; repeated rules count once; rules with
    a null are ignored. Columns of ``pages`` named like a result are replaced;
    all others pass through the join, so select few.
    """
    import pyarrow as pa

    spark = pages.sparkSession
    results = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c not in results or c == url_col]
    source = pages.select(F.struct(*[F.col(c) for c in kept]).alias("page"), F.col(url_col).alias("url"))
    keyed = source.select("page", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    hashable = [F.col("page")[c] for c, kind in pages.select(kept).dtypes if "map<" not in kind and kind != "variant"]
    keyed = keyed.withColumn("key", host_key(F.col("host"))).withColumn("spread", F.xxhash64("path", *hashable))
    starts = _range_starts(keyed.select("key", "spread"))

    def place(batches):
        """Number of the range of each page."""
        from bisect import bisect_right

        for batch in batches:
            keys = zip(batch.column("key").to_pylist(), batch.column("spread").to_pylist(), strict=True)
            yield batch.append_column("range", pa.array([bisect_right(starts, k) for k in keys], pa.int32()))

    def spread_rules(batches):
        """A row for each range that a rule's interval touches."""
        from bisect import bisect_left

        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                first = bisect_left(starts, (row["key"],))
                last = bisect_left(starts, (row["key"] + "\U0010ffff",))
                rows += [row | {"range": i} for i in range(first, last + 1)]
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema.append(pa.field("range", pa.int32())))

    placed = keyed.mapInArrow(place, common.extended(keyed.schema, "range int"))
    clean = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna()
             .groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
             .withColumn("key", host_key(F.col("host"))))
    intervals = clean.mapInArrow(spread_rules, common.extended(clean.schema, "range int"))
    events = (placed.select("range", "key", F.lit(1).alias("kind"), "page", "host", "path", F.lit("").alias("verdict"))
              .unionByName(intervals.select("range", "key", F.lit(0).alias("kind"), "host", "path", "verdict"),
                           allowMissingColumns=True))
    ordered = events.repartition(len(starts) + 1, "range").sortWithinPartitions("range", "key", "kind")
    schema = common.extended(keyed.select("page", "host", "path").schema, "rule string, verdict string")

    def sweep(batches):
        current, stack = None, []
        for batch in batches:
            column = {c: batch.column(c).to_pylist() for c in ("range", "key", "kind", "host", "path", "verdict")}
            take, rule, verdict = [], [], []
            for i, (at, key, is_page, host, path, says) in enumerate(zip(*column.values(), strict=True)):
                if at != current:
                    current, stack = at, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_page:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}, set()))
                    stack[-1][1][path] = (len(host) + len(path), len(host), host + path, says)
                    stack[-1][2].add(len(path))
                    continue
                fits = [level[path[:n]] for _, level, lengths in stack for n in lengths
                        if n <= len(path) and path[:n] in level]
                best = max(fits, default=(0, 0, None, default))
                take.append(i)
                rule.append(best[2])
                verdict.append(best[3])
            rows = batch.select(["page", "host", "path"]).take(pa.array(take, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             ["page", "host", "path", "rule", "verdict"])

    judged = ordered.mapInArrow(sweep, schema)
    return judged.select(*[F.col("page")[c].alias(c) for c in kept if c not in results], *results)


def crawl_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(CRAWL_RULES), "host string, path string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page."""
    pages = common.read(spark, data_dir, "pages").select("page_id", "url")
    return judge(pages, crawl_rules(spark)).select("page_id", "host", "path", "rule", "verdict")
