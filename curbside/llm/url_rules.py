"""Allow or block urls by host and path rules, with a sort-merge range join.

A rule names a host and the start of a path; it fits the host, all its subdomains
and every path that begins so. Read from the top-level domain down, all hosts below
a rule's host start with the same text, so the rule covers one interval of the
sorted urls ("com.example." to "com.example/"). Urls and rules are dealt into ranges of
that order, each rule to all ranges it reaches into, and each range is swept once: a stack holds
the rules whose interval is open, nested by host, and the longest fitting rule wins.

Rules and urls may both be large. The range bounds come from a bounded sample,
which affects only how even the ranges are; rows with one url are spread by their id.

Defined results: a null url or one without ``://`` has an empty host and path; a url
that no rule fits is allowed and has a null rule; of equal rules that disagree, block wins;
repeated rows are each judged.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_CHARS = 200
SAMPLES_PER_RANGE = 50
VERDICTS = "id bigint, host string, path string, rule string, verdict string"
VERDICT_TYPE = pa.schema([("id", pa.int64()), *((c, pa.string()) for c in ("host", "path", "rule", "verdict"))])

#: Host, start of the path, verdict.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
              ("org", "/fr/", "allow")]


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise(F.lit(""))


def split_urls(urls: DataFrame, id_col: str, url_col: str) -> DataFrame:
    """(id, host, path) of each url; only A-Z change case."""
    rest = urls.select(F.col(id_col).alias("id"), F.col(url_col).alias("_url")).select(
        "id", F.coalesce(_after_scheme(F.col("_url")), F.lit("")).alias("rest"))
    host = F.regexp_extract("rest", "^[^/?#]*", 0)
    return rest.select("id", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
                       F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))


def host_key(host: Column) -> Column:
    """The host's labels from the top-level domain down, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Judge the urls of sorted ranges; rules come before the urls they cover."""
    stack: list[tuple[str, dict[str, tuple[str, str]]]] = []
    current = None
    for batch in batches:
        out = []
        for part, key, id, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
            if part != current:
                stack, current = [], part
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}))
                rules = stack[-1][1]
                if path not in rules or verdict == "block":
                    rules[path] = (f"{host}{path}", verdict)
                continue
            best = (None, "allow")
            for _, rules in stack:
                for size in sorted({len(p) for p in rules}):
                    found = rules.get(path[:size])
                    if found and len(found[0]) >= len(best[0] or ""):
                        best = found
            out.append((id, host, path, *best))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), VERDICT_TYPE.types)],
                                             schema=VERDICT_TYPE)


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               ranges: int | None = None) -> DataFrame:
    """(id, host, path, rule, verdict) of every url. ``rules``: host, path, verdict (allow or block)."""
    spark = urls.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = split_urls(urls, id_col, url_col).withColumn("key", F.concat(host_key(F.col("host")), "path"))
    place = F.concat(F.substring("key", 1, KEY_CHARS), F.lit("\0"), F.hex(F.xxhash64("id")))
    sample = sorted(r[0] for r in rows.select(place.alias("place"), F.xxhash64("id", "key").alias("draw"))
                    .orderBy("draw").limit(ranges * SAMPLES_PER_RANGE).select("place").collect())
    bounds = sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]

    @F.arrow_udf("int")
    def part_of(places: pa.Array) -> pa.Array:
        return pa.array([bisect_right(bounds, p) for p in places.to_pylist()], pa.int32())

    marks = rules.select(host_key(F.col("host")).alias("key"), "host", "path", "verdict")
    low = F.substring("key", 1, KEY_CHARS)
    reach = F.sequence(part_of(low), part_of(F.concat(low, F.lit("\U0010ffff"))))
    columns = ["part", "key", "id", "host", "path", "verdict"]
    both = (rows.withColumn("part", part_of(place)).withColumn("verdict", F.lit(None).cast("string")).select(columns)
            .unionByName(marks.withColumn("part", F.explode(reach)).withColumn("id", F.lit(None).cast("bigint"))
                         .select(columns)))
    return (both.repartition(ranges, "part").sortWithinPartitions("part", "key", F.col("verdict").desc_nulls_last())
            .mapInArrow(sweep, VERDICTS))


def url_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every page by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, rules).withColumnRenamed("id", "page_id")
