"""Plan shapes: pushdown, pruning, no Python in relational jobs, skew handling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbside.functions.skew import join_dimension, join_spreading_hot_keys
from curbside.operators import rules as rule_ops
from curbside.plans import dashboard, rules, similarity


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf_tiny):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(dashboard.top_bays_by_total(spark, sf_tiny))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    # The date-range predicates become timestamp ranges that can skip row groups.
    for pushed in ["EqualTo(in_violation,1)", "GreaterThanOrEqual(departure_time,2020-01-01",
                   "LessThan(arrival_time,2020-02-01"]:
        assert pushed in plan
    assert "ReadSchema: struct<arrival_time:timestamp,departure_time:timestamp,bay_id:bigint," \
           "in_violation:int>" in plan


def test_rule_resolution_does_not_shuffle_stays_when_rules_are_small(spark, sf_tiny):
    plan = _plan(rules.resolve_stay_rules(spark, sf_tiny))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_hot_bay_is_split_and_results_stay_exact(spark):
    # Made-up stays: bay 0 holds a third of all rows; every bay has one all-week rule.
    # The rule sets are joined as a large dimension would be: hot bays spread.
    n, bays = 60000, 500
    stays = (spark.range(n)
             .select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % bays)
                     .alias("bay_id"),
                     F.lit(1).cast("bigint").alias("device_id"),
                     F.timestamp_seconds(F.lit(1578474000) + F.col("id") % 3600).alias("arrival_time"),
                     F.timestamp_seconds(F.lit(1578477600) + F.col("id") % 3600).alias("departure_time"),
                     F.lit(0).alias("in_violation"), F.lit(1).alias("vehicle_present")))
    slot_cols = {f"{f}{k}": None for f in ["description", "disability_ext", "duration",
                                           "effective_on_ph", "end_time", "exemption",
                                           "from_day", "start_time", "to_day", "type_desc"]
                 for k in range(1, 7)}
    record = {**slot_cols, "from_day1": 0, "to_day1": 6, "start_time1": "00:00:00",
              "end_time1": "00:00:00", "effective_on_ph1": 1, "type_desc1": "2P"}
    cols = ["bay_id", "device_id"] + list(slot_cols)
    rules_df = spark.createDataFrame([tuple([b, 1] + [record[c] for c in cols[2:]])
                                      for b in range(bays)],
                                     ", ".join(f"{c} {_type(c)}" for c in cols))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        out = join_spreading_hot_keys(stays, rule_ops.rule_sets(rules_df), "bay_id", "left", 2000)
        out = out.withColumn("slot", F.get(F.col("rules"), 0)["slot"])
        per_task = (out.groupBy(F.spark_partition_id().alias("p"))
                    .agg(F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col("slot") == 1).alias("matched")).collect())
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(r.rows for r in per_task) == n and sum(r.matched for r in per_task) == n
    # Bay 0 alone holds n / 3 rows; unsplit, its task would hold all of them plus
    # its share of the other bays. Split, no task holds even the hot bay's third.
    assert max(r.rows for r in per_task) < n / 3


def _type(col: str) -> str:
    if col in ("bay_id", "device_id"):
        return "bigint"
    if col.rstrip("123456") in ("disability_ext", "duration", "effective_on_ph", "from_day",
                                "to_day"):
        return "int"
    return "string"


def test_dimension_join_broadcasts_only_below_the_bound(spark):
    fact = spark.range(1000).select((F.col("id") % 10).alias("k"))
    dim = spark.range(10).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    small = join_dimension(fact, dim, "k", "left", max_broadcast_rows=100)
    large = join_dimension(fact, dim, "k", "left", rows_per_task=50, max_broadcast_rows=5)
    assert "BroadcastHashJoin" in _plan(small)
    assert "_salt" in large._jdf.queryExecution().analyzed().toString()
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.select("k", "v").collect()))
