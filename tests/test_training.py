"""Training jobs: reference SQL, sampling laws and the policy's reward law."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from curbside.operators import features as fops
from curbside.plans import training as t
from curbside.plans import training_sql as sql
from curbside.plans.rules import feature_rows
from tests.sql_check import assert_same_rows, duck

CASES = [
    ("impute_and_scale", sql.IMPUTE_AND_SCALE_SQL),
    ("window_position", sql.WINDOW_POSITION_SQL),
    ("attach_embeddings", sql.ATTACH_EMBEDDINGS_SQL),
    ("reward_summary", sql.REWARD_SUMMARY_SQL),
    ("confusion_counts", sql.CONFUSION_COUNTS_SQL),
    ("constant_policy_rewards", sql.CONSTANT_POLICY_REWARDS_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, query):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(t, name)(spark, tables_dir), duck(tables_dir), query)


def test_random_instant_laws(spark, sf_small):
    rows = t.random_instant(spark, sf_small)
    span = F.unix_seconds("departure_time") - F.unix_seconds("arrival_time")
    pos = (F.unix_seconds("instant") - F.unix_seconds("arrival_time")) / span
    stats = rows.agg(
        F.count_if((F.col("instant") < F.col("arrival_time"))
                   | (F.col("instant") > F.col("departure_time"))).alias("outside"),
        F.avg(F.when(span >= 60, pos)).alias("mean_pos")).first()
    assert stats.outside == 0
    assert abs(stats.mean_pos - 0.5) <= 0.01
    # Same seed and rows give the same instants whatever the partitioning.
    again = fops.random_instant(feature_rows(spark, sf_small).where("split = 'train'")
                                .repartition(3), 42)
    a = sorted(map(repr, rows.collect()))
    b = sorted(map(repr, again.select("bay_id", "arrival_time", "departure_time",
                                      "instant").collect()))
    assert a == b


def test_thinning_keeps_expected_count(spark, sf_small):
    train = feature_rows(spark, sf_small).where("split = 'train'")
    minutes = fops.stay_minutes(train)
    expected = train.agg(F.sum(F.when(minutes > 0.99, (1 - 0.99 / minutes) ** 2)
                               .otherwise(0.0))).first()[0]
    kept = t.thin_by_duration(spark, sf_small)
    assert kept.where(fops.stay_minutes(kept) <= 0.99).count() == 0
    assert abs(kept.count() - expected) <= 4 * math.sqrt(expected)


def test_impute_example(spark):
    df = spark.createDataFrame([(1, None, None, None, 3, 60, None)],
                               "bay_id long, in_violation int, vehicle_present int, "
                               "effective_on_ph int, week_day int, duration int, disability_ext int")
    row = fops.impute_and_scale(df).first()
    assert (row.week_day, round(row.log_duration, 6), row.log_disability_ext) == (0.5, 0.513859, 0.0)
    assert (row.in_violation, row.vehicle_present, row.effective_on_ph) == (0, 0, 0)


def test_window_position_examples(spark):
    import datetime as dt
    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 8, 9, 30), 27000, 66600), (dt.datetime(2020, 1, 8, 20, 0), 66600, 0),
         (dt.datetime(2020, 1, 8, 20, 0), None, None)],
        "arrival_time timestamp, start_s int, end_s int")
    got = [(round(r.hr_from_start * 24, 9), round(r.hr_to_end * 24, 9), round(r.hr * 24, 9))
           for r in fops.window_position(df, "arrival_time").collect()]
    assert got == [(2.0, 9.0, 9.0), (0.0, 0.0, 20.0)]


def test_policy_beats_both_constant_policies(spark, sf_small):
    result = t.evaluate_violation_policy(spark, sf_small).first()
    assert result.tp + result.fp + result.tn + result.fn == result.rows
    held_out = feature_rows(spark, sf_small).where("split = 'test'")
    assert result.rows == held_out.count()
    assert result.tp + result.fn == held_out.where("in_violation = 1").count()
    always = 10 * (result.tp + result.fn) / result.rows
    never = (result.tn + result.fp) / result.rows
    assert result.mean_reward >= max(always, never)


def test_training_sample_is_a_small_repeatable_fraction(spark, sf_small):
    one = t.draw_training_sample(spark, sf_small)
    two = t.draw_training_sample(spark, sf_small)
    assert sorted(map(repr, one.collect())) == sorted(map(repr, two.collect()))
    assert one.count() < feature_rows(spark, sf_small).where("split = 'train'").count() * 0.05


def test_seeded_steps_ignore_partitioning(spark, sf_small):
    train = feature_rows(spark, sf_small).where("split = 'train'")
    vecs = t._bay_vectors(spark, sf_small)
    for step in (lambda df: fops.thin_by_duration(df, 42),
                 lambda df: fops.bernoulli_sample(df, 0.05, 42),
                 lambda df: fops.training_sample(df, vecs, "train", 0.05, 42)):
        a = sorted(map(repr, step(train).collect()))
        b = sorted(map(repr, step(train.repartition(5, "arrival_time")).collect()))
        assert a == b and a


def test_training_rows_are_dealt_out_in_bounded_numbers(spark, monkeypatch):
    monkeypatch.setattr(t, "ROWS_PER_TASK", 500)
    known = {"split": F.lit("train"), "bay_id": F.col("id"), "arrival_time": F.timestamp_seconds("id")}
    stored = spark.range(0, 2000, 1, 1).select(*[known.get(c, F.lit(None).cast("int")).alias(c) for c in fops.FEATURE_COLUMNS])
    rows = t.observations(stored, spark.createDataFrame([(1, [0.5] * 32)], "bay_id long, emb array<float>"), "train")
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 600
