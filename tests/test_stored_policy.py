"""Policies that are stored and loaded, and their test month by month."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from curbside.plans import training
from curbside.plans.rules import feature_rows
from curbside.sources import tables


def test_backtest_counts_and_beats_the_constant_policies(spark, sf_small):
    got = {str(r.month): r for r in training.policy_backtest(spark, sf_small, "2020-02,2020-05,2021-01").collect()}
    rows = feature_rows(spark, sf_small)
    for month, r in got.items():
        own = rows.where(F.trunc("arrival_time", "month") == month)
        assert r.train_rows == rows.where(F.col("arrival_time") < month).count() and r.rows == own.count()
        assert r.violations == own.where("in_violation = 1").count() >= r.tp and r.tn <= r.rows - r.violations
    assert list(got) == ["2020-02-01", "2020-05-01", "2021-01-01"] and got["2021-01-01"].mean_reward is None
    known = [r for r in got.values() if r.rows]
    total = sum(10 * r.tp + r.tn for r in known)
    assert total >= sum(10 * r.violations for r in known) and total >= sum(r.rows - r.violations for r in known)


def test_a_month_without_earlier_rows_flags_all(spark, sf_tiny):
    row = training.policy_backtest(spark, sf_tiny, "2020-01").first()
    assert row.train_rows == 0 and row.tp == row.violations > 0 and row.tn == 0
