"""Training jobs: the repeatable sample steps, observations, the policy and its evaluation.

Inputs are the feature rows of ``curbside.plans.rules`` (train or test split)
and the stored bay vectors. Reference SQL for the exact jobs is in
``curbside.plans.training_sql``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.skew import join_dimension
from curbside.operators import features, policy, vectors
from curbside.plans.graph import train_bay_embeddings
from curbside.plans.rules import feature_rows, write_feature_tables
from curbside.session import run_dir
from curbside.sources import tables

SEED = 42

# Training passes keep observations in memory, about 450 bytes each.
ROWS_PER_TASK = 250_000


def _split(spark: SparkSession, tables_dir: str, split: str) -> DataFrame:
    return feature_rows(spark, tables_dir).where(F.col("split") == split)


def _bay_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vectors.embeddings_of_type(tables.read_vectors(spark, tables_dir))


def random_instant(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """A repeatable uniform moment within each training stay."""
    return features.random_instant(_split(spark, tables_dir, "train"), seed).select(
        "bay_id", "arrival_time", "departure_time", "instant")


def thin_by_duration(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Training stays thinned so longer stays are kept more often and short ones never."""
    rows = _split(spark, tables_dir, "train").select(
        "split", "bay_id", "arrival_time", "departure_time", "in_violation", "vehicle_present")
    return features.thin_by_duration(rows, seed)


def impute_and_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows with NULL flags filled and rule numbers and weekday in [0, 1]."""
    return features.impute_and_scale(_split(spark, tables_dir, "train")).select(
        "bay_id", "arrival_time", "departure_time", "in_violation", "vehicle_present",
        "effective_on_ph", "week_day", "log_duration", "log_disability_ext")


def window_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival moments placed in their rule's daily window; moments outside it dropped."""
    return features.window_position(_split(spark, tables_dir, "train"), "arrival_time").select(
        "bay_id", "arrival_time", "departure_time", "hr_from_start", "hr_to_end", "hr")


def attach_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stay row with its bay's stored vector, NULL where it has none."""
    stays = tables.read_stays(spark, tables_dir).select("bay_id", "arrival_time", "departure_time")
    return features.attach_embeddings(stays, _bay_vectors(spark, tables_dir)).select(
        "bay_id", "arrival_time", "departure_time", "emb")


def draw_training_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                         seed: int = SEED) -> DataFrame:
    """The 1% training sample: random moment, thinning, scaling, window position, bay vector."""
    return features.training_sample(feature_rows(spark, tables_dir),
                                     _bay_vectors(spark, tables_dir), "train", fraction, seed)


def observations(feature_table: DataFrame, bay_vectors: DataFrame, split: str) -> DataFrame:
    """Assembled observations of one split, the moment being the arrival time.

    Training leaves out moments outside their rule's window; every test row is kept to be scored. Training rows are dealt out
    before they get their vectors: stored rows are so small that one task would read millions, and then hold them all.
    """
    rows = feature_table.where(F.col("split") == split)
    if split == "train" and (tasks := -(-rows.count() // ROWS_PER_TASK)) > 1:
        rows = rows.repartition(tasks)
    rows = features.window_position(features.impute_and_scale(rows), "arrival_time",
                                    drop_outside=split == "train")
    rows = features.attach_embeddings(rows, bay_vectors)
    return policy.assemble_observations(rows)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows as 53-value observations with their 0/1 violation label."""
    obs = observations(feature_rows(spark, tables_dir), _bay_vectors(spark, tables_dir), "train")
    return obs.select("bay_id", "arrival_time", "label", "features")


def observation_bounds_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count observations outside the model's declared bounds."""
    return policy.bounds_check(assemble_features(spark, tables_dir))


def _fit_and_score(feature_table: DataFrame, vecs: DataFrame):
    model = policy.train_policy(observations(feature_table, vecs, "train"))
    scored = policy.predict_actions(model, observations(feature_table, vecs, "test"))
    return model, scored.select("bay_id", "arrival_time", "label", "action")


def train_violation_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the policy on the training observations; returns its coefficients and threshold."""
    vecs = _bay_vectors(spark, tables_dir)
    model = policy.train_policy(observations(feature_rows(spark, tables_dir), vecs, "train"))
    coefficients = [float(c) for c in model.coefficients.toArray()]
    rows = ([("intercept", float(model.intercept))]
            + list(zip(policy.INPUTS, coefficients)) + [("threshold", float(model.getThreshold()))])
    return spark.createDataFrame(rows, "term string, value double")


def predict_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the policy and give every held-out row its action."""
    return _fit_and_score(feature_rows(spark, tables_dir), _bay_vectors(spark, tables_dir))[1]


def evaluate_violation_policy(spark: SparkSession, tables_dir: str,
                              out_path: str | None = None) -> DataFrame:
    """Store the feature tables, fit, score every test row, store the model, report the result."""
    base = out_path or run_dir(spark, "policy")
    stored = write_feature_tables(spark, tables_dir, f"{base}/features")
    model, scored = _fit_and_score(stored, _bay_vectors(spark, tables_dir))
    policy.store_policy(model, f"{base}/policy")
    return policy.evaluation(scored)


def retrain_from_scratch(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Learn new bay vectors, then train, store and test the policy with them; no vectors stored earlier are read.

    Below ``out_path`` lie the graph and vectors (``vectors``), the feature tables (``features``) and the policy (``policy``).
    """
    base = out_path or run_dir(spark, "retrained")
    bays = vectors.embeddings_of_type(train_bay_embeddings(spark, tables_dir, f"{base}/vectors"))
    stored = write_feature_tables(spark, tables_dir, f"{base}/features")
    model, scored = _fit_and_score(stored, bays)
    policy.store_policy(model, f"{base}/policy")
    known = join_dimension(stored.where(F.col("split") == "test").select("bay_id"), bays.select("bay_id", F.lit(1).alias("known")), "bay_id")
    counts = known.agg(F.count("known").alias("rows_with_vector")).crossJoin(bays.agg(F.count(F.lit(1)).alias("bays")))  # one row each
    return counts.crossJoin(policy.evaluation(scored)).select(
        "bays", "rows", "rows_with_vector", "mean_reward", "action_rate", "tp", "fp", "tn", "fn")


def score_with_stored_policy(spark: SparkSession, tables_dir: str, policy_path: str | None = None) -> DataFrame:
    """Score every test row with a policy stored earlier, without any fit.

    Without ``policy_path`` a policy is first trained and stored, as ``evaluate_violation_policy`` does.
    """
    if policy_path is None:
        base = run_dir(spark, "policy")
        evaluate_violation_policy(spark, tables_dir, base)
        policy_path = f"{base}/policy"
    rows = observations(feature_rows(spark, tables_dir), _bay_vectors(spark, tables_dir), "test")
    return policy.predict_actions(policy.load_policy(spark, policy_path), rows).select("bay_id", "arrival_time", "label", "action")


def policy_backtest(spark: SparkSession, tables_dir: str, months: str = "2020-02,2020-03,2020-04,2020-05",
                    out_path: str | None = None) -> DataFrame:
    """For each month, train on all that arrived earlier and score every row of the month.

    Rules are resolved and observations assembled once and stored by month, as vectors; each fit reads the earlier months'
    moments inside their rule's window. With nothing earlier to learn from, every row is flagged, the choice that can't miss a
    violation.
    """
    path = f"{out_path or run_dir(spark, 'backtest')}/observations"
    rows = features.window_position(features.impute_and_scale(feature_rows(spark, tables_dir)), "arrival_time", drop_outside=False)
    # Filled in once for each bay and field, so that no list has to be gone through for each stay.
    bays = _bay_vectors(spark, tables_dir).withColumn("emb", F.transform("emb", lambda x: F.coalesce(x.cast("double"), F.lit(0.0))))
    rows = rows.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in policy.OBSERVATION_FIELDS})
    rows = policy.assemble_observations(features.attach_embeddings(rows, bays))
    inside = (F.col("hr_from_start") >= 0) & (F.col("hr_to_end") >= 0)
    rows = policy.with_vectors(rows).select("label", "_x", inside.alias("inside"), F.trunc("arrival_time", "month").alias("month"))
    tables.write_table(rows, path, partition_by=["month", "inside"])
    stored = spark.read.schema(rows.schema).parquet(path)
    results = []
    for name in months.split(","):
        month = F.lit(f"{name}-01").cast("date")
        earlier, own = stored.where(F.col("month") < month), stored.where(F.col("month") == month)
        known = earlier.where("inside")
        scored = (own.withColumn("action", F.lit(1)) if known.isEmpty()
                  else policy.predict_actions(policy.train_policy(known), own))
        count = F.broadcast(earlier.agg(F.count(F.lit(1)).alias("train_rows")).withColumn("month", month))
        counts = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.expr("label = 1")).alias("violations"),
                            F.count_if(F.expr("label = 1 AND action = 1")).alias("tp"),
                            F.count_if(F.expr("label = 0 AND action = 0")).alias("tn")).withColumn("month", month)
        results.append(count.join(counts, "month"))
    share = lambda reward: F.try_divide(F.expr(reward).cast("double"), F.col("rows"))
    return reduce(DataFrame.union, results).select(
        "month", "train_rows", "rows", "violations", "tp", "tn", share("10 * tp + tn").alias("mean_reward"),
        share("10 * violations").alias("always_flag_reward"), share("rows - violations").alias("always_pass_reward"))


def _test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _split(spark, tables_dir, "test")


def reward_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reward and action rate of occupancy used as the action, on the test split."""
    return policy.reward_summary(_test_rows(spark, tables_dir), "vehicle_present", "in_violation")


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of occupancy used as the action, on the test split."""
    return policy.confusion_counts(_test_rows(spark, tables_dir), "vehicle_present", "in_violation")


def constant_policy_rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reward of always and never acting on the test split."""
    return policy.constant_policy_rewards(_test_rows(spark, tables_dir), "in_violation")
