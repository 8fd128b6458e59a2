"""Rule-resolution jobs: calendar, applied rule, keyword flags and feature tables.

Reference SQL for these jobs lives in ``curbside.plans.rule_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.text_flags import (exemption_flag_columns, rule_type_flag_columns)
from curbside.operators import features, rules
from curbside.session import run_dir
from curbside.sources import tables

TRAIN_PERIOD = ("2020-01-01", "2020-04-30")
RESOLVED_COLUMNS = ["bay_id", "device_id", "arrival_time", "departure_time", "in_violation",
                    "vehicle_present", "is_holiday", "week_day", "no_br_record", "slot",
                    "start_s", "end_s", "duration", "effective_on_ph", "disability_ext",
                    "exemption", "type_desc"]
OUTCOMES = ["no_record", "no_match"] + [f"slot_{n}" for n in range(1, 7)]


def valid_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays of the training period whose times are usable."""
    return rules.valid_sessions(tables.read_stays(spark, tables_dir), *TRAIN_PERIOD)


def stays_with_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stay with is_holiday and week_day of its arrival."""
    stays = tables.read_stays(spark, tables_dir).select(
        "bay_id", "device_id", "arrival_time", "departure_time", "received_at")
    return rules.with_calendar(stays, tables.read_holiday_table(spark, tables_dir))


def resolved_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    stays = (tables.read_stays(spark, tables_dir)
             .select("bay_id", "device_id", "arrival_time", "departure_time",
                     "in_violation", "vehicle_present")
             .where(F.col("arrival_time").isNotNull() & F.col("departure_time").isNotNull()))
    return rules.resolve_rules(stays, tables.read_rules(spark, tables_dir),
                               tables.read_holiday_table(spark, tables_dir))


def resolve_stay_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly restriction slot that applied to each stay, with its fields."""
    return resolved_stays(spark, tables_dir).select(*RESOLVED_COLUMNS)


def rule_type_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight rule-type flags for every used restriction slot."""
    slots = rules.unpivot_rules(tables.read_rules(spark, tables_dir))
    return slots.select("bay_id", "device_id", "slot", "type_desc",
                        *rule_type_flag_columns(F.col("type_desc")))


def exemption_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three exemption flags for every used restriction slot."""
    slots = rules.unpivot_rules(tables.read_rules(spark, tables_dir))
    return slots.select("bay_id", "device_id", "slot", "exemption",
                        *exemption_flag_columns(F.col("exemption")))


def _with_all_keys(spark: SparkSession, counted: DataFrame, key: str, keys: list[str],
                   zero_cols: list[str]) -> DataFrame:
    """Left-join counts onto a fixed, short list of keys so every key appears."""
    frame = spark.createDataFrame([(k,) for k in keys], f"{key} string")
    out = F.broadcast(frame).join(counted, key, "left")
    for c in zero_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return out


def rule_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays per winning slot, per unmatched bay, and at bays with no record."""
    outcome = (F.when(F.col("no_br_record") == 1, F.lit("no_record"))
               .when(F.col("slot").isNull(), F.lit("no_match"))
               .otherwise(F.concat(F.lit("slot_"), F.col("slot").cast("string"))))
    counted = (resolved_stays(spark, tables_dir).groupBy(outcome.alias("outcome"))
               .agg(F.count(F.lit(1)).alias("stays")))
    return _with_all_keys(spark, counted, "outcome", OUTCOMES, ["stays"])


def violation_rate_by_rule_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of labelled stays in violation under each kind of applied rule."""
    return (resolved_stays(spark, tables_dir)
            .groupBy(F.lower("type_desc").alias("rule_type"))
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.count("in_violation").alias("labelled"),
                 F.count_if(F.col("in_violation") == 1).alias("violations"))
            .withColumn("violation_rate",
                        F.try_divide(F.col("violations").cast("double"), F.col("labelled"))))


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The train and test feature rows, computed lazily."""
    return features.feature_table(tables.read_stays(spark, tables_dir),
                                  tables.read_rules(spark, tables_dir),
                                  tables.read_holiday_table(spark, tables_dir))


def write_feature_tables(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the feature table partitioned by split, replacing earlier output, and read it back."""
    tables.write_table(feature_rows(spark, tables_dir), out_path, partition_by=["split"])
    return spark.read.parquet(out_path).select(*features.FEATURE_COLUMNS)


def build_feature_tables(spark: SparkSession, tables_dir: str,
                         out_path: str | None = None) -> DataFrame:
    """Build, write and reload the train and test feature tables."""
    return write_feature_tables(spark, tables_dir, out_path or run_dir(spark, "features"))


def split_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, violations and occupancy per split of the feature tables."""
    counted = (feature_rows(spark, tables_dir).groupBy("split")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("in_violation") == 1).alias("violations"),
                    F.count_if(F.col("vehicle_present") == 1).alias("occupied")))
    out = _with_all_keys(spark, counted, "split", ["train", "test"],
                         ["rows", "violations", "occupied"])
    return out.withColumn("violation_rate",
                          F.try_divide(F.col("violations").cast("double"), F.col("rows")))


def overstay_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes each stay ran past the allowed duration of the rule that applied to it."""
    return rules.overstays(resolved_stays(spark, tables_dir)).select(
        "bay_id", "arrival_time", "departure_time", "slot", "type_desc",
        F.col("duration").alias("allowed_minutes"), "stay_minutes", "overstay_minutes")


def rule_compliance_by_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation rate per street and applied rule type, for routing enforcement patrols."""
    stays = (tables.read_stays(spark, tables_dir)
             .select("bay_id", "device_id", "street_id", "arrival_time", "departure_time",
                     "in_violation", "vehicle_present")
             .where(F.col("arrival_time").isNotNull() & F.col("departure_time").isNotNull()))
    resolved = rules.resolve_rules(stays, tables.read_rules(spark, tables_dir),
                                   tables.read_holiday_table(spark, tables_dir))
    return rules.compliance_by_street(resolved).select(
        "street_id", "rule_type", "labelled", "violations", "violation_rate")
