"""Weekly restriction rules: unpivot, calendar, and which rule applied to each stay.

A restriction record has six prioritised slots side by side. ``unpivot_rules``
turns them into one row per used slot. ``resolve_rules`` then gives each stay
the lowest slot of its bay that matches the stay's weekday, time of day and
holiday status. It joins each stay to one row per bay that carries that bay's
slots as a short sorted array, so the join never multiplies stays, and picks
the first match with array functions that run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.clock import (END_OF_DAY, clock_seconds, day_in_range,
                                      seconds_of_day, week_day)
from curbside.functions.skew import join_dimension
from curbside.sources.tables import RULE_SLOTS

SLOT_COLUMNS = ["slot", "from_day", "to_day", "start_s", "end_s", "duration",
                "effective_on_ph", "disability_ext", "exemption", "type_desc", "description"]
RULE_FIELDS = ["start_s", "end_s", "duration", "effective_on_ph", "disability_ext",
               "exemption", "type_desc"]


def distinct_records(rules: DataFrame) -> DataFrame:
    """Restriction records with exact repeats counted once."""
    return rules.distinct()


def unpivot_rules(rules: DataFrame, slots: int = RULE_SLOTS) -> DataFrame:
    """One row per record and used slot (from_day not NULL), times as seconds of day.

    An end of 00:00:00 stays 0 here; matching treats it as end of day.
    """
    per_slot = F.array(*[
        F.struct(
            F.lit(n).alias("slot"),
            F.col(f"from_day{n}").alias("from_day"),
            F.col(f"to_day{n}").alias("to_day"),
            clock_seconds(F.col(f"start_time{n}")).alias("start_s"),
            clock_seconds(F.col(f"end_time{n}")).alias("end_s"),
            F.col(f"duration{n}").alias("duration"),
            F.col(f"effective_on_ph{n}").alias("effective_on_ph"),
            F.col(f"disability_ext{n}").alias("disability_ext"),
            F.col(f"exemption{n}").alias("exemption"),
            F.col(f"type_desc{n}").alias("type_desc"),
            F.col(f"description{n}").alias("description"),
        ) for n in range(1, slots + 1)])
    return (distinct_records(rules)
            .select("bay_id", "device_id", F.inline(per_slot))
            .where(F.col("from_day").isNotNull()))


def bays_with_records(rules: DataFrame) -> DataFrame:
    """Distinct bay ids that have any restriction record, even one with no used slot."""
    return rules.select("bay_id").distinct()


def rule_sets(rules: DataFrame) -> DataFrame:
    """One row per bay with a record: its used slots sorted by (slot, device_id).

    The array holds at most six slots per record of the bay, so it stays small
    however many stays the bay has.
    """
    slots = unpivot_rules(rules)
    per_bay = (slots.groupBy("bay_id")
               .agg(F.sort_array(F.collect_list(F.struct(
                   "slot", "device_id", "from_day", "to_day", "start_s", "end_s",
                   "duration", "effective_on_ph", "disability_ext", "exemption",
                   "type_desc"))).alias("rules")))
    return (bays_with_records(rules)
            .join(per_bay, "bay_id", "left")
            .select("bay_id", F.coalesce("rules", F.array()).alias("rules"),
                    F.lit(1).alias("has_record")))


def holiday_set(holidays: DataFrame) -> DataFrame:
    """Distinct non-NULL holiday dates."""
    return holidays.where(F.col("holiday").isNotNull()).select("holiday").distinct()


def with_calendar(stays: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add is_holiday (arrival date is a holiday) and week_day (0 Sunday) from the arrival.

    The holiday set is a list of calendar dates, bounded by the days of the
    years covered, so it is broadcast; each stay row stays one row.
    """
    days = F.broadcast(holiday_set(holidays).select(F.col("holiday").alias("_holiday")))
    return (stays.join(days, F.to_date(stays["arrival_time"]) == days["_holiday"], "left")
            .withColumn("is_holiday",
                        F.when(F.col("_holiday").isNotNull(), F.lit(1)).otherwise(F.lit(0)))
            .withColumn("week_day", week_day(F.col("arrival_time")))
            .drop("_holiday"))


def valid_sessions(stays: DataFrame, start, end) -> DataFrame:
    """Stays whose arrival date lies in [start, end], with duration >= 0 and arrival <= departure."""
    return stays.where(
        F.to_date("arrival_time").between(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end))))
        & (F.col("duration_minutes") >= 0)
        & (F.col("arrival_time") <= F.col("departure_time")))


def resolve_rules(stays: DataFrame, rules: DataFrame, holidays: DataFrame,
                  rows_per_task: int = 2_000_000) -> DataFrame:
    """Attach the lowest matching slot of the stay's bay, and no_br_record.

    A slot matches when the arrival weekday lies in from_day..to_day (wrapping),
    the time of day of the arrival or of the departure lies in [start_s, end_s]
    (an end of 0 counting as 86399, NULL bounds never matching), and the
    arrival date is not a holiday or the slot applies on holidays. Lower slots
    win, then the smaller device. The output keeps every stay column and adds
    is_holiday, week_day, no_br_record, slot and the rule fields as stored
    (NULL without a match). A bay with more than ``rows_per_task`` stays is
    spread over several join tasks.
    """
    cal = with_calendar(stays, holidays)
    # Clock seconds are computed once per stay, outside the per-rule lambda.
    joined = (join_dimension(cal, rule_sets(rules), "bay_id", "left", rows_per_task)
              .withColumn("_t_arrive", seconds_of_day(F.col("arrival_time")))
              .withColumn("_t_depart", seconds_of_day(F.col("departure_time"))))
    arrive = F.col("_t_arrive")
    depart = F.col("_t_depart")

    def matches(r):
        end = F.when(r["end_s"] == 0, F.lit(END_OF_DAY)).otherwise(r["end_s"])
        in_window = ((arrive >= r["start_s"]) & (arrive <= end)) | (
            (depart >= r["start_s"]) & (depart <= end))
        on_day = r["from_day"].isNotNull() & day_in_range(F.col("week_day"), r["from_day"],
                                                           r["to_day"])
        holiday_ok = (F.col("is_holiday") == 0) | (r["effective_on_ph"] == 1)
        return on_day & in_window & holiday_ok

    win = F.get(F.filter(F.col("rules"), matches), 0)
    return (joined
            .withColumn("_win", win)
            .withColumn("no_br_record",
                        F.when(F.col("has_record").isNull(), F.lit(1)).otherwise(F.lit(0)))
            .select(*[c for c in cal.columns], "no_br_record",
                    F.col("_win.slot").alias("slot"),
                    *[F.col(f"_win.{c}").alias(c) for c in RULE_FIELDS]))


def overstays(resolved: DataFrame) -> DataFrame:
    """Minutes each stay ran past its applied rule's allowed duration.

    Only stays with a winning rule that states a duration count; stay_minutes
    are whole minutes from arrival to departure, and overstay_minutes is the
    part beyond the allowed minutes (0 when within them).
    """
    minutes = F.floor((F.unix_seconds("departure_time") - F.unix_seconds("arrival_time")) / 60)
    return (resolved.where(F.col("duration").isNotNull())
            .withColumn("stay_minutes", minutes.cast("long"))
            .withColumn("overstay_minutes",
                        F.greatest(F.col("stay_minutes") - F.col("duration"), F.lit(0)).cast("long")))


def compliance_by_street(resolved: DataFrame) -> DataFrame:
    """Labelled stays, violations and violation rate per street and applied rule type."""
    return (resolved.groupBy("street_id", F.lower("type_desc").alias("rule_type"))
            .agg(F.count("in_violation").alias("labelled"),
                 F.count_if(F.col("in_violation") == 1).alias("violations"))
            .withColumn("violation_rate",
                        F.try_divide(F.col("violations").cast("double"), F.col("labelled"))))
