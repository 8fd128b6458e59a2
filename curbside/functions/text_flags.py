"""Keyword flags on restriction text, as 0/1 integer columns.

Matching is on the lower-cased text, so case never matters while blanks
inside the text do. NULL text gives 0 for every flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule-type flags and the lower-case text each one looks for in type_desc.
RULE_TYPE_KEYWORDS = [
    ("loading_zone", "loading zone"),
    ("disabled", "disabled"),
    ("meter", "meter"),
    ("clearway", "clearway"),
    ("no_stopping", "no stopping"),
    ("no_parking", "no park"),
    ("ticket", "ticket"),
]
RULE_TYPE_FLAGS = [name for name, _ in RULE_TYPE_KEYWORDS] + ["letter_p"]

# Exemption flags and the lower-case texts (any of them) each one looks for.
EXEMPTION_KEYWORDS = [
    ("exempt_other", ["other"]),
    ("exempt_resident", ["resident", "rpe"]),
    ("exempt_disable", ["disable"]),
]
EXEMPTION_FLAGS = [name for name, _ in EXEMPTION_KEYWORDS]


def _flag(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def rule_type_flag_columns(type_desc: Column) -> list[Column]:
    text = F.lower(type_desc)
    flags = [_flag(text.contains(word)).alias(name) for name, word in RULE_TYPE_KEYWORDS]
    # A "p" anywhere counts unless the text also has "pp".
    flags.append(_flag(text.contains("p") & ~text.contains("pp")).alias("letter_p"))
    return flags


def exemption_flag_columns(exemption: Column) -> list[Column]:
    text = F.lower(exemption)
    out = []
    for name, words in EXEMPTION_KEYWORDS:
        hit = text.contains(words[0])
        for word in words[1:]:
            hit = hit | text.contains(word)
        out.append(_flag(hit).alias(name))
    return out


def with_rule_type_flags(df: DataFrame, col: str = "type_desc") -> DataFrame:
    """Add the eight rule-type flags computed from ``col``."""
    return df.select("*", *rule_type_flag_columns(F.col(col)))


def with_exemption_flags(df: DataFrame, col: str = "exemption") -> DataFrame:
    """Add the three exemption flags computed from ``col``."""
    return df.select("*", *exemption_flag_columns(F.col(col)))
