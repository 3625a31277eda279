"""One winning outcome per user and item.

The winner has the greatest (label, action is not playback, timestamp,
action), compared left to right: a positive beats any negative whatever the
time, then a non-playback action beats a playback one, then the later event
wins; the action text breaks the last ties, so the result never depends on
the order in which rows meet. The rule is a ``max`` over a struct, which
Spark aggregates partially on the map side before the shuffle, so a hot
pair costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedprep.operators.labels import DEFAULT_RULE, LabelRule

PAIR = ["user_id", "item_id"]


def outcome_rank(rule: LabelRule = DEFAULT_RULE) -> Column:
    """The struct whose maximum is the winning outcome."""
    return F.struct(
        F.col("label"),
        (F.col("action") != F.lit(rule.playback)).alias("not_playback"),
        F.col("timestamp"),
        F.col("action"),
    )


def resolve_outcomes(labelled: DataFrame, keys: list[str] = PAIR,
                     rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """``keys``, label, timestamp and action of each key's winning outcome."""
    best = labelled.groupBy(*keys).agg(F.max(outcome_rank(rule)).alias("_w"))
    return best.select(*keys, "_w.label", "_w.timestamp", "_w.action")
