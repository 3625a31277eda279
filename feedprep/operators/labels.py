"""Engagement labels for outcome events.

A click is neither positive nor negative and is removed. ``show`` and
``unwanted`` are negative, a ``duration`` (playback) event is negative when
less than a tenth of the recording was played, and every other action is
positive. Actions are compared exactly: case and white space matter.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class LabelRule:
    click: str = "click"
    negatives: tuple[str, ...] = ("show", "unwanted")
    playback: str = "duration"
    min_play_ratio: float = 0.1


DEFAULT_RULE = LabelRule()


def drop_clicks(outcomes: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Outcomes whose action is not exactly the click action."""
    return outcomes.where(F.col("action") != F.lit(rule.click))


def action_label(action: Column, rule: LabelRule = DEFAULT_RULE) -> Column:
    """0 for the negative actions, 1 for anything else."""
    return F.when(action.isin(*rule.negatives), 0).otherwise(1).cast("int")


def play_ratio(action: Column, play_time: Column, duration: Column,
               rule: LabelRule = DEFAULT_RULE) -> Column:
    """Share of the recording played, for playback events only."""
    return F.when(action == F.lit(rule.playback), F.try_divide(play_time, duration))


def engagement_label(action: Column, play_time: Column, duration: Column,
                     rule: LabelRule = DEFAULT_RULE) -> Column:
    """The final label: action label, and playback counts only above the ratio."""
    ratio = play_ratio(action, play_time, duration, rule)
    return (
        F.when(action.isin(*rule.negatives), 0)
        .when(ratio < F.lit(rule.min_play_ratio), 0)
        .otherwise(1)
        .cast("int")
    )


def label_outcomes(outcomes: DataFrame, rule: LabelRule = DEFAULT_RULE) -> DataFrame:
    """Drop clicks and add ``play_ratio`` and ``label``."""
    c = F.col
    return drop_clicks(outcomes, rule).withColumns({
        "play_ratio": play_ratio(c("action"), c("play_time"), c("duration"), rule),
        "label": engagement_label(c("action"), c("play_time"), c("duration"), rule),
    })
