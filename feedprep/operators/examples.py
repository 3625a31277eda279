"""From a chosen snapshot to an example row.

The 22 features come from the snapshot payload (never from the join key),
each with a default when absent. A snapshot is *complete* when it has a
recording object, a song object inside it (an empty one counts), and
non-zero user and item ids; incomplete chosen snapshots drop their pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedprep.functions.text import first_genre, language_subtag
from feedprep.schema import EXAMPLE_COLUMNS, FEATURE_COLUMNS


def feature_columns() -> dict[str, Column]:
    """The 22 feature expressions over a ``snapshot_extract`` row, in example order."""
    c = F.col
    zero = F.lit(0).cast("long")
    return {
        "user_id": F.coalesce(c("u_user_id"), zero),
        "user_country": F.coalesce(c("u_country"), F.lit("")),
        "user_province": F.coalesce(c("u_province"), F.lit("")),
        "user_level": F.coalesce(c("u_user_level"), zero),
        "user_gender": F.coalesce(c("u_gender"), zero),
        "user_age": F.coalesce(c("u_age"), zero),
        "has_profile": F.coalesce(c("u_has_profile_image"), F.lit(False)),
        "item_id": F.coalesce(c("i_sm_id"), zero),
        "item_lang": F.coalesce(language_subtag(c("i_language")), F.lit("")),
        "pub_id": c("i_user_id"),
        "media_type": F.coalesce(c("r_media_type"), zero),
        "grade": F.coalesce(c("r_grade"), F.lit("")),
        "recall_level": F.coalesce(c("r_recall_level"), zero),
        "song_id": F.coalesce(c("s_song_id"), zero),
        "artist_id": F.coalesce(c("s_artist_id"), zero),
        "song_src": F.coalesce(c("s_song_src"), zero),
        "song_genres": first_genre(c("s_song_genres")),
        "report_num": F.coalesce(c("i_report_num"), zero),
        "share_num": F.coalesce(c("i_share_num"), zero),
        "like_num": F.coalesce(c("i_like_num"), zero),
        "comment_num": F.coalesce(c("i_comment_num"), zero),
        "duration": F.coalesce(c("r_duration"), zero),
    }


def complete_column() -> Column:
    c = F.col
    return (
        c("has_recording") & c("has_song_info")
        & (F.coalesce(c("u_user_id"), F.lit(0)) != 0)
        & (F.coalesce(c("i_sm_id"), F.lit(0)) != 0)
    )


def flatten_snapshots(snapshots: DataFrame, keep: list[str] = ()) -> DataFrame:
    """``keep`` columns, ``complete`` and the 22 features of each snapshot."""
    feats = feature_columns()
    return snapshots.select(
        *keep, complete_column().alias("complete"),
        *[expr.alias(name) for name, expr in feats.items()],
    )


def completeness_guard(joined: DataFrame) -> DataFrame:
    """Rows whose chosen snapshot is complete (checked after the choice)."""
    return joined.where(F.col("complete"))


def positives_per_user(examples: DataFrame, user: str = "user_id") -> DataFrame:
    """Users with at least one positive example, and their number of positives."""
    counts = examples.groupBy(user).agg(F.sum("label").cast("long").alias("positives"))
    return counts.where(F.col("positives") > 0)


def keep_positive_users(examples: DataFrame, user: str = "user_id") -> DataFrame:
    """All examples, negatives included, of users with at least one positive.

    The user set is aggregated with a map-side combine (a hot user costs one
    row per task) and applied as a left-semi join; adaptive execution
    broadcasts the set when its measured size is small and splits a skewed
    user's partition otherwise.
    """
    positive = examples.groupBy(user).agg(F.max("label").alias("_top")).where(F.col("_top") > 0)
    return examples.join(positive.select(user), user, "left_semi")


def to_example(rows: DataFrame) -> DataFrame:
    """Label and the 22 features, in example order."""
    return rows.select(*EXAMPLE_COLUMNS)


__all__ = [
    "FEATURE_COLUMNS", "feature_columns", "complete_column", "flatten_snapshots",
    "completeness_guard", "positives_per_user", "keep_positive_users", "to_example",
]
