"""How far the values of two splits differ, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_drift(rows: DataFrame, columns: list[str], train_rows: int, test_rows: int) -> DataFrame:
    """Per column: ``distance`` between its values in both splits, and ``unseen_share`` of the test rows.

    ``rows`` has a column ``split`` ('train' or 'test') and as many rows of each as stated. The distance is half the sum of
    the differences of each value's shares: 0 for equal distributions, 1 for disjoint ones. Unseen are values that no train
    row has. Values compare exactly and null is a value. Both numbers are null if a split is empty.

    Each value is counted once for both splits, in one aggregation that starts before the shuffle; this equals a full outer
    join of both splits' counts.
    """
    values = rows.select("split", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])))
    counts = values.groupBy("feature", "value").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test"))
    train_share, test_share = (F.try_divide(F.col(c), F.lit(n)) for c, n in (("train", train_rows), ("test", test_rows)))
    found = counts.groupBy("feature").agg((F.sum(F.abs(train_share - test_share)) / 2).alias("distance"),
                                          F.sum(F.when(F.col("train") == 0, test_share).otherwise(0.0)).alias("unseen_share"))
    if not train_rows or not test_rows:
        found = found.select("feature", *[F.lit(None).cast("double").alias(c) for c in ("distance", "unseen_share")])
    features = rows.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return features.join(found, "feature", "left")
