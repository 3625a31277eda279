"""Point-in-time joins of resolved outcomes to feature snapshots.

For each outcome the chosen snapshot is the latest one of the same user and
item recorded strictly before the outcome, with no maximum age. Equal
snapshot times are broken by the snapshot's feature values, so the result is
deterministic.

The join is an equi-join on the pair with the time test as its condition,
followed by a ``max`` over a struct per pair. Because a single pair may hold
a large share of all snapshots, the snapshot side can be salted: each
snapshot goes to one of ``salt_buckets`` sub-keys (by a hash of its line),
each outcome is copied to every sub-key, and the per-pair maximum is taken
partially inside the join stage and finished after a shuffle of at most
``salt_buckets`` rows per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedprep.operators.ordering import carried_forward

OUTCOME_KEYS = ["user_id", "item_id"]
SNAPSHOT_KEYS = ["user_key", "item_key"]


def _pair_condition(outcomes: DataFrame, snapshots: DataFrame):
    return [outcomes[a] == snapshots[b] for a, b in zip(OUTCOME_KEYS, SNAPSHOT_KEYS)]


def outcome_snapshot_join(resolved: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every (resolved outcome, snapshot of the same pair), any snapshot time."""
    o = resolved.select(*OUTCOME_KEYS, "label", F.col("timestamp").alias("outcome_ts"))
    s = snapshots.select(*SNAPSHOT_KEYS, "file_name", "line_no", "snapshot_ts")
    joined = o.join(s, _pair_condition(o, s), "inner")
    return joined.select(*OUTCOME_KEYS, "label", "outcome_ts", "file_name", "line_no", "snapshot_ts")


def prior_snapshot_join(resolved: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The pairings whose snapshot is strictly older than the outcome."""
    o = resolved.select(*OUTCOME_KEYS, "label", F.col("timestamp").alias("outcome_ts"))
    s = snapshots.select(*SNAPSHOT_KEYS, "file_name", "line_no", "snapshot_ts")
    cond = _pair_condition(o, s) + [s["snapshot_ts"] < o["outcome_ts"]]
    return o.join(s, cond, "inner").select(
        *OUTCOME_KEYS, "label", "outcome_ts", "file_name", "line_no", "snapshot_ts"
    )


def _pair_bit(columns: list[str], bits: int) -> tuple[Column, Column]:
    """The 64-bit word, and the bit in it, that a pair has in a bitmap of ``bits``."""
    place = F.pmod(F.xxhash64(*columns), F.lit(bits))
    return F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))


def with_outcome(snapshots: DataFrame, outcomes: DataFrame, bits: int = 1 << 25) -> DataFrame:
    """The snapshots whose pair may have an outcome, found before anything is shuffled.

    The pairs of the outcomes set bits in a bitmap, which every task gets: at most ``bits / 64`` rows of two numbers (8 MB
    by default), whatever the size of the logs. No snapshot of a pair with an outcome is lost; of the others, as many
    remain as bits are set. So the filter pays while there are fewer pairs than ``bits``, and must be followed by a join.
    """
    word, bit = _pair_bit(OUTCOME_KEYS, bits)
    bitmap = outcomes.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_held"))
    word, bit = _pair_bit(SNAPSHOT_KEYS, bits)
    return snapshots.join(F.broadcast(bitmap), (word == F.col("_word")) & (F.col("_held").bitwiseAND(bit) != 0), "left_semi")


def asof_join(outcomes: DataFrame, snapshots: DataFrame, order_columns: list[str],
              carry_columns: list[str] = (), outcome_ts: str = "timestamp",
              salt_buckets: int = 8) -> DataFrame:
    """Attach to each outcome its latest strictly earlier snapshot.

    ``outcomes`` has one row per pair (``user_id``, ``item_id``) and the time
    column ``outcome_ts``; ``snapshots`` has ``user_key``, ``item_key`` and
    ``snapshot_ts``. Among snapshots with the greatest time the one with the
    greatest ``order_columns`` (compared in order, nulls lowest) wins;
    ``carry_columns`` ride along and break any remaining tie. Outcomes with
    no earlier snapshot vanish. The result has the outcome columns and a
    struct column ``snapshot`` of ``snapshot_ts``, ``order_columns`` and
    ``carry_columns``.
    """
    chosen = ["snapshot_ts", *order_columns, *[c for c in carry_columns if c not in order_columns]]
    left_cols = outcomes.columns
    s = snapshots.select(*SNAPSHOT_KEYS, F.struct(*chosen).alias("_snap"))
    o = outcomes
    cond = _pair_condition(o, s) + [s["_snap.snapshot_ts"] < o[outcome_ts]]
    if salt_buckets > 1:
        s = s.withColumn("_salt", F.pmod(F.xxhash64("_snap"), F.lit(salt_buckets)))
        o = o.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
        cond = _pair_condition(o, s) + [s["_salt"] == o["_salt"], s["_snap.snapshot_ts"] < o[outcome_ts]]
    joined = o.join(s, cond, "inner").select(*[o[c] for c in left_cols], s["_snap"])
    return joined.groupBy(*left_cols).agg(F.max("_snap").alias("snapshot"))


def asof_events(outcomes: DataFrame, snapshots: DataFrame, order_columns: list[str], carry_columns: list[str] = (),
                outcome_ts: str = "timestamp") -> DataFrame:
    """:func:`asof_join` for any number of outcomes per pair, each with its own latest strictly earlier snapshot.

    Both logs are put in one order by pair and time, and the last snapshot is carried forward to the outcomes after it. The
    work grows with the number of rows, also for a pair that holds many outcomes and many snapshots.
    """
    chosen = ["snapshot_ts", *order_columns, *[c for c in carry_columns if c not in order_columns]]
    per_time = snapshots.groupBy(*[F.col(s).alias(o) for o, s in zip(OUTCOME_KEYS, SNAPSHOT_KEYS, strict=True)], F.col("snapshot_ts").alias("_time")).agg(
        F.max(F.struct(*chosen)).alias("snapshot"))
    events = outcomes.select(*OUTCOME_KEYS, F.col(outcome_ts).alias("_time"), F.struct(*outcomes.columns).alias("_outcome"))
    # at equal times the outcome comes first, so it does not see that snapshot
    both = events.withColumn("_later", F.lit(0)).unionByName(per_time.withColumn("_later", F.lit(1)), allowMissingColumns=True)
    matched = carried_forward(both, OUTCOME_KEYS, ["_time", "_later"], "snapshot")
    return matched.where(F.col("_outcome").isNotNull() & F.col("snapshot").isNotNull()).select("_outcome.*", "snapshot")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Per pair: the latest snapshot time, how many lines share it, and the total.

    Counted in two aggregations (per pair and time, then per pair), so that a
    hot pair is spread over tasks by its times before being combined.
    """
    per_time = snapshots.groupBy(*SNAPSHOT_KEYS, "snapshot_ts").agg(F.count("*").alias("n"))
    per_pair = per_time.groupBy(*SNAPSHOT_KEYS).agg(
        F.max(F.struct("snapshot_ts", "n")).alias("_latest"),
        F.sum("n").alias("snapshots"),
    )
    return per_pair.select(
        *SNAPSHOT_KEYS,
        F.col("_latest.snapshot_ts").alias("snapshot_ts"),
        F.col("_latest.n").alias("at_latest"),
        "snapshots",
    )
