"""What a user or an item did shortly before a moment, counted from the events themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def counts_before(moments: DataFrame, events: DataFrame, key: str, seconds: int) -> DataFrame:
    """``key``, ``time``, ``events`` and ``positives`` of the last ``seconds`` before each distinct moment, itself excluded.

    ``moments`` has ``key`` and ``time``; ``events`` also has ``label``. Events are first summed per key and second, before
    the shuffle, so a key's window sorts at most one row for each second of the log, however busy the key is. The counts are
    differences of running totals, so a long stretch of time costs no more than a short one.
    """
    per_second = events.groupBy(key, "time").agg(F.count("*").alias("n"), F.sum("label").alias("p"))
    time = F.col("time")
    ends = F.array(F.struct(time.alias("moment"), time.alias("time"), F.lit(1).alias("sign")),
                   F.struct(time.alias("moment"), F.try_subtract(time, F.lit(seconds)).alias("time"), F.lit(-1).alias("sign")))
    asked = moments.select(key, "time").distinct().select(key, F.inline(ends))
    before = Window.partitionBy(key).orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    both = per_second.unionByName(asked, allowMissingColumns=True)
    totals = both.withColumns({name: F.col("sign") * F.coalesce(F.sum(of).over(before), F.lit(0)) for name, of in (("events", "n"), ("positives", "p"))})
    return totals.where("sign is not null").groupBy(key, F.col("moment").alias("time")).agg(F.sum("events").alias("events"), F.sum("positives").alias("positives"))
