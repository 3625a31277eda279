"""Builders of small line tables for hand-written cases."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "log_hour timestamp, file_name string, line_no bigint, line string"
HOUR = dt.datetime(2025, 3, 3, 0, tzinfo=dt.timezone.utc)


def line_table(spark: SparkSession, lines: list[str], log: str = "outcomes",
               hour: dt.datetime = HOUR) -> DataFrame:
    name = f"dt={hour:%Y%m%d}/{hour:%Y%m%d%H}-{log}-n000.log.gz"
    rows = [(hour, name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def outcome(user, item, action, ts, duration=220, play_time=0) -> str:
    return "2025-03-03 00:00:00,000 INFO [collector-1] " + json.dumps({
        "user_id": user, "item_id": item, "action": action, "timestamp": ts,
        "duration": duration, "play_time": play_time})


def snapshot(user, item, ts, like_num, recording=True, song=True, **item_extra) -> str:
    item_info = {"sm_id": item, "like_num": like_num, **item_extra}
    if recording:
        item_info["recording"] = {"media_type": 1, "duration": 200}
        if song:
            item_info["recording"]["song_info"] = {"song_id": 5, "artist_id": 6, "song_src": 1,
                                                   "song_genres": [3]}
    return json.dumps({"UserID": user, "ItemID": item, "TimeStamp": ts,
                       "UserInfo": {"user_id": user}, "ItemInfo": item_info})
