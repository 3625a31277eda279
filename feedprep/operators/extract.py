"""Typed records from raw log lines, with every invalid line quarantined.

Each line that holds a ``{`` is either one valid record or one reject with
the first reason that applies; lines without ``{`` are noise and yield
neither. Schemas are declared here and nothing is inferred from the data.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedprep.functions import json as J

OUTCOME_KEYS = ("user_id", "item_id", "action", "timestamp", "duration", "play_time")
SNAPSHOT_KEYS = ("UserID", "ItemID", "TimeStamp", "UserInfo", "ItemInfo")

OUTCOME_COLUMNS = ["file_name", "line_no", "log_hour", *OUTCOME_KEYS]

# A payload is read once, by a ``from_json`` of the fields that records need. Nested snapshot fields that are numbers,
# flags, objects or lists have their type there: it yields null for a value of another JSON type (the string "5" or 5.0
# in an integer field, "" for an object, a list holding a non-integer), which is exactly the rule. Text fields and ids
# are small VARIANTs, whose type checks also reject a number where text belongs and accept ids written as digit strings.
OUTCOME_SCHEMA = ", ".join(f"{k} variant" for k in OUTCOME_KEYS)
SNAPSHOT_SCHEMA = (
    "UserID variant, ItemID variant, TimeStamp bigint, "
    "UserInfo struct<user_id: bigint, country: variant, province: variant, user_level: bigint, gender: bigint, age: bigint, "
    "has_profile_image: boolean>, "
    "ItemInfo struct<sm_id: bigint, language: variant, user_id: bigint, report_num: bigint, share_num: bigint, "
    "like_num: bigint, comment_num: bigint, recording: struct<media_type: bigint, duration: bigint, grade: variant, "
    "recall_level: bigint, song_info: struct<song_id: bigint, artist_id: bigint, song_src: bigint, "
    "song_genres: array<bigint>>>>"
)
RANKER_SCHEMA = "model variant, scores variant"
_U, _I = "_t.UserInfo", "_t.ItemInfo"
_R = f"{_I}.recording"
_S = f"{_R}.song_info"
_TEXTS = ("country", "province", "language", "grade")
SNAPSHOT_FIELDS = [
    ("u_user_id", f"{_U}.user_id"),
    ("u_country", f"{_U}.country"),
    ("u_province", f"{_U}.province"),
    ("u_user_level", f"{_U}.user_level"),
    ("u_gender", f"{_U}.gender"),
    ("u_age", f"{_U}.age"),
    ("u_has_profile_image", f"{_U}.has_profile_image"),
    ("i_sm_id", f"{_I}.sm_id"),
    ("i_language", f"{_I}.language"),
    ("i_user_id", f"{_I}.user_id"),
    ("i_report_num", f"{_I}.report_num"),
    ("i_share_num", f"{_I}.share_num"),
    ("i_like_num", f"{_I}.like_num"),
    ("i_comment_num", f"{_I}.comment_num"),
]
RECORDING_FIELDS = [
    ("r_media_type", f"{_R}.media_type"),
    ("r_duration", f"{_R}.duration"),
    ("r_grade", f"{_R}.grade"),
    ("r_recall_level", f"{_R}.recall_level"),
]
SONG_FIELDS = [
    ("s_song_id", f"{_S}.song_id"),
    ("s_artist_id", f"{_S}.artist_id"),
    ("s_song_src", f"{_S}.song_src"),
    ("s_song_genres", f"{_S}.song_genres"),
]


def _snapshot_field(path: str):
    """A nested field; text only if it is a JSON string, and genres only if all are integers."""
    value = F.col(path)
    if path.endswith(_TEXTS):
        return J.json_string(value, "$")
    if path.endswith("song_genres"):
        return F.when(~F.exists(value, lambda x: x.isNull()), value)
    return value


SNAPSHOT_COLUMNS = (
    ["file_name", "line_no", "log_hour", "user_key", "item_key", "snapshot_ts"]
    + [c for c, _ in SNAPSHOT_FIELDS]
    + ["has_recording"] + [c for c, _ in RECORDING_FIELDS]
    + ["has_song_info"] + [c for c, _ in SONG_FIELDS]
)
RANKER_COLUMNS = ["live_model", "live_ctr"]
REJECT_COLUMNS = ["file_name", "line_no", "log_hour", "line", "reason"]


def _with_payload(lines: DataFrame, schema: str, keys: tuple[str, ...]) -> DataFrame:
    """Lines with a payload, its fields (``_t``), whether it is no object (``_bad_json``) and whether it has all ``keys``.

    A payload that was read without any trouble (``_trouble``: malformed, or a value of another type) and has a value for
    every key needs no second look. Only the others are parsed as a whole, to tell why.
    """
    text = J.from_brace(F.col("line"))
    read = lines.where(J.has_brace(F.col("line"))).withColumn("_t", F.from_json(
        text, f"{schema}, _trouble string", J.STRICT | {"columnNameOfCorruptRecord": "_trouble"}))
    lacking = functools.reduce(Column.__or__, [F.col("_t._trouble").isNotNull(), *[F.col(f"_t.{k}").isNull() for k in keys]])
    whole = read.withColumn("_lacking", F.coalesce(lacking, F.lit(True))).withColumn("_v", F.when(F.col("_lacking"), J.parse(text)))
    present = functools.reduce(Column.__and__, [J.present(F.col("_v"), f"$.{k}") for k in keys])
    return whole.withColumns({"_bad_json": F.col("_lacking") & ~J.is_object(F.col("_v")), "_all_keys": ~F.col("_lacking") | present})


def _emit(parsed: DataFrame, keep: list[str], fields: list) -> DataFrame:
    """Evaluate ``fields`` once per line, as the output of a one-row generator.

    A filter on the result (valid rows, rejects) cannot be pushed below a
    generator, so the optimizer never copies the field expressions, and with
    them the JSON reads, into a predicate.
    """
    row = F.struct(*[F.col(k) for k in keep], *fields)
    return parsed.select(F.inline(F.array(row)))


def parse_outcomes(lines: DataFrame) -> DataFrame:
    """Outcome lines with their typed fields and ``reason`` (null when valid)."""
    parsed = _with_payload(lines, OUTCOME_SCHEMA, OUTCOME_KEYS)
    fields = _emit(parsed, ["file_name", "line_no", "log_hour", "line", "_bad_json", "_all_keys"], [
        J.id_value(F.col("_t.user_id"), "$").alias("user_id"),
        J.id_value(F.col("_t.item_id"), "$").alias("item_id"),
        J.json_string(F.col("_t.action"), "$").alias("action"),
        J.json_long(F.col("_t.timestamp"), "$").alias("timestamp"),
        J.number_value(F.col("_t.duration"), "$").alias("duration"),
        J.number_value(F.col("_t.play_time"), "$").alias("play_time"),
    ])
    c = F.col
    reason = (
        F.when(c("_bad_json"), "bad_json")
        .when(~c("_all_keys"), "missing_key")
        .when(c("action").isNull(), "null_action")
        .when(c("user_id").isNull() | c("item_id").isNull(), "bad_id")
        .when(c("timestamp").isNull(), "bad_time")
        .when(c("duration").isNull() | c("play_time").isNull(), "bad_number")
        .when((c("action") == "duration") & (c("duration") == 0), "zero_duration")
    )
    return fields.withColumn("reason", reason).drop("_bad_json", "_all_keys")


def outcome_extract(lines: DataFrame) -> DataFrame:
    """Valid outcome records: file_name, line_no, log_hour and the six typed fields."""
    return parse_outcomes(lines).where(F.col("reason").isNull()).select(*OUTCOME_COLUMNS)


def outcome_rejects(lines: DataFrame) -> DataFrame:
    """Outcome lines holding a payload that fails validation, with the first reason."""
    return parse_outcomes(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def parse_snapshots(lines: DataFrame, with_ranker: bool = False) -> DataFrame:
    """Snapshot lines with typed key, time, nested fields and ``reason``.

    ``with_ranker`` adds the ``RANKER_COLUMNS``: the model that served the item and its predicted click rate, null where
    absent or of another type.
    """
    parsed = _with_payload(lines, f"{SNAPSHOT_SCHEMA}, {RANKER_SCHEMA}" if with_ranker else SNAPSHOT_SCHEMA, SNAPSHOT_KEYS)
    has_recording = F.col(_R).isNotNull()
    has_song = F.col(_S).isNotNull()
    nested = [_snapshot_field(path).alias(name) for name, path in SNAPSHOT_FIELDS]
    recording = [F.when(has_recording, _snapshot_field(path)).alias(name) for name, path in RECORDING_FIELDS]
    song = [F.when(has_song, _snapshot_field(path)).alias(name) for name, path in SONG_FIELDS]
    fields = _emit(parsed, ["file_name", "line_no", "log_hour", "line", "_bad_json", "_all_keys"], [
        (F.col(_U).isNotNull() & F.col(_I).isNotNull()).alias("_objects"),
        J.id_value(F.col("_t.UserID"), "$").alias("user_key"),
        J.id_value(F.col("_t.ItemID"), "$").alias("item_key"),
        F.col("_t.TimeStamp").alias("snapshot_ts"),
        *nested,
        has_recording.alias("has_recording"),
        *recording,
        has_song.alias("has_song_info"),
        *song,
        *([J.json_string(F.col("_t.model"), "$").alias("live_model"), J.json_double(F.col("_t.scores"), "$.ctr").alias("live_ctr")] if with_ranker else []),
    ])
    c = F.col
    reason = (
        F.when(c("_bad_json"), "bad_json")
        .when(~c("_all_keys"), "missing_key")
        .when(c("user_key").isNull() | c("item_key").isNull(), "bad_id")
        .when(c("snapshot_ts").isNull(), "bad_time")
        .when(~c("_objects"), "bad_payload")
    )
    return fields.withColumn("reason", reason).drop("_bad_json", "_all_keys", "_objects")


def snapshot_extract(lines: DataFrame) -> DataFrame:
    """Valid snapshot records with the nested columns of ``SNAPSHOT_COLUMNS``."""
    return parse_snapshots(lines).where(F.col("reason").isNull()).select(*SNAPSHOT_COLUMNS)


def snapshot_rejects(lines: DataFrame) -> DataFrame:
    """Snapshot lines holding a payload that fails validation, with the first reason."""
    return parse_snapshots(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
