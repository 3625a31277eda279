"""The example row: label and 22 features, in their fixed order."""

from __future__ import annotations

from pyspark.sql import types as T

# (name, Spark type) of the label and the 22 features, in file order.
EXAMPLE_FIELDS: list[tuple[str, T.DataType]] = [
    ("label", T.IntegerType()),
    ("user_id", T.LongType()),
    ("user_country", T.StringType()),
    ("user_province", T.StringType()),
    ("user_level", T.LongType()),
    ("user_gender", T.LongType()),
    ("user_age", T.LongType()),
    ("has_profile", T.BooleanType()),
    ("item_id", T.LongType()),
    ("item_lang", T.StringType()),
    ("pub_id", T.LongType()),
    ("media_type", T.LongType()),
    ("grade", T.StringType()),
    ("recall_level", T.LongType()),
    ("song_id", T.LongType()),
    ("artist_id", T.LongType()),
    ("song_src", T.LongType()),
    ("song_genres", T.LongType()),
    ("report_num", T.LongType()),
    ("share_num", T.LongType()),
    ("like_num", T.LongType()),
    ("comment_num", T.LongType()),
    ("duration", T.LongType()),
]

EXAMPLE_COLUMNS = [name for name, _ in EXAMPLE_FIELDS]
FEATURE_COLUMNS = EXAMPLE_COLUMNS[1:]
TEXT_COLUMNS = [n for n, t in EXAMPLE_FIELDS if isinstance(t, T.StringType)]

# After a CSV round trip has_profile is the text 'True'/'False' and an
# absent pub_id reads back as 0; these are the types of a read-back example.
CSV_EXAMPLE_FIELDS: list[tuple[str, T.DataType]] = [
    (n, T.StringType() if n == "has_profile" else t) for n, t in EXAMPLE_FIELDS
]

LINE_KEY = ["file_name", "line_no"]
