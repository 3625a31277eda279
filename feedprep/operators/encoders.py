"""Feature encoders: from an example row to model inputs.

Nothing here is fitted: every bucket count and vocabulary is a setting, and
the song-feed layout is the preset :data:`SONG_FEED`. All encoders are
column expressions, so encoding is one narrow ``select`` with no shuffle.

An index of -1 means "no active slot": unknown vocabulary values, values
outside an identity range, and empty text.
"""

from __future__ import annotations

import dataclasses
import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedprep.functions.hashing import cross_bucket, md5_bucket, value_text

# Vocabularies of the song feed, in their fixed written order (a position is an index).
COUNTRIES = [
    "AD", "AE", "AF", "AI", "AL", "AM", "AQ", "AR", "AS", "AT", "AU", "AW", "AX", "AZ", "BD", "BE", "BG",
    "BH", "BN", "BO", "BR", "BT", "BY", "BZ", "CA", "CH", "CI", "CL", "CM", "CN", "CO", "CR", "CU", "CV",
    "CY", "CZ", "DE", "DK", "DO", "DZ", "EC", "EG", "ES", "FI", "FJ", "FR", "GA", "GB", "GE", "GF", "GH",
    "GL", "GN", "GR", "GT", "HK", "HN", "HR", "HT", "HU", "ID", "IE", "IL", "IM", "IN", "IO", "IQ", "IR",
    "IS", "IT", "JE", "JM", "JO", "JP", "KE", "KG", "KH", "KM", "KP", "KR", "KW", "KZ", "LA", "LB", "LK",
    "LT", "LU", "LV", "LY", "MA", "MC", "MD", "MK", "ML", "MM", "MO", "MT", "MU", "MV", "MX", "MY", "MZ",
    "NA", "NG", "NI", "NL", "NO", "NP", "NZ", "OM", "PA", "PE", "PF", "PH", "PK", "PL", "PR", "PS", "PT",
    "PW", "PY", "QA", "RO", "RS", "RU", "SA", "SD", "SE", "SG", "SI", "SK", "SN", "SV", "SY", "TH", "TN",
    "TR", "TT", "TW", "TZ", "UA", "UG", "US", "UY", "UZ", "VE", "VN", "VU", "YE", "ZA", "ZM",
]
LANGUAGES = [
    "ar", "as", "bho", "bn", "da", "de", "en", "es", "fr", "gu", "hi", "hry", "id", "in", "it", "ja",
    "kn", "ko", "ml", "mr", "ms", "or", "pa", "pt", "raj", "ta", "te", "th", "vi", "zh",
]
PROVINCES = [
    "AP", "AS", "BR", "CH", "CT", "DL", "GJ", "HP", "HR", "JH", "JK", "KA", "KL", "MH", "ML", "MN", "MP",
    "NL", "OR", "PB", "PY", "RJ", "SK", "TG", "TN", "TR", "UP", "UT", "WB",
]
GRADES = ["A++", "A+", "A", "B", "C", "D"]
PROFILE_FLAGS = ["True", "False"]
# Song sources in their written (text, not numeric) order.
SONG_SOURCES = [
    -1, 0, 1, 100, 12, 13, 14, 15, 16, 18, 19, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30, 31, 33, 34, 35,
    36, 37, 38, 39, 40, 41, 42, 43, 44, 45, 46, 48, 49, 5, 50, 51, 9, 97, 99,
]


@dataclasses.dataclass(frozen=True)
class Hashed:
    column: str
    buckets: int
    embedding_dim: int


@dataclasses.dataclass(frozen=True)
class Vocabulary:
    column: str
    values: tuple
    oov_buckets: int = 0
    default: int | None = None  # position that unknown values share with a listed one; not together with oov_buckets

    @property
    def width(self) -> int:
        return len(self.values) + self.oov_buckets


@dataclasses.dataclass(frozen=True)
class Identity:
    column: str
    buckets: int

    @property
    def width(self) -> int:
        return self.buckets


@dataclasses.dataclass(frozen=True)
class Cross:
    left: str
    right: str
    buckets: int

    @property
    def name(self) -> str:
        return f"{self.left}_x_{self.right}"


@dataclasses.dataclass(frozen=True)
class FeatureSpec:
    """Every encoder setting of a model; saved with its outputs and parameters."""

    hashed: tuple[Hashed, ...]
    categorical: tuple  # Vocabulary | Identity, in indicator (dense) order
    wide_direct: tuple[str, ...]  # categoricals that also enter the linear part directly
    crosses: tuple[Cross, ...]
    numeric: tuple[str, ...]
    seed: int = 7

    def categorical_by_name(self, name: str):
        return next(c for c in self.categorical if c.column == name)

    @property
    def dense_width(self) -> int:
        return sum(c.width for c in self.categorical)

    @property
    def deep_width(self) -> int:
        return len(self.numeric) + self.dense_width + sum(h.embedding_dim for h in self.hashed)

    def wide_blocks(self) -> list[tuple[str, int]]:
        """(block name, width) of the linear input, in slot order."""
        blocks = [(f"{n}_direct", self.categorical_by_name(n).width) for n in self.wide_direct]
        blocks += [(c.name, c.buckets) for c in self.crosses]
        blocks += [(c.column, c.width) for c in self.categorical]
        blocks += [(h.column, h.buckets) for h in self.hashed]
        return blocks

    @property
    def wide_width(self) -> int:
        return sum(w for _, w in self.wide_blocks())

    def to_json(self) -> str:
        return json.dumps(dataclasses.asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpec":
        raw = json.loads(text)
        cats = []
        for c in raw["categorical"]:
            if "values" in c:
                cats.append(Vocabulary(c["column"], tuple(c["values"]), c.get("oov_buckets", 0), c.get("default")))
            else:
                cats.append(Identity(c["column"], c["buckets"]))
        return cls(
            hashed=tuple(Hashed(**h) for h in raw["hashed"]),
            categorical=tuple(cats),
            wide_direct=tuple(raw["wide_direct"]),
            crosses=tuple(Cross(**c) for c in raw["crosses"]),
            numeric=tuple(raw["numeric"]),
            seed=raw["seed"],
        )


_CROSS = 50_000

# The song-feed model layout.
SONG_FEED = FeatureSpec(
    hashed=(
        Hashed("user_id", 200_000, 16),
        Hashed("item_id", 100_000, 16),
        Hashed("pub_id", 100_000, 16),
        Hashed("song_id", 20_000, 10),
        Hashed("artist_id", 20_000, 10),
    ),
    categorical=(
        Vocabulary("user_country", tuple(COUNTRIES)),
        Vocabulary("user_province", tuple(PROVINCES)),
        Identity("user_gender", 4),
        Identity("user_age", 6),
        Identity("user_level", 8),
        Vocabulary("has_profile", tuple(PROFILE_FLAGS)),
        Vocabulary("item_lang", tuple(LANGUAGES)),
        Vocabulary("grade", tuple(GRADES)),
        Identity("media_type", 9),
        Identity("recall_level", 4),
        Vocabulary("song_src", tuple(SONG_SOURCES)),
        Identity("song_genres", 37),
    ),
    wide_direct=("user_age", "user_level", "has_profile", "grade", "recall_level"),
    crosses=tuple(
        Cross(a, b, _CROSS)
        for a, b in [
            ("user_gender", "item_id"), ("user_gender", "song_id"), ("user_gender", "artist_id"),
            ("user_gender", "pub_id"),
            ("user_age", "item_id"), ("user_age", "song_id"), ("user_age", "artist_id"), ("user_age", "pub_id"),
            ("user_country", "item_id"), ("user_country", "song_id"), ("user_country", "artist_id"),
            ("user_province", "item_id"),
            ("user_id", "item_lang"), ("user_id", "pub_id"), ("user_id", "song_id"), ("user_id", "artist_id"),
            ("user_id", "song_genres"),
        ]
    ),
    numeric=("report_num", "share_num", "like_num", "comment_num", "duration"),
)


# ---------------------------------------------------------------- encoders


def as_read_back(examples: DataFrame) -> DataFrame:
    """Apply the CSV round-trip changes, so encoding ignores whether a file was in between.

    ``has_profile`` becomes its text and an absent ``pub_id`` becomes 0.
    """
    cols = {}
    if "has_profile" in examples.columns and dict(examples.dtypes)["has_profile"] == "boolean":
        cols["has_profile"] = F.when(F.col("has_profile"), "True").when(~F.col("has_profile"), "False")
    if "pub_id" in examples.columns:
        cols["pub_id"] = F.coalesce(F.col("pub_id"), F.lit(0).cast("long"))
    return examples.withColumns(cols) if cols else examples


def hash_index(h: Hashed) -> Column:
    """Bucket of an id hashed as its decimal text."""
    return md5_bucket(value_text(F.col(h.column)), h.buckets)


def vocab_index(v: Vocabulary) -> Column:
    """0-based list position; unknown values go to the default position, the out-of-vocabulary buckets or -1.

    Null and '' never activate a slot.
    """
    c = F.col(v.column)
    if all(isinstance(x, int) for x in v.values):
        c = c.cast("long")
        values = F.array(*[F.lit(x).cast("long") for x in v.values])
    else:
        values = F.array(*[F.lit(x) for x in v.values])
    pos = (F.array_position(values, c) - 1).cast("int")
    missing = c.isNull() | (c.cast("string") == "")
    if v.default is not None:
        return F.when(missing, F.lit(-1)).when(pos >= 0, pos).otherwise(F.lit(v.default))
    if not v.oov_buckets:
        return F.coalesce(pos, F.lit(-1))
    oov = (len(v.values) + F.pmod(md5_bucket(value_text(c), 1 << 30), F.lit(v.oov_buckets))).cast("int")
    return F.when(missing, F.lit(-1)).when(pos >= 0, pos).otherwise(oov)


def identity_index(i: Identity, default: int = -1) -> Column:
    """The value itself when in [0, buckets), else ``default`` (-1: no slot)."""
    c = F.col(i.column)
    return F.when(c.between(0, i.buckets - 1), c.cast("int")).otherwise(F.lit(default)).cast("int")


def categorical_index(c) -> Column:
    return vocab_index(c) if isinstance(c, Vocabulary) else identity_index(c)


def one_hot(index: Column, width: int) -> Column:
    """Full-width indicator: 1.0 at ``index``, zeros elsewhere; -1 gives all zeros."""
    zero = F.lit(0.0)
    hot = F.concat(F.array_repeat(zero, index), F.array(F.lit(1.0)),
                   F.array_repeat(zero, F.lit(width - 1) - index))
    return F.when(index >= 0, hot).otherwise(F.array_repeat(zero, width))


def index_name(feature: str) -> str:
    return f"{feature}_index"


def bucket_name(feature: str) -> str:
    return f"{feature}_bucket"


def indexed(examples: DataFrame, spec: FeatureSpec = SONG_FEED, keep: list[str] = ()) -> DataFrame:
    """``keep`` columns, label, raw numerics and every index of each example, computed once.

    Adds ``<feature>_index`` for categoricals, ``<id>_bucket`` for hashed ids
    and ``<a>_x_<b>`` for crosses. The vector builders refer to an index many
    times, so Spark keeps this select apart from theirs and computes it once.
    """
    ex = as_read_back(examples)
    fields = (
        [F.col(k) for k in keep] + [F.col("label")] + [F.col(n) for n in spec.numeric]
        + [categorical_index(c).alias(index_name(c.column)) for c in spec.categorical]
        + [hash_index(h).alias(bucket_name(h.column)) for h in spec.hashed]
        + [cross_index(x).alias(x.name) for x in spec.crosses]
    )
    return ex.select(*fields)


def dense_indicators(spec: FeatureSpec = SONG_FEED) -> Column:
    """The concatenated indicator vectors of every categorical feature (over :func:`indexed`)."""
    return F.concat(*[one_hot(F.col(index_name(c.column)), c.width) for c in spec.categorical])


def numeric_values(spec: FeatureSpec = SONG_FEED) -> Column:
    return F.array(*[F.col(n).cast("double") for n in spec.numeric])


def cross_index(c: Cross) -> Column:
    """Cross bucket of two raw values ('' included); null if either is null."""
    return cross_bucket(F.col(c.left), F.col(c.right), c.buckets)


def wide_parts(spec: FeatureSpec = SONG_FEED) -> list[tuple[Column, int]]:
    """(index column, width) of each block of the linear input, in slot order (over :func:`indexed`)."""
    cat = {c.column: c for c in spec.categorical}
    parts = [(F.col(index_name(n)), cat[n].width) for n in spec.wide_direct]
    parts += [(F.col(x.name), x.buckets) for x in spec.crosses]
    parts += [(F.col(index_name(c.column)), c.width) for c in spec.categorical]
    parts += [(F.col(bucket_name(h.column)), h.buckets) for h in spec.hashed]
    return parts


def wide_slots(spec: FeatureSpec = SONG_FEED) -> Column:
    """Ascending active slots of the linear input (offset of each block plus its index)."""
    slots = []
    offset = 0
    for idx, width in wide_parts(spec):
        slots.append(F.when(idx >= 0, idx.cast("long") + F.lit(offset)))
        offset += width
    return F.array_sort(F.filter(F.array(*slots), lambda x: x.isNotNull()))


def id_buckets(spec: FeatureSpec = SONG_FEED) -> Column:
    return F.array(*[F.col(bucket_name(h.column)) for h in spec.hashed])


# ------------------------------------------------------------- embeddings


def _uniform(seed: int, feature: str, bucket: Column, j: Column, salt: int) -> Column:
    """A deterministic uniform value in (0, 1) from a hash of its coordinates."""
    h = F.xxhash64(F.lit(seed), F.lit(feature), bucket, j, F.lit(salt))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def initial_embedding(h: Hashed, bucket: Column, seed: int = 7) -> Column:
    """The starting vector of a bucket: Gaussian with mean 0 and std 1/sqrt(dim).

    Values come from a Box-Muller transform of two hashes of
    (seed, feature, bucket, coordinate), so every bucket's vector is fixed
    by the seed without storing or joining a table.
    """
    scale = 1.0 / math.sqrt(h.embedding_dim)

    def coord(j):
        u1 = _uniform(seed, h.column, bucket, F.lit(j), 1)
        u2 = _uniform(seed, h.column, bucket, F.lit(j), 2)
        return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2) * scale

    return F.array(*[coord(j) for j in range(h.embedding_dim)])


def initial_embeddings(spec: FeatureSpec = SONG_FEED) -> Column:
    """Concatenated starting vectors of the hashed ids, in spec order (over :func:`indexed`)."""
    return F.concat(*[initial_embedding(h, F.col(bucket_name(h.column)), spec.seed) for h in spec.hashed])


def dense_entries(spec: FeatureSpec = SONG_FEED) -> Column:
    """The numerics and indicators that are not zero, as (``at``, ``value``) in ascending places (over :func:`indexed`)."""
    entries = [F.when(F.col(n) != 0, F.struct(F.lit(i).alias("at"), F.col(n).cast("double").alias("value")))
               for i, n in enumerate(spec.numeric)]
    offset = len(spec.numeric)
    for c in spec.categorical:
        index = F.col(index_name(c.column))
        entries.append(F.when(index >= 0, F.struct((index + F.lit(offset)).alias("at"), F.lit(1.0).alias("value"))))
        offset += c.width
    return F.filter(F.array(*entries), lambda x: x.isNotNull())


def encode_compact(examples: DataFrame, spec: FeatureSpec = SONG_FEED, keep: list[str] = ()) -> DataFrame:
    """What training needs of :func:`encode`: only the dense values that are not zero, and no starting embeddings."""
    entries = dense_entries(spec)
    return indexed(examples, spec, keep).select(
        *keep, "label", wide_slots(spec).alias("wide_slots"), entries["at"].alias("dense_at"),
        entries["value"].alias("dense_value"), id_buckets(spec).alias("id_buckets"))


def encode(examples: DataFrame, spec: FeatureSpec = SONG_FEED, keep: list[str] = ()) -> DataFrame:
    """``keep`` columns, label, wide slots, dense part, id buckets and starting embeddings."""
    ix = indexed(examples, spec, keep)
    return ix.select(
        *keep,
        F.col("label"),
        wide_slots(spec).alias("wide_slots"),
        F.concat(numeric_values(spec), dense_indicators(spec)).alias("dense_part"),
        id_buckets(spec).alias("id_buckets"),
        initial_embeddings(spec).alias("embedding_part"),
    )
