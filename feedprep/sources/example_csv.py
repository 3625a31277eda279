"""Headerless example CSV: one example per line, label then 22 features.

Lines are rendered and parsed with column expressions, so the rules are
exact and independent of any CSV library's defaults:

* fields are separated by commas; a field may be wrapped in double quotes,
  with inner quotes doubled, and only text holding a comma, a quote or a
  line break is quoted when writing, so an ordinary line has 22 commas;
* an empty field takes its default (0 for numbers, '' for text);
* the label is 0 or 1 and other numbers are decimal integers with an
  optional '-', fitting 64 bits; fields are never trimmed;
* ``has_profile`` is written ``True`` / ``False`` and read back as that text,
  and an absent ``pub_id`` is written empty and read back as 0.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.schema import EXAMPLE_FIELDS

# Split on commas that are followed by an even number of quotes (outside quotes).
# The repeats are possessive: they never step back, so the longest field needs no deep stack.
_SPLIT = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
_QUOTED = r'^"(?:[^"]++|"")*+"\z'
_INTEGER = r"^-?[0-9]+\z"
_NEEDS_QUOTES = '[,"\r\n]'

SCAN_COLUMNS_PREFIX = ["split", "file_name", "line_no"]


def render_value(name: str, dtype: T.DataType) -> Column:
    """The CSV text of one example column."""
    c = F.col(name)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False")).otherwise(F.lit(""))
    if isinstance(dtype, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(c.rlike(_NEEDS_QUOTES), quoted).otherwise(c), F.lit(""))
    return F.coalesce(c.cast("string"), F.lit(""))


def csv_line(fields: list[tuple[str, T.DataType]] = EXAMPLE_FIELDS) -> Column:
    """One headerless CSV line of the example columns, in order."""
    return F.concat_ws(",", *[render_value(n, t) for n, t in fields]).alias("line")


def parse_lines(lines: DataFrame, fields: list[tuple[str, T.DataType]] = EXAMPLE_FIELDS,
                keep: list[str] = ("split", "file_name", "line_no")) -> DataFrame:
    """Parse a ``line`` column into typed example columns plus ``reason``.

    Empty lines are dropped. ``reason`` is null for a valid line,
    'field_count' when the record does not have exactly ``len(fields)``
    fields, otherwise 'bad_value'.
    """
    n = len(fields)
    # a cell with a quote that does not wrap all of it has no text
    unquoted = F.transform(F.split("line", _SPLIT, -1), lambda cell: F.when(~F.contains(cell, F.lit('"')), cell).when(
        cell.rlike(_QUOTED), F.replace(F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"'))))
    raw = lines.where(F.col("line") != "").select(
        *keep, "line", F.when(F.contains("line", F.lit('"')), unquoted).otherwise(F.split("line", ",", -1)).alias("_f"))
    cells = []
    for i, (name, dtype) in enumerate(fields):
        value = F.get("_f", F.lit(i))
        if not isinstance(dtype, (T.StringType, T.BooleanType)):
            value = F.when(value == "", F.lit(0).cast("bigint")).when(value.rlike(_INTEGER), value.try_cast("bigint"))
        if name == "label":
            value = F.when(value.isin(0, 1), value).cast("int")
        cells.append(value.alias(name))
    parsed = raw.select(*keep, "line", F.size("_f").alias("_n"), F.inline(F.array(F.struct(*cells))))
    missing = functools.reduce(Column.__or__, [F.col(name).isNull() for name, _ in fields])
    reason = F.when(F.col("_n") != n, "field_count").when(missing, "bad_value")
    return parsed.select(*keep, "line", reason.alias("reason"), *[name for name, _ in fields])


def valid(parsed: DataFrame) -> DataFrame:
    """The valid ones of :func:`parse_lines`: split, file_name, line_no and the 23 columns."""
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """The others, with their line and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("split", "file_name", "line_no", "line", "reason")


def example_csv_scan(lines: DataFrame) -> DataFrame:
    """Valid example lines as typed rows: split, file_name, line_no and the 23 columns."""
    return valid(parse_lines(lines))


def example_rejects(lines: DataFrame) -> DataFrame:
    """Non-empty example lines that are not valid examples, with the reason."""
    return rejected(parse_lines(lines))


def write_examples(examples: DataFrame, path: str, files: int | None = None) -> None:
    """Write examples to ``path`` as headerless gzip CSV text, replacing its content.

    ``files`` forces that many output files (1 gives a single file, written
    by one task); by default each partition writes its own file.
    """
    out = examples.select(csv_line())
    if files:
        out = out.repartition(files) if files > 1 else out.coalesce(1)
    write_lines(out, path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a ``line`` column as gzip text, replacing the folder's content."""
    lines.write.mode("overwrite").option("compression", "gzip").text(path)


def read_example_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by :func:`write_examples` as a line table, one row per record.

    A quoted field may hold line breaks, so records are found by a quote-aware reader and rendered again.
    """
    names = [f"_{i}" for i in range(len(EXAMPLE_FIELDS))]
    raw = spark.read.csv(path, schema=", ".join(f"{n} string" for n in names), multiLine=True, lineSep="\n", escape='"', maxCharsPerColumn=-1)
    line = F.concat_ws(",", *[render_value(n, T.StringType()) for n in names])
    return raw.select(
        F.lit("").alias("split"),
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        line.alias("line"),
    )
