"""Example CSV lines: rendering, strict reading and the round trip."""

import tempfile

from pyspark.sql import functions as F

from feedprep import jobs
from feedprep.schema import EXAMPLE_FIELDS
from feedprep.sources import example_csv as CSV

LINE = "1,2251799814268211,IN,MH,7,0,0,False,1009505777,en,2251815105193833,1,B,0,50000178,700031,20,13,0,2,44,5,50"


def _lines(spark, lines):
    return spark.createDataFrame([("train", "train/part-0.gz", i + 1, text) for i, text in enumerate(lines)],
                                 "split string, file_name string, line_no bigint, line string")


def test_valid_rejects_and_empty(spark):
    lines = [
        LINE,
        LINE.replace(",MH,", ",M,H,"),               # an unquoted comma: 24 fields
        LINE[:40],                                   # a cut line
        "",                                          # empty: nothing
        LINE.replace(",44,", ",NaN,"),
        LINE.replace(",IN,", ", IN,"),               # text keeps its space and stays valid
        LINE.replace(",7,0,0,", ", 7,0,0,"),          # a number with a space is not an integer
        "2" + LINE[1:],                              # label must be 0 or 1
        LINE.replace(",2251815105193833,", ",,"),    # empty pub_id reads as 0
        LINE.replace(",MH,", ',"M,H",'),             # a quoted comma
    ]
    df = _lines(spark, lines)
    rejects = {r.line_no: r.reason for r in CSV.example_rejects(df).collect()}
    assert rejects == {2: "field_count", 3: "field_count", 5: "bad_value", 7: "bad_value", 8: "bad_value"}
    valid = {r.line_no: r for r in CSV.example_csv_scan(df).collect()}
    assert sorted(valid) == [1, 6, 9, 10]
    assert valid[6].user_country == " IN" and valid[9].pub_id == 0 and valid[10].user_province == "M,H"
    assert valid[1].has_profile == "False" and valid[1].user_id == 2251799814268211


def test_render_quotes_only_when_needed(spark):
    row = dict(zip([n for n, _ in EXAMPLE_FIELDS], [1, 5, 'a"b', "x,y", 1, 2, 3, True, 9, "en", None] + [0] * 12))
    df = spark.createDataFrame([tuple(row.values())], ", ".join(
        f"{n} {t.simpleString()}" for n, t in EXAMPLE_FIELDS))
    line = df.select(CSV.csv_line()).first().line
    assert line == '1,5,"a""b","x,y",1,2,3,True,9,en,,0,0,0,0,0,0,0,0,0,0,0,0'


def test_round_trip_through_gzip_folder(spark, data_dir):
    from feedprep.operators.encoders import as_read_back

    examples = jobs.train_examples(spark, f"{data_dir}/sf0.01")
    folder = tempfile.mkdtemp(prefix="csv-") + "/out"
    CSV.write_examples(examples, folder)
    CSV.write_examples(examples, folder)  # a rewrite replaces, never appends
    back = CSV.example_csv_scan(CSV.read_example_folder(spark, folder)).drop("split", "file_name", "line_no")
    want = as_read_back(examples)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert spark.read.text(folder).where(F.col("value").contains('"')).count() == \
        examples.where(F.col("user_province").rlike('[,"]') | F.col("user_country").rlike('[,"]')).count()


def test_exported_lines_are_parsed_once_for_training(spark, tmp_path):
    # made-up lines: two valid examples, one with too few fields, one with a label that is none
    good = "1,5,IN,MH,3,0,2,True,9,hi,7,2,A,3,11,12,100,19,0,1,18,2,455"
    lines = [("train", "a", 1, good), ("test", "a", 2, "0" + good[1:]), ("train", "a", 3, "1,2"), ("train", "a", 4, "7" + good[1:])]
    spark.createDataFrame(lines, "split string, file_name string, line_no long, line string").write.parquet(f"{tmp_path}/example_lines.parquet")
    rows = jobs._parsed_examples(spark, str(tmp_path), f"{tmp_path}/out")
    assert not any("example_lines" in name for name in rows.inputFiles())
    assert sorted(rows.collect()) == sorted(jobs.example_csv_scan(spark, str(tmp_path)).collect()) and rows.count() == 2
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects")
    assert {(r.line_no, r.line, r.reason) for r in rejects.collect()} == {(3, "1,2", "field_count"), (4, "7" + good[1:], "bad_value")}
