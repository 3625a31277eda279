"""Irregular log lines: noise, bad JSON, coercions and rejects."""

import json

from feedprep.functions import json as J
from feedprep.operators import extract
from tests.lines import line_table


def _reasons(spark, lines, kind="outcomes"):
    table = line_table(spark, lines, kind)
    parse = extract.parse_outcomes if kind == "outcomes" else extract.parse_snapshots
    return [r.reason for r in parse(table).orderBy("line_no").collect()]


def test_noise_lines_yield_nothing(spark):
    table = line_table(spark, ["", "heartbeat ok", "reconnecting to broker ..."])
    assert extract.parse_outcomes(table).count() == 0


def test_outcome_reasons(spark):
    ok = {"user_id": 1, "item_id": 2, "action": "show", "timestamp": 5, "duration": 1, "play_time": 0}

    def with_(**kw):
        d = dict(ok, **kw)
        return json.dumps({k: v for k, v in d.items() if v != "DROP"})

    lines = [
        json.dumps(ok),
        '{"user_id": 1, "item_id": 2, "act',
        with_(play_time="DROP"),
        with_(action=None),
        with_(action=5),
        with_(user_id="12.5"),
        with_(user_id=7.0),
        with_(timestamp="5"),
        with_(duration="abc"),
        with_(action="duration", duration=0),
        json.dumps(ok) + " trailing text {",
        with_(user_id="007", duration="0220", play_time="22"),
        with_(user_id=None),
    ]
    assert _reasons(spark, lines) == [
        None, "bad_json", "missing_key", "null_action", "null_action", "bad_id", "bad_id",
        "bad_time", "bad_number", "zero_duration", None, None, "bad_id"]


def test_digit_strings_keep_every_digit(spark):
    line = json.dumps({"user_id": "002251799814268211", "item_id": 9007199254740993, "action": "like",
                       "timestamp": 1, "duration": 1, "play_time": 1})
    row = extract.outcome_extract(line_table(spark, [line])).collect()[0]
    assert (row.user_id, row.item_id) == (2251799814268211, 9007199254740993)


def test_snapshot_reasons_and_nested_types(spark):
    base = {"UserID": "5", "ItemID": 6, "TimeStamp": 7, "UserInfo": {"user_id": 5, "country": 3},
            "ItemInfo": {"sm_id": 6, "like_num": "9", "recording": ""}}
    lines = [
        json.dumps(base),
        json.dumps({k: v for k, v in base.items() if k != "ItemInfo"}),
        json.dumps(dict(base, UserID="x")),
        json.dumps(dict(base, TimeStamp=7.5)),
        json.dumps(dict(base, UserInfo=[1])),
    ]
    assert _reasons(spark, lines, "snapshots") == [None, "missing_key", "bad_id", "bad_time", "bad_payload"]
    row = extract.snapshot_extract(line_table(spark, lines[:1], "snapshots")).collect()[0]
    assert (row.user_key, row.u_country, row.i_like_num, row.has_recording) == (5, None, None, False)


def test_malformed_payloads_are_rejected_wherever_they_break(spark):
    # broken on purpose: each line has all keys with usable values, but is no JSON
    whole = ('{"UserID": 5, "ItemID": 6, "TimeStamp": 7, "UserInfo": {"user_id": 5}, "ItemInfo": {"sm_id": 6, "recording": '
             '{"duration": 45, "song_info": {"song_id": 3}}}, "model": "m", "scores": {"ctr": 0.5}}')
    breaks = [(": 45", ": 4 5"), ('"song_id": 3', '"song_id": 3]'), ('"duration"', "'duration'"), ("0.5}}", "0.5"), ("0.5", "NaN"), ('"model"', "model")]
    lines = [whole, *[whole.replace(*b) for b in breaks]]
    for with_ranker in (False, True):
        rows = extract.parse_snapshots(line_table(spark, lines, "snapshots"), with_ranker).orderBy("line_no").collect()
        assert [r.reason for r in rows] == [None] + ["bad_json"] * len(breaks)


def test_snapshot_lines_are_read_once(spark):
    table = line_table(spark, ['{"UserID": 5}'], "snapshots")
    plan = extract.parse_snapshots(table)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1 and "regexp_replace" not in plan


def test_payload_and_parses(spark):
    from pyspark.sql import functions as F

    table = line_table(spark, ['pre {"a": 1}  \t', 'x {"a": ', '{"a": 1} tail'])
    rows = table.select(J.payload(F.col("line")).alias("p")).select("p", J.parses(F.col("p")).alias("ok")).collect()
    assert [(r.p, r.ok) for r in rows] == [('{"a": 1}', True), ('{"a":', False), ('{"a": 1} tail', True)]
