"""The jobs' results stated in DuckDB SQL, for testing the Spark plans.

Each constant is a complete DuckDB query over views named like the tables
(``outcome_lines``, ``snapshot_lines``, ``example_lines``). They restate the
rules independently: the JSON object is cut by trying prefixes that end in
'}', types come from DuckDB's own JSON reader, and the as-of choice uses a
window instead of an aggregate.
"""

from __future__ import annotations

# Payload: text from the first '{', outer white space removed; obj: its first complete JSON object.
_PAYLOAD = r"""
payloads AS (
    SELECT *, regexp_replace(regexp_replace(substr(line, strpos(line, '{')), '^\s+', ''), '\s+$', '') AS payload
    FROM (SELECT DISTINCT ON (file_name, line_no) * FROM {table})
    WHERE strpos(line, '{') > 0
),
objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload ELSE substr(payload, 1, list_filter(
        range(1, length(payload) + 1),
        lambda i: substr(payload, i, 1) = '}' AND json_valid(substr(payload, 1, i)))[1]) END AS cut
    FROM payloads
),
typed AS (
    SELECT *, CASE WHEN json_type(cut) = 'OBJECT' THEN cut END AS obj FROM objects
)"""


def _int(path: str) -> str:
    return (f"(CASE WHEN json_type(obj, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract_string(obj, '{path}') AS BIGINT) END)")


def _id(path: str) -> str:
    text = f"json_extract_string(obj, '{path}')"
    return (f"coalesce({_int(path)}, CASE WHEN json_type(obj, '{path}') = 'VARCHAR' "
            f"AND regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS BIGINT) END)")


def _text(path: str) -> str:
    return f"(CASE WHEN json_type(obj, '{path}') = 'VARCHAR' THEN json_extract_string(obj, '{path}') END)"


def _bool(path: str) -> str:
    return f"(CASE WHEN json_type(obj, '{path}') = 'BOOLEAN' THEN json_extract_string(obj, '{path}') = 'true' END)"


def _number(path: str) -> str:
    return (f"(CASE WHEN json_type(obj, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract_string(obj, '{path}') AS DOUBLE) "
            f"WHEN json_type(obj, '{path}') = 'VARCHAR' THEN TRY_CAST(json_extract_string(obj, '{path}') AS DOUBLE) END)")


def _has(path: str) -> str:
    return f"(json_type(obj, '{path}') IS NOT NULL)"


def _is_obj(path: str) -> str:
    return f"coalesce(json_type(obj, '{path}') = 'OBJECT', false)"


def _int_list(path: str) -> str:
    items = f"json_extract(obj, '{path}[*]')"
    return (f"(CASE WHEN json_type(obj, '{path}') = 'ARRAY' AND "
            f"coalesce(list_bool_and(list_transform({items}, lambda x: json_type(x) IN ('UBIGINT', 'BIGINT'))), true) "
            f"THEN list_transform({items}, lambda x: TRY_CAST(json_extract_string(x, '$') AS BIGINT)) END)")


OUTCOME_PARSE_SQL = "WITH " + _PAYLOAD.replace("{table}", "outcome_lines") + f""",
fields AS (
    SELECT file_name, line_no, log_hour, line, obj IS NULL AS bad_json,
        {_has('$.user_id')} AND {_has('$.item_id')} AND {_has('$.action')} AND {_has('$.timestamp')}
            AND {_has('$.duration')} AND {_has('$.play_time')} AS all_keys,
        {_id('$.user_id')} AS user_id, {_id('$.item_id')} AS item_id, {_text('$.action')} AS action,
        {_int('$.timestamp')} AS timestamp, {_number('$.duration')} AS duration,
        {_number('$.play_time')} AS play_time
    FROM typed
)
SELECT *, CASE WHEN bad_json THEN 'bad_json' WHEN NOT all_keys THEN 'missing_key'
    WHEN action IS NULL THEN 'null_action' WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
    WHEN timestamp IS NULL THEN 'bad_time' WHEN duration IS NULL OR play_time IS NULL THEN 'bad_number'
    WHEN action = 'duration' AND duration = 0 THEN 'zero_duration' END AS reason
FROM fields"""

_U, _I, _R, _S = "$.UserInfo", "$.ItemInfo", "$.ItemInfo.recording", "$.ItemInfo.recording.song_info"

SNAPSHOT_PARSE_SQL = "WITH " + _PAYLOAD.replace("{table}", "snapshot_lines") + f""",
fields AS (
    SELECT file_name, line_no, log_hour, line, obj IS NULL AS bad_json,
        {_has('$.UserID')} AND {_has('$.ItemID')} AND {_has('$.TimeStamp')} AND {_has('$.UserInfo')}
            AND {_has('$.ItemInfo')} AS all_keys,
        {_is_obj(_U)} AND {_is_obj(_I)} AS objects,
        {_id('$.UserID')} AS user_key, {_id('$.ItemID')} AS item_key, {_int('$.TimeStamp')} AS snapshot_ts,
        {_int(_U + '.user_id')} AS u_user_id, {_text(_U + '.country')} AS u_country,
        {_text(_U + '.province')} AS u_province, {_int(_U + '.user_level')} AS u_user_level,
        {_int(_U + '.gender')} AS u_gender, {_int(_U + '.age')} AS u_age,
        {_bool(_U + '.has_profile_image')} AS u_has_profile_image,
        {_int(_I + '.sm_id')} AS i_sm_id, {_text(_I + '.language')} AS i_language,
        {_int(_I + '.user_id')} AS i_user_id, {_int(_I + '.report_num')} AS i_report_num,
        {_int(_I + '.share_num')} AS i_share_num, {_int(_I + '.like_num')} AS i_like_num,
        {_int(_I + '.comment_num')} AS i_comment_num,
        {_is_obj(_R)} AS has_recording,
        {_int(_R + '.media_type')} AS r_media_type, {_int(_R + '.duration')} AS r_duration,
        {_text(_R + '.grade')} AS r_grade, {_int(_R + '.recall_level')} AS r_recall_level,
        {_is_obj(_R)} AND {_is_obj(_S)} AS has_song_info,
        {_int(_S + '.song_id')} AS s_song_id, {_int(_S + '.artist_id')} AS s_artist_id,
        {_int(_S + '.song_src')} AS s_song_src, {_int_list(_S + '.song_genres')} AS s_song_genres
    FROM typed
)
SELECT *, CASE WHEN bad_json THEN 'bad_json' WHEN NOT all_keys THEN 'missing_key'
    WHEN user_key IS NULL OR item_key IS NULL THEN 'bad_id' WHEN snapshot_ts IS NULL THEN 'bad_time'
    WHEN NOT objects THEN 'bad_payload' END AS reason
FROM fields"""

OUTCOME_EXTRACT_SQL = f"""SELECT file_name, line_no, log_hour, user_id, item_id, action, timestamp, duration, play_time
FROM ({OUTCOME_PARSE_SQL}) WHERE reason IS NULL"""

OUTCOME_REJECTS_SQL = f"""SELECT file_name, line_no, log_hour, line, reason
FROM ({OUTCOME_PARSE_SQL}) WHERE reason IS NOT NULL"""

SNAPSHOT_REJECTS_SQL = f"""SELECT file_name, line_no, log_hour, line, reason
FROM ({SNAPSHOT_PARSE_SQL}) WHERE reason IS NOT NULL"""

_FEATURES = """coalesce(u_user_id, 0) AS user_id, coalesce(u_country, '') AS user_country,
    coalesce(u_province, '') AS user_province, coalesce(u_user_level, 0) AS user_level,
    coalesce(u_gender, 0) AS user_gender, coalesce(u_age, 0) AS user_age,
    coalesce(u_has_profile_image, false) AS has_profile, coalesce(i_sm_id, 0) AS item_id,
    coalesce(split_part(i_language, '-', 1), '') AS item_lang, i_user_id AS pub_id,
    coalesce(CASE WHEN has_recording THEN r_media_type END, 0) AS media_type,
    coalesce(CASE WHEN has_recording THEN r_grade END, '') AS grade,
    coalesce(CASE WHEN has_recording THEN r_recall_level END, 0) AS recall_level,
    coalesce(CASE WHEN has_song_info THEN s_song_id END, 0) AS song_id,
    coalesce(CASE WHEN has_song_info THEN s_artist_id END, 0) AS artist_id,
    coalesce(CASE WHEN has_song_info THEN s_song_src END, 0) AS song_src,
    coalesce(CASE WHEN has_song_info THEN s_song_genres[1] END, 36) AS song_genres,
    coalesce(i_report_num, 0) AS report_num, coalesce(i_share_num, 0) AS share_num,
    coalesce(i_like_num, 0) AS like_num, coalesce(i_comment_num, 0) AS comment_num,
    coalesce(CASE WHEN has_recording THEN r_duration END, 0) AS duration"""

_FEATURE_ORDER = ("user_id, user_country, user_province, user_level, user_gender, user_age, has_profile, "
                  "item_id, item_lang, pub_id, media_type, grade, recall_level, song_id, artist_id, song_src, "
                  "song_genres, report_num, share_num, like_num, comment_num, duration")
_EXAMPLE = "label, " + _FEATURE_ORDER


def _examples_sql(outcome_hours: tuple[str, str] | None, snapshot_hours: tuple[str, str] | None,
                  positive_users: bool, final: str = f"SELECT {_EXAMPLE} FROM kept") -> str:
    def window(hours):
        if hours is None:
            return "true"
        return (f"log_hour BETWEEN TIMESTAMPTZ '{hours[0]}+00' AND TIMESTAMPTZ '{hours[1]}+00'")

    user_filter = ("WHERE user_id IN (SELECT user_id FROM complete GROUP BY user_id HAVING max(label) = 1)"
                   if positive_users else "")
    return f"""WITH outcome_parse AS ({OUTCOME_PARSE_SQL}),
snapshot_parse AS ({SNAPSHOT_PARSE_SQL}),
outcomes AS (
    SELECT user_id, item_id, action, timestamp,
        CASE WHEN action IN ('show', 'unwanted') THEN 0
             WHEN action = 'duration' AND play_time / duration < 0.1 THEN 0 ELSE 1 END AS label
    FROM outcome_parse WHERE reason IS NULL AND action <> 'click' AND {window(outcome_hours)}
),
pairs AS (
    SELECT user_id, item_id, label, timestamp, action FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY label DESC,
            (action <> 'duration') DESC, timestamp DESC, action DESC) AS rn FROM outcomes) WHERE rn = 1
),
snapshots AS (
    SELECT user_key, item_key, snapshot_ts, i_like_num AS snapshot_like_num,
        has_recording AND has_song_info AND coalesce(u_user_id, 0) <> 0 AND coalesce(i_sm_id, 0) <> 0 AS complete,
        {_FEATURES}
    FROM snapshot_parse WHERE reason IS NULL AND {window(snapshot_hours)}
),
matched AS (
    SELECT * FROM (
        SELECT p.user_id AS key_user_id, p.item_id AS key_item_id, p.label, p.timestamp AS outcome_ts, s.*,
            row_number() OVER (PARTITION BY p.user_id, p.item_id ORDER BY s.snapshot_ts DESC,
                {", ".join(f"s.{c} DESC NULLS LAST" for c in _FEATURE_ORDER.split(", "))},
                s.complete DESC) AS rn
        FROM pairs p JOIN snapshots s
          ON p.user_id = s.user_key AND p.item_id = s.item_key AND s.snapshot_ts < p.timestamp
    ) WHERE rn = 1
),
complete AS (SELECT * FROM matched WHERE complete),
kept AS (SELECT * FROM complete {user_filter})
{final}"""


_TRAIN = ("2025-03-03 00:00:00", "2025-03-14 23:00:00")
_TEST = ("2025-03-15 00:00:00", "2025-03-16 23:00:00")
_SNAP = ("2025-03-03 00:00:00", "2025-03-16 23:00:00")

TRAIN_EXAMPLES_SQL = _examples_sql(_TRAIN, _SNAP, True)
TEST_EXAMPLES_SQL = _examples_sql(_TEST, _SNAP, False)
EXAMPLES_FROM_LOGS_SQL = _examples_sql(None, None, False)
RESOLVE_OUTCOMES_SQL = _examples_sql(None, None, False, "SELECT * FROM pairs")
ASOF_JOIN_SQL = _examples_sql(None, None, False, """SELECT key_user_id AS user_id, key_item_id AS item_id,
    label, outcome_ts, snapshot_ts, snapshot_like_num AS like_num FROM matched""")
COMPLETENESS_GUARD_SQL = _examples_sql(None, None, False, """SELECT key_user_id AS user_id,
    key_item_id AS item_id, label, outcome_ts, snapshot_ts, snapshot_like_num AS like_num FROM complete""")

SNAPSHOT_EXTRACT_SQL = f"""SELECT file_name, line_no, log_hour, user_key, item_key, snapshot_ts,
    u_user_id, u_country, u_province, u_user_level, u_gender, u_age, u_has_profile_image,
    i_sm_id, i_language, i_user_id, i_report_num, i_share_num, i_like_num, i_comment_num,
    has_recording, r_media_type, r_duration, r_grade, r_recall_level,
    has_song_info, s_song_id, s_artist_id, s_song_src, s_song_genres
FROM ({SNAPSHOT_PARSE_SQL}) WHERE reason IS NULL"""

# ------------------------------------------------------------ line scans by file hour

_DISTINCT = "(SELECT DISTINCT ON (file_name, line_no) * FROM {t})"


def _hours(first: str, last: str) -> str:
    return f"log_hour BETWEEN TIMESTAMPTZ '{first}+00' AND TIMESTAMPTZ '{last}+00'"


LOG_SCAN_SQL = f"""SELECT 'outcomes' AS log, file_name, line_no, log_hour, line FROM {_DISTINCT.format(t='outcome_lines')}
UNION ALL SELECT 'snapshots', file_name, line_no, log_hour, line FROM {_DISTINCT.format(t='snapshot_lines')}"""

HOURLY_RANGE_SCAN_SQL = f"""SELECT file_name, line_no, log_hour, line FROM {_DISTINCT.format(t='outcome_lines')}
WHERE {_hours('2025-03-14 00:00:00', '2025-03-14 23:00:00')}"""

UNION_HOURS_SQL = f"""SELECT 'a' AS range, file_name, line_no, log_hour, line FROM {_DISTINCT.format(t='outcome_lines')}
WHERE {_hours('2025-03-13 00:00:00', '2025-03-14 23:00:00')}
UNION ALL SELECT 'b', file_name, line_no, log_hour, line FROM {_DISTINCT.format(t='outcome_lines')}
WHERE {_hours('2025-03-14 00:00:00', '2025-03-15 23:00:00')}"""

DROP_NOISE_LINES_SQL = f"""SELECT log, file_name, line_no, line FROM ({LOG_SCAN_SQL}) WHERE strpos(line, '{{') > 0"""

MISSING_HOURS_SQL = """WITH wanted AS (
    SELECT h AS log_hour FROM generate_series(TIMESTAMPTZ '2025-03-03 00:00:00+00',
                                              TIMESTAMPTZ '2025-03-16 23:00:00+00', INTERVAL 1 HOUR) AS t(h)
), present AS (
    SELECT DISTINCT 'outcomes' AS log, log_hour FROM outcome_lines
    UNION ALL SELECT DISTINCT 'snapshots', log_hour FROM snapshot_lines
)
SELECT l.log, w.log_hour, strftime(w.log_hour AT TIME ZONE 'UTC', '%Y%m%d') AS dt,
       strftime(w.log_hour AT TIME ZONE 'UTC', '%Y%m%d%H') AS hour
FROM wanted w CROSS JOIN (VALUES ('outcomes'), ('snapshots')) AS l(log)
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.log = l.log AND p.log_hour = w.log_hour)"""

TIME_SPLIT_SQL = f"""SELECT DISTINCT 'outcomes' AS log, log_hour, 'train' AS "window" FROM outcome_lines
WHERE {_hours('2025-03-03 00:00:00', '2025-03-14 23:00:00')}
UNION ALL SELECT DISTINCT 'outcomes', log_hour, 'test' FROM outcome_lines
WHERE {_hours('2025-03-15 00:00:00', '2025-03-16 23:00:00')}
UNION ALL SELECT DISTINCT 'snapshots', log_hour, 'snapshot' FROM snapshot_lines
WHERE {_hours('2025-03-03 00:00:00', '2025-03-16 23:00:00')}"""
