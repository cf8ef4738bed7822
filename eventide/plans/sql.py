"""DuckDB SQL that states what several jobs return, over views named as the
record tables. Tests compare the jobs with these statements.

The fragments decode records the way the Spark decoders do: split the payload
on every comma, accept integers only as sign and digits, and doubles only in
decimal or exponent notation, ignoring surrounding white space.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_INT_RE = r"'\s*[+-]?[0-9]+\s*'"
_REAL_RE = r"'\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"


def _int(x: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_INT_RE}) THEN TRY_CAST(trim({x}, {_WS}) AS {t}) END"


def _real(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_REAL_RE}) THEN TRY_CAST(trim({x}, {_WS}) AS DOUBLE) END"


DECODED_VIEWS = f"""
SELECT decode(key) AS key, {_real('p[1]')} AS time, p[2] AS category,
       {_int('p[3]', 'INTEGER')} AS watchTime, {_int('p[4]', 'INTEGER')} AS liked
FROM (SELECT key, string_split(decode(value), ',') AS p FROM view_records)
"""

_METER_FIELDS = f"""decode(key) AS key, {_int('p[1]', 'BIGINT')} AS time, {{usage}} AS usage,
       {_int('p[2]', 'BIGINT')} AS userId, p[4] AS location"""

DECODED_METERS = f"""
SELECT {_METER_FIELDS.format(usage=_real('p[3]'))}
FROM (SELECT key, string_split(decode(value), ',') AS p FROM meter_records)
"""

DECODE_ENVELOPE_SQL = """
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset" FROM view_records
"""

PARSE_VIEW_PAYLOAD_SQL = DECODED_VIEWS

PARSE_METER_PAYLOAD_SQL = DECODED_METERS

TOPIC_ROW_COUNTS_SQL = """
SELECT topic, count(*) AS row_count
FROM (SELECT topic FROM view_records UNION ALL SELECT topic FROM meter_records
      UNION ALL SELECT topic FROM weather_records)
GROUP BY topic
"""

VIEW_KEY_COUNT_SQL = "SELECT count(key) AS key_count FROM view_records"

ENGAGEMENT_METRICS_SQL = f"""
SELECT key, category, avg(watchTime) AS avgWatchTime, count(*) AS TotalViewed,
       CAST(sum(CASE WHEN liked = 1 THEN 1 ELSE 0 END) AS BIGINT) AS likes
FROM ({DECODED_VIEWS})
GROUP BY key, category
ORDER BY key NULLS FIRST, category NULLS FIRST
"""

LIKED_CATEGORY_RANKING_SQL = f"""
SELECT category, 1 AS liked, avg(watchTime) AS avgWatchTime, count(*) AS likes
FROM ({DECODED_VIEWS}) WHERE liked = 1
GROUP BY category
ORDER BY likes DESC, category NULLS FIRST
"""

LIKED_VIEWS_SQL = f"SELECT * FROM ({DECODED_VIEWS}) WHERE liked = 1"

DISTINCT_READING_TIMES_SQL = f"SELECT DISTINCT time FROM ({DECODED_METERS})"

DISTINCT_METER_LOCATIONS_SQL = f"SELECT DISTINCT location FROM ({DECODED_METERS})"

EARLIEST_READINGS_SQL = f"""
SELECT * FROM ({DECODED_METERS})
ORDER BY time NULLS FIRST, key NULLS FIRST, usage NULLS FIRST, userId NULLS FIRST, location NULLS FIRST
LIMIT 500
"""

FILTER_METER_KEY_SQL = f"SELECT * FROM ({DECODED_METERS}) WHERE key = '31000007'"

FORMAT_READING_TIME_SQL = f"""
SELECT *, strftime(make_timestamp(time * 1000000), '%Y-%m-%d %H-%M-%S') AS time_label
FROM ({DECODED_METERS})
"""

_METERS_RAW_USAGE = f"""
SELECT {_METER_FIELDS.format(usage='p[3]')}
FROM (SELECT key, string_split(decode(value), ',') AS p FROM meter_records)
"""

DROP_USAGE_SENTINEL_SQL = f"""
SELECT key, time, {_real('usage')} AS usage, userId, location
FROM ({_METERS_RAW_USAGE}) WHERE usage IS DISTINCT FROM 'Null'
"""

CLEAN_METER_SERIES_SQL = f"""
SELECT key, time AS localtime_epoch, usage, userId, location
FROM ({DROP_USAGE_SENTINEL_SQL}) WHERE key = '31000007'
ORDER BY localtime_epoch NULLS FIRST
"""

SAMPLE_METER_READINGS_SQL = f"""
WITH m AS ({DECODED_METERS}),
     chosen AS (SELECT key FROM m ORDER BY time NULLS FIRST, key NULLS FIRST LIMIT 1 OFFSET 1)
SELECT * FROM m WHERE key IN (SELECT key FROM chosen)
"""

VALIDATE_METER_RECORDS_SQL = f"""
SELECT key, time, usage, userId, location, "partition", "offset"
FROM (SELECT {_METER_FIELDS.format(usage=_real('p[3]'))}, len(p) AS n_fields, value, "partition", "offset"
      FROM (SELECT key, value, "partition", "offset", string_split(decode(value), ',') AS p FROM meter_records))
WHERE value IS NOT NULL AND n_fields >= 4 AND time IS NOT NULL AND userId IS NOT NULL
  AND usage IS NOT NULL AND regexp_matches(location, '\\S')
"""

# Weather documents: single-quoted strings are rewritten as double-quoted ones
# (double-quoted strings, which may hold apostrophes, are left alone), then a
# document that is not one valid JSON object gives every field null. A field of
# the wrong JSON type is null on its own, as in the Spark decoder.
_WEATHER_DOCS = """
SELECT key, CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT' THEN doc END AS doc{extra}
FROM (SELECT decode(key) AS key{extra},
             array_to_string(list_transform(
                 regexp_extract_all(decode(value), '"[^"]*"|''[^'']*''|[^''"]+'),
                 lambda x: CASE WHEN x[1] = '''' THEN '"' || x[2:-2] || '"' ELSE x END), '') AS doc
      FROM weather_records)
"""

_JSON_TYPES = {
    "DOUBLE": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "BIGINT": "('BIGINT', 'UBIGINT')",
    "INTEGER": "('BIGINT', 'UBIGINT')",
}


def _jfield(path: str, t: str) -> str:
    if t == "VARCHAR":
        return f"CASE WHEN json_type(doc, '{path}') = 'VARCHAR' THEN json_extract_string(doc, '{path}') END"
    return (
        f"CASE WHEN json_type(doc, '{path}') IN {_JSON_TYPES[t]} "
        f"THEN TRY_CAST(json_extract_string(doc, '{path}') AS {t}) END"
    )


_LOCATION_SQL = [
    ("name", "VARCHAR"), ("region", "VARCHAR"), ("country", "VARCHAR"), ("lat", "DOUBLE"),
    ("lon", "DOUBLE"), ("tz_id", "VARCHAR"), ("localtime_epoch", "BIGINT"), ("localtime", "VARCHAR"),
]
_CURRENT_SQL = [
    ("temp_c", "DOUBLE"), ("temp_f", "DOUBLE"), ("is_day", "INTEGER"), ("wind_mph", "DOUBLE"),
    ("wind_kph", "DOUBLE"), ("wind_degree", "DOUBLE"), ("wind_dir", "VARCHAR"), ("pressure_mb", "DOUBLE"),
    ("pressure_in", "DOUBLE"), ("precip_in", "DOUBLE"), ("precip_mm", "DOUBLE"), ("humidity", "DOUBLE"),
    ("cloud", "DOUBLE"), ("feelslike_c", "DOUBLE"), ("feelslike_f", "DOUBLE"),
]

_OBSERVATION_FIELDS_SQL = ",\n       ".join(
    [f"{_jfield('$.location.' + n, t)} AS {n}" for n, t in _LOCATION_SQL]
    + [f"{_jfield('$.current.' + n, t)} AS {n}" for n, t in _CURRENT_SQL]
)


def decoded_weather(extra: tuple[str, ...] = ()) -> str:
    """Key, the 23 observation fields and any ``extra`` record columns."""
    extra_sql = "".join(f", {c}" for c in extra)
    docs = _WEATHER_DOCS.format(extra=extra_sql)
    return f"SELECT key, {_OBSERVATION_FIELDS_SQL}{extra_sql} FROM ({docs})"


DECODED_WEATHER = decoded_weather()

PARSE_WEATHER_PAYLOAD_SQL = DECODED_WEATHER

_OBS_COLS = ["name", "region", "country", "lat", "lon", "tz_id", "localtime_epoch", "localtime"] + [n for n, _ in _CURRENT_SQL]
_OBS_LIST = ", ".join(_OBS_COLS)
_W = "w." + ", w.".join(_OBS_COLS)
_LABEL = "strftime(make_timestamp(time * 1000000), '%Y-%m-%d %H-%M-%S')"
_CITY = "'Mirapur Bharatvar'"

FILTER_WEATHER_CITY_SQL = f"SELECT * FROM ({DECODED_WEATHER}) WHERE key = {_CITY}"

WEATHER_PARSE_FAILURES_SQL = f"""
SELECT key, count(*) AS records,
       count(*) FILTER (WHERE {' AND '.join(c + ' IS NULL' for c in _OBS_COLS)}) AS failed
FROM ({DECODED_WEATHER}) GROUP BY key
"""

EARLIEST_OBSERVATIONS_SQL = f"""
SELECT * FROM ({DECODED_WEATHER})
ORDER BY localtime_epoch NULLS FIRST, key NULLS FIRST,
         {', '.join(c + ' NULLS FIRST' for c in _OBS_COLS if c != 'localtime_epoch')}
LIMIT 500
"""

OBSERVATION_PREVIEW_SQL = f"""
SELECT * FROM ({DECODED_WEATHER})
ORDER BY localtime_epoch DESC NULLS LAST, key NULLS FIRST,
         {', '.join(c + ' NULLS FIRST' for c in _OBS_COLS if c != 'localtime_epoch')}
LIMIT 10
"""

_PAIRS = f"""
SELECT m.key AS meter_key, m.time, m.usage, m.userId, m.location, w.key AS city_key, {_W}
FROM ({DECODED_METERS}) m JOIN ({DECODED_WEATHER}) w ON m.time = w.localtime_epoch
"""

JOIN_READINGS_OBSERVATIONS_SQL = _PAIRS

LOCATION_AWARE_ENERGY_WEATHER_SQL = _PAIRS + " AND m.location = w.name"

LOCATIONS_WITH_WEATHER_SQL = f"""
SELECT DISTINCT location FROM ({DECODED_METERS}) m
WHERE EXISTS (SELECT 1 FROM ({DECODED_WEATHER}) w WHERE w.localtime_epoch = m.time)
"""

CITY_ENERGY_WEATHER_SQL = f"""
SELECT *, {_LABEL} AS time_label
FROM (SELECT DISTINCT * FROM ({_PAIRS}) WHERE city_key = {_CITY})
"""

CITY_ENERGY_WEATHER_CAPPED_SQL = f"""
WITH m AS (SELECT * FROM ({DECODED_METERS})
           ORDER BY time NULLS FIRST, key NULLS FIRST, usage NULLS FIRST, userId NULLS FIRST, location NULLS FIRST
           LIMIT 500),
     w AS ({EARLIEST_OBSERVATIONS_SQL})
SELECT *, {_LABEL} AS time_label
FROM (SELECT DISTINCT m.key AS meter_key, m.time, m.usage, m.userId, m.location, w.key AS city_key, {_W}
      FROM m JOIN w ON m.time = w.localtime_epoch WHERE w.key = {_CITY})
"""

USAGE_VS_TEMPERATURE_SQL = f"SELECT temp_f, usage FROM ({CITY_ENERGY_WEATHER_SQL})"

USAGE_TIMELINE_SQL = f"""
SELECT time, time_label, usage FROM ({CITY_ENERGY_WEATHER_SQL})
ORDER BY time NULLS FIRST, meter_key NULLS FIRST, usage NULLS FIRST
"""

READINGS_ON_DAY_SQL = f"""
SELECT * FROM ({CITY_ENERGY_WEATHER_SQL}) WHERE time >= 1730851200 AND time < 1730937600
"""

DAILY_USAGE_TIMELINE_SQL = f"""
SELECT time, time_label, usage FROM ({READINGS_ON_DAY_SQL})
ORDER BY time NULLS FIRST, meter_key NULLS FIRST, usage NULLS FIRST
"""

ASSEMBLE_TEMPERATURE_FEATURES_SQL = f"""
SELECT [temp_f] AS features, usage AS label FROM ({CITY_ENERGY_WEATHER_SQL})
WHERE usage IS NOT NULL AND temp_f IS NOT NULL
"""

LATEST_WEATHER_PER_CITY_SQL = f"""
SELECT key, {_OBS_LIST}
FROM ({decoded_weather(('"timestamp"', '"partition"', '"offset"'))})
WHERE key IS NOT NULL AND localtime_epoch IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key
                           ORDER BY localtime_epoch DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

_FLAT_SQL = (
    [(f"$.location.{n}", n, t) for n, t in _LOCATION_SQL]
    + [("$.current.last_updated_epoch", "last_updated_epoch", "BIGINT"), ("$.current.last_updated", "last_updated", "VARCHAR")]
    + [(f"$.current.{n}", n, t) for n, t in [("temp_c", "DOUBLE"), ("temp_f", "DOUBLE"), ("is_day", "INTEGER")]]
    + [("$.current.condition.text", "condition_text", "VARCHAR"), ("$.current.condition.icon", "condition_icon", "VARCHAR"),
       ("$.current.condition.code", "condition_code", "INTEGER")]
    + [(f"$.current.{n}", n, t) for n, t in [
        ("wind_mph", "DOUBLE"), ("wind_kph", "DOUBLE"), ("wind_degree", "DOUBLE"), ("wind_dir", "VARCHAR"),
        ("pressure_mb", "DOUBLE"), ("pressure_in", "DOUBLE"), ("precip_mm", "DOUBLE"), ("precip_in", "DOUBLE"),
        ("humidity", "DOUBLE"), ("cloud", "DOUBLE"), ("feelslike_c", "DOUBLE"), ("feelslike_f", "DOUBLE"),
        ("vis_km", "DOUBLE"), ("vis_miles", "DOUBLE"), ("uv", "DOUBLE"), ("gust_mph", "DOUBLE"), ("gust_kph", "DOUBLE")]]
)

FLATTEN_WEATHER_SQL = (
    "SELECT key, "
    + ",\n       ".join(f"{_jfield(path, t)} AS {n}" for path, n, t in _FLAT_SQL)
    + f" FROM ({_WEATHER_DOCS.format(extra='')})"
)

_METERS_WITH_IDS = f"""
SELECT {_METER_FIELDS.format(usage=_real('p[3]'))}, topic, "partition", "offset"
FROM (SELECT key, topic, "partition", "offset", string_split(decode(value), ',') AS p FROM meter_records)
"""

# Copies of a delivered record share its id and every field.
_READINGS_ONCE = f"""
SELECT DISTINCT topic, "partition", "offset", key, time, location FROM ({_METERS_WITH_IDS})
"""

UNREGISTERED_METERS_SQL = f"""
SELECT key, count(*) AS readings, min(time) AS first_time, max(time) AS last_time
FROM ({_READINGS_ONCE}) m
WHERE key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM meter_sites s WHERE CAST(s.userId AS VARCHAR) = m.key)
GROUP BY key
"""

METER_LOCATION_MISMATCHES_SQL = rf"""
SELECT l.key, s.location AS registered_location, l.location AS sent_location, l.readings
FROM (SELECT key, location, count(*) AS readings FROM ({_READINGS_ONCE}) WHERE key IS NOT NULL GROUP BY key, location) l
JOIN meter_sites s ON CAST(s.userId AS VARCHAR) = l.key
WHERE lower(regexp_replace(l.location, '^\s+|\s+$', '', 'g'))
      IS DISTINCT FROM lower(regexp_replace(s.location, '^\s+|\s+$', '', 'g'))
"""

_STAGE_ONE = "\"timestamp\" < TIMESTAMPTZ '2024-11-16 00:00:00+00'"

LANDED_TABLE_REFRESH_SQL = f"""
SELECT 'registered' AS step, count(*) FILTER (WHERE {_STAGE_ONE}) AS row_count FROM meter_records
UNION ALL SELECT 'stale', count(*) FILTER (WHERE {_STAGE_ONE}) FROM meter_records
UNION ALL SELECT 'refreshed', count(*) FROM meter_records
"""

METER_READING_GAPS_SQL = f"""
WITH once AS (SELECT DISTINCT topic, "partition", "offset", key, time FROM ({_METERS_WITH_IDS})
              WHERE key IS NOT NULL AND time IS NOT NULL),
     slots AS (SELECT key, floor(time / 900) AS slot, count(*) AS n FROM once GROUP BY key, slot)
SELECT key, DATE '1970-01-01' + CAST(floor(slot * 900 / 86400) AS INTEGER) AS day,
       CAST(sum(n) AS BIGINT) AS readings, count(*) AS covered_slots,
       96 - count(*) AS missing_slots, CAST(sum(n) - count(*) AS BIGINT) AS extra_readings
FROM slots GROUP BY key, day
"""

RECOMMEND_CATEGORIES_SQL = f"""
WITH likes AS (
    SELECT DISTINCT key, lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category
    FROM ({DECODED_VIEWS}) WHERE liked = 1 AND key IS NOT NULL AND regexp_matches(category, '\\S')
), shared AS (
    SELECT a.category AS liked, b.category AS other, count(*) AS viewers
    FROM likes a JOIN likes b ON a.key = b.key AND a.category <> b.category GROUP BY ALL
), scores AS (
    SELECT key, other AS category, sum(viewers) AS score
    FROM likes JOIN shared ON category = liked GROUP BY ALL
)
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY score DESC, category) AS INTEGER) AS rank,
       category, CAST(score AS BIGINT) AS score
FROM scores ANTI JOIN likes USING (key, category)
QUALIFY rank <= 3
"""
