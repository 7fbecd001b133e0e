"""DuckDB statements stating what the batch jobs return, over views named like the tables.

Each constant computes one job's result directly in SQL; the tests compare the
Spark jobs with them.  Times are naive UTC timestamps.
"""

# Distinct arrivals of the typed feed: rows with equal seq are copies.
_ARRIVALS = "arrivals AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)"

# Tokens of text lines: one empty token for an empty line, none for spaces only.
_TOKENS = """tokens AS (
  SELECT line_id, unnest(generate_series(0, len(t) - 1)) AS pos, unnest(t) AS token
  FROM (SELECT line_id,
               CASE WHEN value = '' THEN ['']
                    WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(value, ' '), ' ') END AS t
        FROM text_lines))"""

# Valid reading lines: at least three fields, ts a bigint and vc an int, spelled strictly.
_PARSED = """parsed AS (
  SELECT seq, arrived_at, f[1] AS id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS vc,
         len(f) AS nf
  FROM (SELECT seq, arrived_at, string_split(value, ',') AS f FROM reading_lines)),
valid AS (SELECT * FROM parsed WHERE nf >= 3 AND ts IS NOT NULL AND vc IS NOT NULL)"""

TUMBLING_EVENT_WINDOWS = f"""
WITH {_ARRIVALS}
SELECT id,
       make_timestamp((ts - ((ts % 10) + 10) % 10) * 1000000) AS window_start,
       make_timestamp((ts - ((ts % 10) + 10) % 10 + 10) * 1000000) AS window_end,
       count(*) AS n,
       arg_max(ts, seq) AS last_ts,
       CAST(sum(vc) AS BIGINT) AS sum_vc
FROM arrivals GROUP BY 1, 2, 3
"""

EVENT_SESSIONS = f"""
WITH {_ARRIVALS},
flagged AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 10 THEN 0 ELSE 1 END AS starts
  FROM arrivals),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM flagged)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 10) * 1000000) AS session_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM numbered GROUP BY id, sid
"""

GLOBAL_WINDOW = f"""
WITH {_ARRIVALS}
SELECT id, count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc, arg_max(ts, seq) AS last_ts
FROM arrivals GROUP BY id
"""

COUNT_TUMBLING_WINDOWS = f"""
WITH {_ARRIVALS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM arrivals)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM numbered GROUP BY id, (k - 1) // 5 HAVING count(*) = 5
"""

COUNT_SLIDING_WINDOWS = f"""
WITH {_ARRIVALS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k FROM arrivals)
SELECT id, seq AS last_seq, count(*) OVER w AS n, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc
FROM numbered
WINDOW w AS (PARTITION BY id ORDER BY k ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
QUALIFY k % 2 = 0
"""

_RUNNING = "(PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

RUNNING_SUM = f"""
WITH {_ARRIVALS}
SELECT seq, id, first_value(ts) OVER {_RUNNING} AS ts, CAST(sum(vc) OVER {_RUNNING} AS BIGINT) AS sum_vc
FROM arrivals
"""

RUNNING_MAX = f"""
WITH {_ARRIVALS}
SELECT seq, id, first_value(ts) OVER {_RUNNING} AS ts, max(vc) OVER {_RUNNING} AS max_vc FROM arrivals
"""

RUNNING_MIN = f"""
WITH {_ARRIVALS}
SELECT seq, id, first_value(ts) OVER {_RUNNING} AS ts, min(vc) OVER {_RUNNING} AS min_vc FROM arrivals
"""

# The winner so far: greatest (smallest) vc, earliest seq on ties; null vc never wins.
RUNNING_MAX_BY = f"""
WITH {_ARRIVALS},
won AS (
  SELECT seq, id,
         arg_max({{'s': seq, 't': ts, 'v': vc}},
                 CASE WHEN vc IS NOT NULL THEN {{'v': vc, 's': -seq}} END) OVER {_RUNNING} AS w
  FROM arrivals)
SELECT seq, id, w.s AS max_seq, w.t AS max_ts, w.v AS max_vc FROM won
"""

RUNNING_MIN_BY = f"""
WITH {_ARRIVALS},
won AS (
  SELECT seq, id,
         arg_min({{'s': seq, 't': ts, 'v': vc}},
                 CASE WHEN vc IS NOT NULL THEN {{'v': vc, 's': seq}} END) OVER {_RUNNING} AS w
  FROM arrivals)
SELECT seq, id, w.s AS min_seq, w.t AS min_ts, w.v AS min_vc FROM won
"""

RUNNING_REDUCE = f"""
WITH {_ARRIVALS}
SELECT seq, id, ts, CAST(sum(vc) OVER {_RUNNING} AS BIGINT) AS sum_vc FROM arrivals
"""

WORD_COUNT = f"""
WITH {_TOKENS}
SELECT token AS word, count(*) AS n FROM tokens GROUP BY token
"""

LINE_TOKENS = f"""
WITH {_TOKENS}
SELECT line_id, CAST(pos AS INTEGER) AS pos, token FROM tokens
"""

RUNNING_WORD_COUNT = f"""
WITH {_TOKENS}
SELECT line_id, CAST(pos AS INTEGER) AS pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS n
FROM tokens
"""

PARSED_READINGS = f"""
WITH {_PARSED}
SELECT seq, arrived_at AT TIME ZONE 'UTC' AS arrived_at, id, ts, vc FROM valid
"""

ROUTED_READINGS = f"""
WITH {_PARSED}
SELECT seq, id, ts, vc,
       CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route
FROM valid
"""

SENSOR_IDS = "SELECT seq, id FROM sensor_readings"

SENSOR_S1 = "SELECT seq, id, ts, vc FROM sensor_readings WHERE id = 's1'"

SENSOR_FIELDS = """
SELECT seq, 0 AS pos, CAST(ts AS VARCHAR) AS value FROM sensor_readings WHERE id IN ('s1', 's2')
UNION ALL
SELECT seq, 1 AS pos, CAST(vc AS VARCHAR) AS value FROM sensor_readings WHERE id = 's2'
"""

LABELLED_LINES = """
SELECT CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END
       || '> WaterSensor(id=' || coalesce(id, 'null')
       || ', ts=' || coalesce(CAST(ts AS VARCHAR), 'null')
       || ', vc=' || coalesce(CAST(vc AS VARCHAR), 'null') || ')' AS line
FROM sensor_readings
"""

LATE_READINGS = f"""
WITH {_PARSED},
flagged AS (
  SELECT seq, id, ts, ts - ((ts % 10) + 10) % 10 AS ws,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM valid)
SELECT seq, id, ts, make_timestamp(ws * 1000000) AS window_start,
       coalesce(prior >= ws + 10 + 3, false) AS late
FROM flagged
"""

EVEN_ODD_BRANCHES = """
SELECT seq, value, 'even' AS branch FROM numbers WHERE value % 2 = 0
UNION ALL
SELECT seq, value, 'odd' AS branch FROM numbers WHERE value % 2 = 1
"""

NUMBER_UNION = """
SELECT 'numbers' AS source, seq, value FROM numbers
UNION ALL
SELECT 'number_texts' AS source, seq, TRY_CAST(value AS INTEGER) AS value FROM number_texts
WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
"""

PREFIXED_TEXTS = """
SELECT 'numbers' AS source, seq, '来源于数字流' || CAST(value AS VARCHAR) AS text FROM numbers
UNION ALL
SELECT 'number_texts' AS source, seq, '来源于字母流' || value AS text FROM number_texts
"""

EVERY_PARTITION_COPIES = """
SELECT seq, value, CAST(part AS INTEGER) AS part FROM numbers, range(4) AS r(part)
"""

FIRST_PARTITION = "SELECT seq, value, 0 AS part FROM numbers"

PLACED_BY_VALUE = """
SELECT seq, value, CAST(((TRY_CAST(value AS INTEGER) % 2) + 2) % 2 AS INTEGER) AS part
FROM number_texts
WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
"""

KEYED_INNER_JOIN = """
SELECT l.k, l.l, l.ts AT TIME ZONE 'UTC' AS left_ts, r.r, r.n, r.ts AT TIME ZONE 'UTC' AS right_ts
FROM pair_left l JOIN pair_right r ON l.k = r.k
"""

SENSOR_TOTALS = f"""
WITH {_ARRIVALS}
SELECT id, count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc, min(vc) AS min_vc, max(vc) AS max_vc,
       max(seq) AS last_seq, arg_max(ts, seq) AS last_ts
FROM arrivals GROUP BY id
"""

LATEST_READING = f"""
WITH {_PARSED}
SELECT id, max(seq) AS seq, arg_max(arrived_at, seq) AT TIME ZONE 'UTC' AS arrived_at,
       arg_max(ts, seq) AS ts, arg_max(vc, seq) AS vc
FROM valid GROUP BY id
"""

DISTINCT_READINGS = "SELECT DISTINCT seq, id, ts, vc FROM sensor_readings"

ALL_READINGS = "SELECT seq, id, ts, vc FROM sensor_readings"

TIME_BOUNDED_JOIN = """
SELECT l.k, l.l, l.ts AT TIME ZONE 'UTC' AS left_ts, r.r, r.n, r.ts AT TIME ZONE 'UTC' AS right_ts
FROM pair_left l JOIN pair_right r
  ON l.k = r.k AND r.ts BETWEEN l.ts - INTERVAL 1 HOUR AND l.ts + INTERVAL 1 HOUR
"""

# Valid readings with their arrival time in epoch microseconds.
_ARRIVED = f"""{_PARSED},
arrived AS (SELECT seq, id, ts, vc, epoch_us(arrived_at) AS t FROM valid)"""

ARRIVAL_WINDOW_FOLD = f"""
WITH {_ARRIVED}
SELECT id, make_timestamp(t // 10000000 * 10000000) AS window_start,
       make_timestamp(t // 10000000 * 10000000 + 10000000) AS window_end,
       arg_max(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc
FROM arrived GROUP BY 1, 2, 3
"""

ARRIVAL_WINDOW_SUM_TEXT = f"""
WITH {_ARRIVED}
SELECT id, make_timestamp(t // 10000000 * 10000000) AS window_start,
       make_timestamp(t // 10000000 * 10000000 + 10000000) AS window_end,
       CAST(CAST(sum(vc) AS BIGINT) AS VARCHAR) AS sum_vc
FROM arrived GROUP BY 1, 2, 3
"""

ARRIVAL_SLIDING_WINDOWS = f"""
WITH {_ARRIVED},
spread AS (SELECT *, t // 2000000 * 2000000 - unnest(range(0, 5)) * 2000000 AS ws FROM arrived)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM spread WHERE ws > t - 10000000 GROUP BY id, ws
"""

ARRIVAL_SESSIONS = f"""
WITH {_ARRIVED},
flagged AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY id ORDER BY t, seq) <= 10000000 THEN 0 ELSE 1 END AS starts
  FROM arrived),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM flagged)
SELECT id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 10000000) AS session_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM numbered GROUP BY id, sid
"""


def _kept(source: str, size: int, delay: int) -> str:
    """Readings not dropped as late: the greatest earlier ts is below window end + delay."""
    return f"""kept AS (
  SELECT * FROM (
    SELECT seq, id, ts, vc, ts - ((ts % {size}) + {size}) % {size} AS ws,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM {source})
  WHERE prior IS NULL OR prior < ws + {size} + {delay})"""


def _window_report(delay: int) -> str:
    return f"""
WITH {_PARSED},
{_kept("valid", 10, delay)}
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count(*) AS n, list({{'seq': seq, 'ts': ts, 'vc': vc}} ORDER BY seq) AS readings
FROM kept GROUP BY id, ws
"""


WINDOW_REPORT_NO_DISORDER = _window_report(0)

WINDOW_REPORT_3S_DISORDER = _window_report(3)

HOURLY_STATS = f"""
WITH {_PARSED},
{_kept("valid", 3600, 600)}
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc, min(vc) AS min_vc, max(vc) AS max_vc
FROM kept GROUP BY id, ws
"""

STREAM_TUMBLING_EVENT_WINDOWS = f"""
WITH {_ARRIVALS},
{_kept("arrivals", 10, 3)}
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count(*) AS n, arg_max(ts, seq) AS last_ts, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM kept GROUP BY id, ws
"""

HOURLY_BUCKETED_LINES = """
SELECT strftime(arrived_at AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS bucket, value FROM reading_lines
"""

RAW_LINE_VALUES = "SELECT value FROM reading_lines"

PUBLISHED_LINES = "SELECT seq, value FROM reading_lines"

JDBC_READINGS = f"""
WITH {_PARSED}
SELECT id, ts, vc FROM valid
"""

# Runs of consecutive fault readings (vc = -1) per sensor in arrival order (gaps and islands).
FAULT_RUNS = f"""
WITH {_ARRIVALS},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k,
         sum(CASE WHEN vc = -1 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS f
  FROM arrivals)
SELECT id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS n,
       arg_min(ts, seq) AS first_ts, arg_max(ts, seq) AS last_ts
FROM numbered WHERE vc = -1 GROUP BY id, k - f
"""

LATE_SHARE_BY_DELAY = f"""
WITH {_PARSED},
flagged AS (
  SELECT ts - ((ts % 10) + 10) % 10 + 10 AS window_end,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM valid),
delays AS (SELECT unnest([0, 3, 60, 600]) AS delay_s)
SELECT CAST(d.delay_s AS INTEGER) AS delay_s, count(*) AS readings,
       CAST(sum(CASE WHEN prior >= window_end + d.delay_s THEN 1 ELSE 0 END) AS BIGINT) AS late,
       round(sum(CASE WHEN prior >= window_end + d.delay_s THEN 1 ELSE 0 END) / count(*), 6) AS late_share
FROM flagged, delays d GROUP BY d.delay_s
"""

# Silences of more than 10 minutes between consecutive valid readings of a sensor, by arrival.
ARRIVAL_GAPS = f"""
WITH {_PARSED},
prev AS (SELECT seq, id, arrived_at, lag(arrived_at) OVER (PARTITION BY id ORDER BY seq) AS p FROM valid)
SELECT id, p AT TIME ZONE 'UTC' AS gap_start, arrived_at AT TIME ZONE 'UTC' AS gap_end,
       (epoch_us(arrived_at) - epoch_us(p)) / 1000000.0 AS gap_seconds, seq
FROM prev WHERE epoch_us(arrived_at) - epoch_us(p) > 600000000
"""

# One Number:i record per row of the integer feed, i counting from 0.
NUMBERED_RECORDS = """
SELECT 'Number:' || CAST(row_number() OVER () - 1 AS VARCHAR) AS value FROM numbers
"""

HOURLY_FEED_QUALITY = """
WITH classed AS (
  SELECT date_trunc('hour', arrived_at AT TIME ZONE 'UTC') AS hour_start, seq, value, f[1] AS id,
         CASE WHEN len(f) < 3 THEN 'missing_field'
              WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'bad_ts'
              WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'bad_vc'
              ELSE 'valid' END AS class
  FROM (SELECT *, string_split(value, ',') AS f FROM reading_lines)),
numbered AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY seq) AS nth FROM classed)
SELECT hour_start, count(*), count(*) FILTER (class = 'valid'), count(*) FILTER (class = 'missing_field'),
       count(*) FILTER (class = 'bad_ts'), count(*) FILTER (class = 'bad_vc'),
       count(*) FILTER (class = 'valid' AND nth > 1), count(DISTINCT id) FILTER (class = 'valid')
FROM numbered GROUP BY 1
"""

LATE_WINDOW_CORRECTIONS = f"""
SELECT id, window_start, count(*) FILTER (NOT late) AS live_n, count(*) AS full_n,
       CAST(sum(vc) FILTER (NOT late) AS BIGINT) AS live_sum, CAST(sum(vc) AS BIGINT) AS full_sum
FROM (WITH {_PARSED} SELECT seq, vc FROM valid) JOIN ({LATE_READINGS}) USING (seq)
GROUP BY 1, 2 HAVING bool_or(late)
"""

LATEST_MATCH = """
SELECT l.k, l.l, l.ts AT TIME ZONE 'UTC' AS left_ts, r.v.r, r.v.n, r.ts AT TIME ZONE 'UTC' AS right_ts
FROM pair_left l ASOF LEFT JOIN (
  SELECT k, ts, min({'r': r, 'n': n}) AS v FROM pair_right WHERE k IS NOT NULL GROUP BY k, ts) r
ON l.k = r.k AND l.ts >= r.ts
"""

# Rows with the same latest earlier clearing level make up one stretch, which ends with the next clearing.
ALARM_EPISODES = f"""
WITH {_ARRIVALS},
stretches AS (
  SELECT *, coalesce(max(CASE WHEN vc BETWEEN 0 AND 250 THEN seq END) OVER (
    PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) AS cleared
  FROM arrivals)
SELECT id, min(seq) FILTER (vc >= 300) AS start_seq, arg_min(ts, seq) FILTER (vc >= 300) AS start_ts,
       max(seq) FILTER (vc BETWEEN 0 AND 250) AS end_seq, arg_max(ts, seq) FILTER (vc BETWEEN 0 AND 250) AS end_ts,
       max(vc) AS peak_vc
FROM stretches GROUP BY id, cleared HAVING max(vc) >= 300
"""

HOURLY_MEAN_LEVEL = """
WITH levels AS (SELECT id, ts, arg_max(vc, seq) AS vc FROM sensor_readings WHERE vc >= 0 GROUP BY id, ts),
spans AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS until FROM levels),
hours AS (SELECT *, unnest(generate_series(ts // 3600, (until - 1) // 3600)) * 3600 AS h FROM spans WHERE until IS NOT NULL),
parts AS (SELECT *, least(until, h + 3600) - greatest(ts, h) AS s FROM hours)
SELECT id, make_timestamp(h * 1000000) AS hour_start, CAST(sum(s) AS BIGINT) AS seconds,
       CAST(sum(vc * s) AS BIGINT) / CAST(sum(s) AS BIGINT) AS mean_level
FROM parts GROUP BY id, h
"""

LEVEL_OUTLIERS = f"""
WITH {_ARRIVALS},
ranked AS (
  SELECT id, CAST(vc AS BIGINT) AS vc, row_number() OVER (PARTITION BY id ORDER BY vc) AS nth, count(*) OVER (PARTITION BY id) AS n
  FROM arrivals WHERE vc IS NOT NULL),
quartiles AS (
  SELECT id, min(vc) FILTER (4 * nth >= n) AS q1, min(vc) FILTER (4 * nth >= 3 * n) AS q3 FROM ranked GROUP BY id)
SELECT seq, a.id, ts, vc, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
FROM arrivals a JOIN quartiles q ON a.id IS NOT DISTINCT FROM q.id
WHERE vc < q1 - 3 * (q3 - q1) OR vc > q3 + 3 * (q3 - q1)
"""

HOURLY_TOP_WORDS = """
WITH found AS (
  SELECT date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS hour_start, unnest(string_split(decode(value), ' ')) AS word
  FROM topic_records WHERE topic = 'plant.notes.lines'),
counts AS (SELECT hour_start, word, count(*) AS n FROM found WHERE word <> '' GROUP BY 1, 2)
SELECT *, rank() OVER (PARTITION BY hour_start ORDER BY n DESC) AS rank FROM counts QUALIFY rank <= 10
"""

WORD_INDEX = """
WITH counts AS (
  SELECT word, file_name, count(*) AS n
  FROM (SELECT file_name, unnest(string_split(value, ' ')) AS word FROM text_lines) WHERE word <> '' GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY word) AS files,
       n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
"""

ORACLES: dict[str, str] = {
    "window_tumbling_event": TUMBLING_EVENT_WINDOWS,
    "window_session_event": EVENT_SESSIONS,
    "window_global": GLOBAL_WINDOW,
    "window_count_tumbling": COUNT_TUMBLING_WINDOWS,
    "window_count_sliding": COUNT_SLIDING_WINDOWS,
    "running_sum_vc": RUNNING_SUM,
    "running_max_vc": RUNNING_MAX,
    "running_min_vc": RUNNING_MIN,
    "running_max_by_vc": RUNNING_MAX_BY,
    "running_min_by_vc": RUNNING_MIN_BY,
    "running_reduce_readings": RUNNING_REDUCE,
    "word_count": WORD_COUNT,
    "tokenize_lines": LINE_TOKENS,
    "running_word_count": RUNNING_WORD_COUNT,
    "parse_reading_lines": PARSED_READINGS,
    "route_side_outputs": ROUTED_READINGS,
    "map_sensor_ids": SENSOR_IDS,
    "filter_sensor_s1": SENSOR_S1,
    "flat_map_sensor_fields": SENSOR_FIELDS,
    "labelled_lines_sink": LABELLED_LINES,
    "late_rows": LATE_READINGS,
    "split_even_odd": EVEN_ODD_BRANCHES,
    "union_numbers": NUMBER_UNION,
    "connect_prefix": PREFIXED_TEXTS,
    "partition_broadcast": EVERY_PARTITION_COPIES,
    "partition_global": FIRST_PARTITION,
    "partition_custom": PLACED_BY_VALUE,
    "keyed_inner_join": KEYED_INNER_JOIN,
    "sensor_fault_runs": FAULT_RUNS,
    "late_share_by_delay": LATE_SHARE_BY_DELAY,
    "sequence_numbers_stream": NUMBERED_RECORDS,
    "sensor_gap_report": ARRIVAL_GAPS,
    "feed_quality_hourly": HOURLY_FEED_QUALITY,
    "late_window_corrections": LATE_WINDOW_CORRECTIONS,
    "keyed_latest_match": LATEST_MATCH,
    "sensor_alarm_episodes": ALARM_EPISODES,
    "sensor_hourly_mean_level": HOURLY_MEAN_LEVEL,
    "sensor_level_outliers": LEVEL_OUTLIERS,
}

BURST_PROFILES = f"""
WITH {_ARRIVED},
placed AS (
  SELECT *, t - lag(t) OVER (PARTITION BY id ORDER BY seq) <= 10000000 AS joins, lag(vc) OVER (PARTITION BY id ORDER BY seq) AS before
  FROM arrived),
numbered AS (
  SELECT *, sum(CASE WHEN joins THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS burst FROM placed)
SELECT id, make_timestamp(min(t)) AS burst_start, count(*) AS n, arg_min(vc, seq) AS first_vc, arg_max(vc, seq) AS last_vc,
       max(vc) AS peak_vc, arg_max(ts, (vc, -seq)) AS peak_ts, CAST(max(CASE WHEN joins THEN CAST(vc AS BIGINT) - before END) AS BIGINT) AS max_rise
FROM numbered GROUP BY id, burst
"""


# Requests without an answer from their own time to an hour later.
UNANSWERED_REQUESTS = """
SELECT k, l, ts AT TIME ZONE 'UTC' AS requested_at, ts AT TIME ZONE 'UTC' + INTERVAL 1 HOUR AS alert_at FROM pair_left p
WHERE NOT EXISTS (SELECT 1 FROM pair_right r WHERE r.k = p.k AND r.ts BETWEEN p.ts AND p.ts + INTERVAL 1 HOUR)
"""

STREAM_ORACLES: dict[str, str] = {
    "running_sum_vc_stream": RUNNING_SUM,
    "running_max_vc_stream": RUNNING_MAX,
    "running_min_vc_stream": RUNNING_MIN,
    "running_max_by_vc_stream": RUNNING_MAX_BY,
    "running_min_by_vc_stream": RUNNING_MIN_BY,
    "running_reduce_readings_stream": RUNNING_REDUCE,
    "running_word_count_stream": RUNNING_WORD_COUNT,
    "word_count_stream": WORD_COUNT,
    "window_count_tumbling_stream": COUNT_TUMBLING_WINDOWS,
    "window_count_sliding_stream": COUNT_SLIDING_WINDOWS,
    "sensor_totals_upsert": SENSOR_TOTALS,
    "latest_reading_per_sensor": LATEST_READING,
    "readings_replay_dedup": DISTINCT_READINGS,
    "resumable_delivery": ALL_READINGS,
    "keyed_inner_join_stream": KEYED_INNER_JOIN,
    "keyed_join_time_bounded": TIME_BOUNDED_JOIN,
    "window_reduce_arrival": ARRIVAL_WINDOW_FOLD,
    "window_aggregate_arrival": ARRIVAL_WINDOW_SUM_TEXT,
    "window_sliding_arrival": ARRIVAL_SLIDING_WINDOWS,
    "window_session_arrival": ARRIVAL_SESSIONS,
    "sensor_burst_profiles_stream": BURST_PROFILES,
    "event_window_report_monotonic": WINDOW_REPORT_NO_DISORDER,
    "event_window_report_bounded": WINDOW_REPORT_3S_DISORDER,
    "sensor_hourly_stats_stream": HOURLY_STATS,
    "window_tumbling_event_stream": STREAM_TUMBLING_EVENT_WINDOWS,
}
