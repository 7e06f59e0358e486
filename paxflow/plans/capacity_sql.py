"""DuckDB SQL stating what loading saved capacity files returns.

``json_each`` lists every pair of an object in document order, repeated keys
included, with the JSON type of each value, so "later pair wins" and "JSON integer
only" are stated without the Python parser the Spark job uses.
"""

CAPACITY_FILE_PAIRS_SQL = """
WITH pairs AS (
  SELECT f.file_id, e.key, e.value, e.type, e.id
  FROM capacity_files f, json_each(CASE WHEN json_valid(f.body) THEN f.body END) e
), last_pairs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, key ORDER BY id DESC) AS rn FROM pairs
  ) WHERE rn = 1
)
SELECT file_id, key AS aircraft_type,
       CASE WHEN type IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(value AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(value AS INTEGER) END AS capacity
FROM last_pairs
"""

CAPACITY_AFTER_PUBLISH_SQL = """
WITH current_file AS (
  SELECT * FROM capacity_files ORDER BY saved_at DESC, file_id DESC LIMIT 1
), pairs AS (
  SELECT e.key, e.value, e.type, e.id
  FROM current_file f, json_each(CASE WHEN json_valid(f.body) THEN f.body END) e
), published AS (
  SELECT key AS aircraft_type, CAST(value AS INTEGER) AS capacity FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY id DESC) AS rn FROM pairs
  ) WHERE rn = 1 AND type IN ('UBIGINT', 'BIGINT')
      AND TRY_CAST(value AS HUGEINT) BETWEEN -2147483648 AND 2147483647
), logged AS (
  SELECT aircraft_type, capacity FROM (
    SELECT aircraft_type, capacity,
           row_number() OVER (PARTITION BY aircraft_type ORDER BY seq DESC) AS rn
    FROM capacity_log
  ) WHERE rn = 1 AND capacity IS NOT NULL
)
SELECT aircraft_type, capacity FROM published
UNION ALL
SELECT aircraft_type, capacity FROM logged
WHERE aircraft_type NOT IN (SELECT aircraft_type FROM published)
"""

CAPACITY_PERIODS_SQL = """
WITH times AS (SELECT DISTINCT aircraft_type, record_ts FROM capacity_log),
in_force AS (
  SELECT t.aircraft_type, t.record_ts,
         (SELECT l.capacity FROM capacity_log l
          WHERE l.aircraft_type = t.aircraft_type AND l.record_ts <= t.record_ts
          ORDER BY l.seq DESC LIMIT 1) AS capacity
  FROM times t
),
compared AS (
  SELECT *, lag(capacity) OVER by_time AS before, row_number() OVER by_time AS number
  FROM in_force WINDOW by_time AS (PARTITION BY aircraft_type ORDER BY record_ts)
),
periods AS (
  SELECT aircraft_type, capacity, record_ts AS valid_from,
         lead(record_ts) OVER (PARTITION BY aircraft_type ORDER BY record_ts) AS valid_to
  FROM compared WHERE number = 1 OR capacity IS DISTINCT FROM before
)
SELECT aircraft_type, capacity, valid_from, valid_to FROM periods WHERE capacity IS NOT NULL
"""
