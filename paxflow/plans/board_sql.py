"""DuckDB SQL stating what the board jobs of ``paxflow.plans.board`` return.

Bodies are validated with ``json_valid``/``json_type`` and entries are read by array
index, so these statements share no parsing code with the Spark plans.
"""

from paxflow.plans.flow_sql import RECORDS_CTE, RESULT_ROWS_CTE

ENTRIES_CTE = """
readable AS (
  SELECT poll_id, direction, polled_at, body FROM board_polls
  WHERE http_status = 200 AND body IS NOT NULL AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END), '') = 'ARRAY'
),
positions AS (
  SELECT poll_id, direction, polled_at, body,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
  FROM readable
),
entries AS (
  SELECT poll_id, direction, polled_at, CAST(pos AS INTEGER) AS position,
         json_extract(body, '$[' || pos || ']') AS entry
  FROM positions
),
scanned AS (
  SELECT poll_id, direction, polled_at, position,
         json_extract_string(entry, CASE direction WHEN 'arrival' THEN '$.OA_FLIGHT_NUMBER' ELSE '$.OD_FLIGHT_NUMBER' END) AS number,
         json_extract_string(entry, CASE direction WHEN 'arrival' THEN '$.OA_RACT_ICAO_CODE' ELSE '$.OD_RACT_ICAO_CODE' END) AS aircraft_type,
         json_extract_string(entry, CASE direction WHEN 'arrival' THEN '$.OA_ATA' ELSE '$.OD_BOARDING_END_ACTUAL' END) AS time_text,
         json_extract_string(entry, CASE direction WHEN 'arrival' THEN '$.OA_RAP_CODE_ORIGIN' ELSE '$.OD_RAP_CODE_DESTINATION' END) AS remote_iata,
         json_extract_string(entry, CASE direction WHEN 'arrival' THEN '$.OA_STATUS_EN' ELSE '$.OD_STATUS_EN' END) AS status
  FROM entries
),
time_parts AS (
  SELECT *,
         regexp_extract(time_text,
           '^(\\d{4})-(\\d{2})-(\\d{2})[T ](\\d{2}):(\\d{2})(?::(\\d{2}))?(?:\\.\\d+)?(Z|([+-])(\\d{2}):(\\d{2}))?$',
           ['y', 'mo', 'd', 'h', 'mi', 's', 'z', 'sign', 'oh', 'om']) AS p,
         regexp_matches(time_text,
           '^(\\d{4})-(\\d{2})-(\\d{2})[T ](\\d{2}):(\\d{2})(?::(\\d{2}))?(?:\\.\\d+)?(Z|([+-])(\\d{2}):(\\d{2}))?$') AS ok
  FROM scanned
),
timed AS (
  SELECT *,
    CASE WHEN ok
          AND TRY_CAST(p.mo AS INT) BETWEEN 1 AND 12
          AND TRY_CAST(p.d AS INT) BETWEEN 1 AND day(last_day(make_date(TRY_CAST(p.y AS INT), greatest(1, least(12, TRY_CAST(p.mo AS INT))), 1)))
          AND TRY_CAST(p.h AS INT) <= 23 AND TRY_CAST(p.mi AS INT) <= 59
          AND coalesce(TRY_CAST(nullif(p.s, '') AS INT), 0) <= 59
          AND (p.sign = '' OR (TRY_CAST(p.oh AS INT) <= 23 AND TRY_CAST(p.om AS INT) <= 59))
    THEN CAST(epoch(make_timestamp(TRY_CAST(p.y AS INT), greatest(1, least(12, TRY_CAST(p.mo AS INT))), 1, 0, 0, 0.0))
              + (TRY_CAST(p.d AS INT) - 1) * 86400 + TRY_CAST(p.h AS INT) * 3600 + TRY_CAST(p.mi AS INT) * 60
              + coalesce(TRY_CAST(nullif(p.s, '') AS INT), 0)
              - CASE WHEN p.z = '' THEN 10800
                     WHEN p.z = 'Z' THEN 0
                     ELSE (CASE p.sign WHEN '-' THEN -1 ELSE 1 END) * (TRY_CAST(p.oh AS INT) * 3600 + TRY_CAST(p.om AS INT) * 60)
                END AS BIGINT)
    END AS epoch_seconds
  FROM time_parts
),
looked_up AS (
  SELECT s.*, CASE WHEN s.remote_iata = 'GNJ' THEN 'KVD' ELSE s.remote_iata END AS lookup_iata, a.country
  FROM timed s
  LEFT JOIN airports a ON a.iata = CASE WHEN s.remote_iata = 'GNJ' THEN 'KVD' ELSE s.remote_iata END
),
completed AS (
  SELECT * FROM looked_up
  WHERE (direction = 'arrival' AND status = 'Arrived') OR (direction = 'departure' AND status = 'Departed')
),
international AS (
  SELECT * FROM completed WHERE country IS NOT NULL AND country <> '' AND country <> 'RU'
)
"""

BOARD_ENTRIES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT poll_id, direction, polled_at, position, number, aircraft_type, time_text, remote_iata, status
FROM scanned
"""

COMPLETED_ENTRIES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT poll_id, direction, polled_at, position, number, aircraft_type, time_text, remote_iata, status
FROM completed
"""

COUNTRY_LOOKUP_SQL = f"""
WITH {ENTRIES_CTE}
SELECT poll_id, position, remote_iata, lookup_iata, country FROM looked_up
"""

INTERNATIONAL_ENTRIES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT poll_id, position, direction, number, remote_iata, country FROM international
"""

# The same entries with the scheduled time in place of the actual one.
SCHEDULED_ENTRIES_CTE = ENTRIES_CTE.replace("$.OA_ATA", "$.OA_STA").replace("$.OD_BOARDING_END_ACTUAL", "$.OD_STD")

FLIGHT_OUTCOMES_SQL = f"""
WITH {SCHEDULED_ENTRIES_CTE},
seen AS (
  SELECT direction, number, remote_iata, to_timestamp(epoch_seconds) AS scheduled_at, polled_at, status,
         row_number() OVER (PARTITION BY direction, number, remote_iata, epoch_seconds
                            ORDER BY polled_at DESC, poll_id DESC, position DESC) AS newest
  FROM looked_up
  WHERE country IS NOT NULL AND country <> '' AND country <> 'RU'
    AND number IS NOT NULL AND epoch_seconds IS NOT NULL
)
SELECT direction, number, remote_iata, scheduled_at,
       min(polled_at) AS first_seen, max(polled_at) AS last_seen,
       min(polled_at) FILTER (WHERE status = CASE direction WHEN 'arrival' THEN 'Arrived' ELSE 'Departed' END) AS completed_at,
       max(status) FILTER (WHERE newest = 1) AS last_status
FROM seen GROUP BY direction, number, remote_iata, scheduled_at
"""

ARRIVAL_RECORDS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT poll_id, position,
       number || strftime(DATE '1970-01-01' + CAST(floor((epoch(polled_at) + 10800) / 86400) AS INTEGER), '%y%m%d') AS flight_key,
       polled_at AS record_ts, number, aircraft_type AS aircraftType, remote_iata AS departureIata,
       country AS departureCountry, 'LED' AS arrivalIata, CAST(epoch_seconds AS INTEGER) AS arrivalTime
FROM international
WHERE direction = 'arrival' AND number IS NOT NULL AND aircraft_type IS NOT NULL AND epoch_seconds IS NOT NULL
"""

DEPARTURE_RECORDS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT poll_id, position,
       number || strftime(DATE '1970-01-01' + CAST(floor((epoch(polled_at) + 10800) / 86400) AS INTEGER), '%y%m%d') AS flight_key,
       polled_at AS record_ts, number, aircraft_type AS aircraftType, remote_iata AS arrivalIata,
       country AS arrivalCountry, 'LED' AS departureIata, CAST(epoch_seconds AS INTEGER) AS departureTime
FROM international
WHERE direction = 'departure' AND number IS NOT NULL AND aircraft_type IS NOT NULL AND epoch_seconds IS NOT NULL
"""

BOARD_RECORDS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT direction, poll_id, position,
       number || strftime(DATE '1970-01-01' + CAST(floor((epoch(polled_at) + 10800) / 86400) AS INTEGER), '%y%m%d') AS flight_key,
       polled_at AS record_ts, number, aircraft_type, remote_iata, country,
       CAST(epoch_seconds AS INTEGER) AS flight_time
FROM international
WHERE number IS NOT NULL AND aircraft_type IS NOT NULL AND epoch_seconds IS NOT NULL
"""

BOARD_REJECTS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT poll_id, CAST(NULL AS INTEGER) AS position, direction,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN body IS NULL THEN 'no_body' ELSE 'bad_json' END AS reason
FROM board_polls
WHERE http_status IS DISTINCT FROM 200 OR body IS NULL OR coalesce((CASE WHEN json_valid(body) THEN json_type(body) END), '') <> 'ARRAY'
UNION ALL
SELECT poll_id, position, direction,
       CASE WHEN number IS NULL OR aircraft_type IS NULL THEN 'missing_field' ELSE 'bad_time' END AS reason
FROM international
WHERE number IS NULL OR aircraft_type IS NULL OR epoch_seconds IS NULL
"""

POLL_HEALTH_SQL = """
WITH ordered AS (
  SELECT direction, polled_at, poll_id, body,
         lag(body) OVER (PARTITION BY direction ORDER BY polled_at, poll_id) AS previous_body,
         row_number() OVER (PARTITION BY direction ORDER BY polled_at, poll_id) AS rn
  FROM board_polls WHERE http_status = 200
), repeats AS (
  SELECT direction, DATE '1970-01-01' + CAST(floor(epoch(polled_at) / 86400) AS INTEGER) AS day,
         count(*) AS repeated
  FROM ordered WHERE rn > 1 AND body = previous_body GROUP BY 1, 2
), per_day AS (
  SELECT direction, DATE '1970-01-01' + CAST(floor(epoch(polled_at) / 86400) AS INTEGER) AS day,
         count(*) AS polls,
         count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS failed,
         count(*) FILTER (WHERE http_status = 200 AND (body IS NULL OR coalesce((CASE WHEN json_valid(body) THEN json_type(body) END), '') <> 'ARRAY')) AS unreadable,
         CAST(coalesce(sum(CASE WHEN http_status = 200 AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END), '') = 'ARRAY'
                                THEN json_array_length(CASE WHEN json_valid(body) THEN body END) END), 0) AS BIGINT) AS entries
  FROM board_polls GROUP BY 1, 2
)
SELECT p.direction, p.day, p.polls, p.failed, p.unreadable, p.entries,
       CAST(coalesce(r.repeated, 0) AS BIGINT) AS repeated
FROM per_day p LEFT JOIN repeats r ON p.direction = r.direction AND p.day = r.day
"""

FLIGHT_TIME_SQL = f"""
WITH {ENTRIES_CTE}
SELECT poll_id, position, time_text, epoch_seconds FROM timed WHERE time_text IS NOT NULL
"""

BOARD_PASSENGER_TOTALS_SQL = f"""
WITH {ENTRIES_CTE},
records AS (
  SELECT direction, poll_id, position, polled_at AS record_ts, aircraft_type,
         number || strftime(DATE '1970-01-01' + CAST(floor((epoch(polled_at) + 10800) / 86400) AS INTEGER), '%y%m%d') AS flight_key,
         to_timestamp(floor(epoch(polled_at) / 86400) * 86400 + 86400) AS window_end
  FROM international
  WHERE number IS NOT NULL AND aircraft_type IS NOT NULL AND epoch_seconds IS NOT NULL
),
replayed AS (
  SELECT *,
         max(record_ts) OVER (PARTITION BY direction ORDER BY record_ts, poll_id, position
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
         max(record_ts) OVER (PARTITION BY direction) AS direction_time
  FROM records
),
last_records AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY direction, flight_key, window_end
                                 ORDER BY record_ts DESC, poll_id DESC, position DESC) AS rn
    FROM replayed
    WHERE (stream_time IS NULL OR window_end > stream_time) AND window_end <= direction_time
  ) WHERE rn = 1
),
capacities AS (
  SELECT aircraft_type, capacity FROM (
    SELECT aircraft_type, capacity,
           row_number() OVER (PARTITION BY aircraft_type ORDER BY seq DESC) AS rn
    FROM capacity_log
  ) WHERE rn = 1 AND capacity IS NOT NULL
)
SELECT CASE l.direction WHEN 'arrival' THEN 'total-arrivals' ELSE 'total-departures' END AS label,
       CAST(sum(c.capacity) AS BIGINT) AS passengers
FROM last_records l JOIN capacities c ON l.aircraft_type = c.aircraft_type
GROUP BY l.direction
"""

LIVE_RESULTS_SQL = f"""
WITH {ENTRIES_CTE},
records AS (
  SELECT direction, poll_id, position, polled_at AS record_ts, aircraft_type, country,
         number || strftime(DATE '1970-01-01' + CAST(floor((epoch(polled_at) + 10800) / 86400) AS INTEGER), '%y%m%d') AS flight_key,
         to_timestamp(floor(epoch(polled_at) / 86400) * 86400 + 86400) AS window_end
  FROM international
  WHERE number IS NOT NULL AND aircraft_type IS NOT NULL AND epoch_seconds IS NOT NULL
),
last_records AS (
  SELECT *, max(record_ts) OVER (PARTITION BY direction) AS direction_time,
         row_number() OVER (PARTITION BY direction, flight_key, window_end
                            ORDER BY record_ts DESC, poll_id DESC, position DESC) AS rn
  FROM records
),
enriched AS (
  SELECT f.direction, f.country, f.aircraft_type,
         (SELECT l.capacity FROM capacity_log l
          WHERE l.aircraft_type = f.aircraft_type AND l.record_ts < f.window_end
          ORDER BY l.seq DESC LIMIT 1) AS capacity
  FROM last_records f WHERE rn = 1 AND window_end <= direction_time
),
{RESULT_ROWS_CTE}
SELECT output, key, value FROM result_rows
"""

PASSENGERS_WITH_RECOVERED_SQL = f"""
WITH {RECORDS_CTE}, {ENTRIES_CTE},
candidates AS (
  SELECT direction, country, aircraft_type, polled_at, poll_id, position,
         number || strftime(DATE '1970-01-01' + CAST(floor((epoch(polled_at) + 10800) / 86400) AS INTEGER), '%y%m%d') AS flight_key
  FROM international
  WHERE number IS NOT NULL AND aircraft_type IS NOT NULL AND epoch_seconds IS NOT NULL
),
lost AS (
  SELECT *, row_number() OVER (PARTITION BY direction, flight_key
                               ORDER BY polled_at DESC, poll_id DESC, position DESC) AS newest
  FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM records r WHERE r.direction = c.direction AND r.flight_key = c.flight_key)
),
parts AS (
  SELECT direction, country, capacity AS logged, 0 AS recovered FROM enriched WHERE capacity IS NOT NULL
  UNION ALL
  SELECT l.direction, l.country, 0, c.capacity
  FROM lost l JOIN capacities c ON l.aircraft_type = c.aircraft_type WHERE newest = 1
)
SELECT direction, country, CAST(sum(logged) AS BIGINT) AS logged, CAST(sum(recovered) AS BIGINT) AS recovered,
       CAST(sum(logged) + sum(recovered) AS BIGINT) AS total
FROM parts GROUP BY direction, country
"""
