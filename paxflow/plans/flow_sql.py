"""DuckDB SQL stating what the batch jobs of ``paxflow.plans.flow`` return.

The statements run over the stored tables registered as views under their own
names and follow the definitions directly (a running maximum per log partition in
seq order, row_number for last-wins), so they are an independent check of the
Spark plans, which compute the same results with aggregates and broadcasts.
Timestamps are computed from epoch seconds, so no statement depends on the
session time zone.
"""

RECORDS_CTE = """
records AS (
  SELECT DISTINCT 'arrival' AS direction, source_partition, seq, flight_key, number,
         aircraftType AS aircraft_type, departureCountry AS country,
         departureIata AS remote_iata, arrivalIata AS home_iata,
         to_timestamp(arrivalTime) AS flight_ts, record_ts
  FROM arrival_log
  UNION ALL
  SELECT DISTINCT 'departure' AS direction, source_partition, seq, flight_key, number,
         aircraftType AS aircraft_type, arrivalCountry AS country,
         arrivalIata AS remote_iata, departureIata AS home_iata,
         to_timestamp(departureTime) AS flight_ts, record_ts
  FROM departure_log
),
windowed AS (
  SELECT *,
         to_timestamp(floor(epoch(record_ts) / 86400) * 86400) AS window_start,
         to_timestamp(floor(epoch(record_ts) / 86400) * 86400 + 86400) AS window_end
  FROM records
),
replayed AS (
  SELECT *,
         max(record_ts) OVER (PARTITION BY direction, source_partition ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time,
         max(record_ts) OVER (PARTITION BY direction, source_partition) AS partition_time
  FROM windowed
),
accepted AS (
  SELECT * FROM replayed WHERE stream_time IS NULL OR window_end > stream_time
),
finished AS (
  SELECT direction, flight_key, window_start, seq, number, aircraft_type, country,
         remote_iata, flight_ts, record_ts, window_end
  FROM (
    SELECT *, row_number() OVER (PARTITION BY direction, flight_key, window_start
                                 ORDER BY seq DESC) AS rn
    FROM accepted WHERE window_end <= partition_time
  ) WHERE rn = 1
),
capacities AS (
  SELECT aircraft_type, capacity FROM (
    SELECT aircraft_type, capacity,
           row_number() OVER (PARTITION BY aircraft_type ORDER BY seq DESC) AS rn
    FROM capacity_log
  ) WHERE rn = 1 AND capacity IS NOT NULL
),
enriched AS (
  SELECT f.*, c.capacity
  FROM finished f LEFT JOIN capacities c ON f.aircraft_type = c.aircraft_type
)
"""

FINISHED_COLUMNS = (
    "direction, flight_key, window_start, seq, number, aircraft_type, country, "
    "remote_iata, flight_ts, record_ts"
)

FLIGHT_RECORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, source_partition, seq, flight_key, number, aircraft_type, country,
       remote_iata, home_iata, flight_ts, record_ts
FROM records
"""

DAY_WINDOWS_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, source_partition, seq, flight_key, record_ts, window_start, window_end
FROM windowed
"""

LAST_PER_WINDOW_SQL = f"""
WITH {RECORDS_CTE}
SELECT {FINISHED_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY direction, flight_key, window_start
                               ORDER BY seq DESC) AS rn
  FROM windowed
) WHERE rn = 1
"""

LATE_RECORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, source_partition, seq, record_ts, window_end, stream_time,
       (stream_time IS NULL OR window_end > stream_time) AS accepted
FROM replayed
"""

FINISHED_FLIGHTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT {FINISHED_COLUMNS} FROM finished
"""

FLIGHT_KEY_CHECK_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, count(*) AS records,
       count(*) FILTER (WHERE flight_key IS DISTINCT FROM number || strftime(
           DATE '1970-01-01' + CAST(floor((epoch(record_ts) + 10800) / 86400) AS INTEGER),
           '%y%m%d')) AS mismatched
FROM records GROUP BY direction
"""

DOUBLE_COUNTED_FLIGHTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, number, flight_ts, count(*) AS flights
FROM finished GROUP BY direction, number, flight_ts HAVING count(*) >= 2
"""

CAPACITY_LATEST_SQL = f"""
WITH {RECORDS_CTE}
SELECT aircraft_type, capacity FROM capacities
"""

AIRPORT_DIMENSION_SQL = "SELECT iata, country FROM airports"

FLIGHT_CAPACITIES_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, flight_key, window_start, aircraft_type, country, capacity FROM enriched
"""

SPLIT_BY_CAPACITY_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, CASE WHEN capacity IS NULL THEN 'missing' ELSE 'known' END AS branch,
       count(*) AS flights
FROM enriched GROUP BY 1, 2
"""

MISSING_TYPE_RECORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, flight_key, window_start, aircraft_type FROM enriched WHERE capacity IS NULL
"""

MISSING_TYPES_SQL = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT aircraft_type FROM enriched WHERE capacity IS NULL
"""

MISSING_TYPES_BY_FLIGHTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT aircraft_type, count(*) AS flights,
       count(*) FILTER (WHERE direction = 'arrival') AS arrivals,
       count(*) FILTER (WHERE direction = 'departure') AS departures
FROM enriched WHERE capacity IS NULL GROUP BY aircraft_type
"""

BACKFILL_GAIN_SQL = f"""
WITH {RECORDS_CTE},
then_capacity AS (
  SELECT f.aircraft_type,
         (SELECT l.capacity FROM capacity_log l
          WHERE l.aircraft_type = f.aircraft_type AND l.record_ts < f.window_end
          ORDER BY l.seq DESC LIMIT 1) AS capacity_then
  FROM finished f
)
SELECT t.aircraft_type, count(*) AS flights, CAST(sum(c.capacity) AS BIGINT) AS passengers
FROM then_capacity t JOIN capacities c ON t.aircraft_type = c.aircraft_type
WHERE t.capacity_then IS NULL
GROUP BY t.aircraft_type
"""

PASSENGER_RESTATEMENT_SQL = f"""
WITH {RECORDS_CTE},
both_capacities AS (
  SELECT f.direction, f.country, f.capacity AS capacity_now,
         (SELECT l.capacity FROM capacity_log l
          WHERE l.aircraft_type = f.aircraft_type AND l.record_ts < f.window_end
          ORDER BY l.seq DESC LIMIT 1) AS capacity_then
  FROM enriched f
)
SELECT direction, country, CAST(coalesce(sum(capacity_then), 0) AS BIGINT) AS published,
       CAST(coalesce(sum(capacity_now), 0) AS BIGINT) AS rerun,
       CAST(coalesce(sum(capacity_now), 0) - coalesce(sum(capacity_then), 0) AS BIGINT) AS difference
FROM both_capacities WHERE capacity_then IS NOT NULL OR capacity_now IS NOT NULL
GROUP BY direction, country
"""

PASSENGERS_BY_FAR_AIRPORT_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, remote_iata, CAST(sum(capacity) AS BIGINT) AS passengers
FROM enriched WHERE capacity IS NOT NULL GROUP BY direction, remote_iata
"""

LATEST_RECORD_PER_KEY_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, flight_key, source_partition, seq, number, aircraft_type, country,
       remote_iata, home_iata, flight_ts, record_ts
FROM (SELECT *, row_number() OVER (PARTITION BY direction, flight_key ORDER BY seq DESC) AS rn FROM records)
WHERE rn = 1
"""

ARRIVALS_BY_COUNTRY_SQL = f"""
WITH {RECORDS_CTE}
SELECT country, CAST(sum(capacity) AS BIGINT) AS passengers
FROM enriched WHERE direction = 'arrival' AND capacity IS NOT NULL GROUP BY country
"""

DEPARTURES_BY_COUNTRY_SQL = f"""
WITH {RECORDS_CTE}
SELECT country, CAST(sum(capacity) AS BIGINT) AS passengers
FROM enriched WHERE direction = 'departure' AND capacity IS NOT NULL GROUP BY country
"""

PASSENGERS_BY_DIRECTION_COUNTRY_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, country, CAST(sum(capacity) AS BIGINT) AS passengers
FROM enriched WHERE capacity IS NOT NULL GROUP BY direction, country
"""

TOTAL_PASSENGERS_SQL = f"""
WITH {RECORDS_CTE}
SELECT CASE direction WHEN 'arrival' THEN 'total-arrivals' ELSE 'total-departures' END AS label,
       CAST(sum(capacity) AS BIGINT) AS passengers
FROM enriched WHERE capacity IS NOT NULL GROUP BY direction
"""

AIRCRAFT_TYPE_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT aircraft_type, count(*) AS flights
FROM enriched WHERE capacity IS NOT NULL GROUP BY aircraft_type
"""

PASSENGER_CONTRIBUTIONS_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, flight_key, window_start,
       CASE direction WHEN 'arrival' THEN 'total-arrivals' ELSE 'total-departures' END AS label,
       capacity
FROM enriched WHERE capacity IS NOT NULL
"""

FLOW_METRICS_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, count(*) AS flights,
       count(*) FILTER (WHERE capacity IS NULL) AS missing_flights,
       CAST(coalesce(sum(capacity), 0) AS BIGINT) AS passengers
FROM enriched GROUP BY direction
"""

NET_FLOW_BY_COUNTRY_SQL = f"""
WITH {RECORDS_CTE},
by_country AS (
  SELECT country,
         CAST(coalesce(sum(capacity) FILTER (WHERE direction = 'arrival'), 0) AS BIGINT) AS arrivals,
         CAST(coalesce(sum(capacity) FILTER (WHERE direction = 'departure'), 0) AS BIGINT) AS departures
  FROM enriched WHERE capacity IS NOT NULL GROUP BY country
)
SELECT country, arrivals, departures, arrivals - departures AS net FROM by_country
"""

DAILY_PASSENGERS_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, window_start, count(*) AS flights, CAST(sum(capacity) AS BIGINT) AS passengers
FROM enriched WHERE capacity IS NOT NULL GROUP BY direction, window_start
"""

OPEN_WINDOW_PASSENGERS_SQL = f"""
WITH {RECORDS_CTE},
provisional AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY direction, flight_key, window_start
                                 ORDER BY seq DESC) AS rn
    FROM accepted
  ) WHERE rn = 1
)
SELECT p.direction, p.country, CAST(sum(c.capacity) AS BIGINT) AS passengers
FROM provisional p JOIN capacities c ON p.aircraft_type = c.aircraft_type
GROUP BY p.direction, p.country
"""

RESULT_ROWS_CTE = """
result_rows AS (
  SELECT 'total-passenger-count' AS output,
         CASE direction WHEN 'arrival' THEN 'total-arrivals' ELSE 'total-departures' END AS key,
         CAST(sum(capacity) AS BIGINT) AS value
  FROM enriched WHERE capacity IS NOT NULL GROUP BY direction
  UNION ALL
  SELECT 'arrivals-by-country', country, CAST(sum(capacity) AS BIGINT)
  FROM enriched WHERE direction = 'arrival' AND capacity IS NOT NULL GROUP BY country
  UNION ALL
  SELECT 'departures-by-country', country, CAST(sum(capacity) AS BIGINT)
  FROM enriched WHERE direction = 'departure' AND capacity IS NOT NULL GROUP BY country
  UNION ALL
  SELECT 'aircraft-type-counts', aircraft_type, count(*)
  FROM enriched WHERE capacity IS NOT NULL GROUP BY aircraft_type
  UNION ALL
  SELECT DISTINCT 'missing-aircraft-types', aircraft_type, CAST(NULL AS BIGINT)
  FROM enriched WHERE capacity IS NULL
)
"""

KEYED_RESULTS_SQL = f"""
WITH {RECORDS_CTE}, {RESULT_ROWS_CTE}
SELECT output, key, value FROM result_rows
"""

RUNNING_RESULTS_SQL = f"""
WITH {RECORDS_CTE}, {RESULT_ROWS_CTE}
SELECT output, key, value FROM result_rows WHERE output <> 'missing-aircraft-types'
"""

WIRE_RECORDS_SQL = f"""
WITH {RECORDS_CTE}, {RESULT_ROWS_CTE}
SELECT output, key, upper(hex(encode(key))) AS key_hex,
       CASE WHEN output = 'missing-aircraft-types' THEN upper(hex(encode(key)))
            WHEN output = 'aircraft-type-counts' THEN lpad(hex(value), 16, '0')
            WHEN value BETWEEN -2147483648 AND 2147483647 THEN right(lpad(hex(value), 16, '0'), 8)
       END AS value_hex,
       CASE WHEN output IN ('total-passenger-count', 'arrivals-by-country', 'departures-by-country')
            THEN coalesce(value BETWEEN -2147483648 AND 2147483647, false)
            ELSE true END AS in_range
FROM result_rows
"""

MISSING_TYPES_CLEARED_SQL = f"""
WITH {RECORDS_CTE},
then_capacity AS (
  SELECT f.aircraft_type,
         (SELECT l.capacity FROM capacity_log l
          WHERE l.aircraft_type = f.aircraft_type AND l.record_ts < f.window_end
          ORDER BY l.seq DESC LIMIT 1) AS capacity_then
  FROM finished f
)
SELECT aircraft_type, count(*) AS records,
       aircraft_type IN (SELECT aircraft_type FROM capacities) AS cleared
FROM then_capacity WHERE capacity_then IS NULL GROUP BY aircraft_type
"""

FLOWN_PASSENGERS_SQL = f"""
WITH {RECORDS_CTE},
flown AS (
  SELECT *, row_number() OVER (PARTITION BY direction, number, flight_ts
                               ORDER BY record_ts DESC, source_partition DESC, seq DESC) AS newest
  FROM records
)
SELECT f.direction, f.country,
       DATE '1970-01-01' + CAST(floor((epoch(f.flight_ts) + 10800) / 86400) AS INTEGER) AS flight_date,
       count(*) AS flights, CAST(sum(c.capacity) AS BIGINT) AS passengers
FROM flown f JOIN capacities c ON f.aircraft_type = c.aircraft_type
WHERE newest = 1 GROUP BY 1, 2, 3
"""

# Finished flights with the capacity in force when their day window closed.
COUNTED_AT_CLOSE_CTE = """
counted AS (
  SELECT f.*,
         (SELECT l.capacity FROM capacity_log l
          WHERE l.aircraft_type = f.aircraft_type AND l.record_ts < f.window_end
          ORDER BY l.seq DESC LIMIT 1) AS capacity
  FROM finished f
)
"""

RESULTS_HISTORY_SQL = f"""
WITH {RECORDS_CTE}, {COUNTED_AT_CLOSE_CTE},
added AS (
  SELECT 'total-passenger-count' AS output, window_start, capacity AS value,
         CASE direction WHEN 'arrival' THEN 'total-arrivals' ELSE 'total-departures' END AS key
  FROM counted WHERE capacity IS NOT NULL
  UNION ALL
  SELECT CASE direction WHEN 'arrival' THEN 'arrivals-by-country' ELSE 'departures-by-country' END,
         window_start, capacity, country
  FROM counted WHERE capacity IS NOT NULL
  UNION ALL
  SELECT 'aircraft-type-counts', window_start, 1, aircraft_type FROM counted WHERE capacity IS NOT NULL
)
SELECT DISTINCT output, key, window_start,
       CAST(sum(value) OVER (PARTITION BY output, key ORDER BY window_start) AS BIGINT) AS value
FROM added
"""
