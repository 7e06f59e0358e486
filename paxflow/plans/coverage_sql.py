"""DuckDB SQL stating what the monitoring jobs of ``paxflow.plans.coverage`` return."""

from paxflow.plans.board_sql import ENTRIES_CTE
from paxflow.plans.flow_sql import RECORDS_CTE

CAPACITY_COVERAGE_DAILY_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, window_start, count(*) AS flights, count(capacity) AS known_flights,
       count(capacity) / count(*) AS coverage
FROM enriched GROUP BY direction, window_start
"""

BOARD_LOG_RECONCILIATION_SQL = f"""
WITH {RECORDS_CTE}, {ENTRIES_CTE},
logged AS (SELECT DISTINCT direction, flight_key FROM records),
boarded AS (
  SELECT DISTINCT direction,
         number || strftime(DATE '1970-01-01' + CAST(floor((epoch(polled_at) + 10800) / 86400) AS INTEGER), '%y%m%d') AS flight_key
  FROM international
  WHERE number IS NOT NULL AND aircraft_type IS NOT NULL AND epoch_seconds IS NOT NULL
),
joined AS (
  SELECT coalesce(l.direction, b.direction) AS direction, coalesce(l.flight_key, b.flight_key) AS flight_key,
         l.flight_key IS NOT NULL AS in_log, b.flight_key IS NOT NULL AS in_board
  FROM logged l FULL OUTER JOIN boarded b ON l.direction = b.direction AND l.flight_key = b.flight_key
)
SELECT direction, right(flight_key, 6) AS key_date,
       count(*) FILTER (WHERE in_log) AS logged,
       count(*) FILTER (WHERE in_board) AS boarded,
       count(*) FILTER (WHERE in_log AND in_board) AS both
FROM joined GROUP BY direction, right(flight_key, 6)
"""

LATE_RECORDS_BY_PARTITION_SQL = f"""
WITH {RECORDS_CTE}
SELECT direction, source_partition, window_start, count(*) AS records,
       count(*) FILTER (WHERE NOT (stream_time IS NULL OR window_end > stream_time)) AS late
FROM replayed GROUP BY direction, source_partition, window_start
"""

LOG_RECORD_QUALITY_SQL = f"""
WITH {RECORDS_CTE},
checked AS (
  SELECT r.direction, r.country, r.flight_ts, r.record_ts, a.country AS dictionary_country,
         a.iata IS NOT NULL AS known
  FROM records r
  LEFT JOIN airports a ON a.iata = CASE WHEN r.remote_iata = 'GNJ' THEN 'KVD' ELSE r.remote_iata END
)
SELECT direction, count(*) AS records,
       count(*) FILTER (WHERE known AND country IS DISTINCT FROM dictionary_country) AS stale_country,
       count(*) FILTER (WHERE NOT known) AS unknown_airport,
       count(*) FILTER (WHERE flight_ts > record_ts) AS future_flight_time
FROM checked GROUP BY direction
"""
