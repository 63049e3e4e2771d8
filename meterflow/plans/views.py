"""Common table expressions shared by the DuckDB versions of the queries.

All timestamps are naive UTC, regardless of the connection's time zone.
"""

# Stored readings with non-finite values set to null, plus common filters and aggregates.
READINGS_CTE = """
readings AS (
  SELECT meter_id, city,
         make_timestamp(epoch_us(event_time)) AS event_time,
         make_timestamp(epoch_us(received_at)) AS received_at,
         if(isfinite(consumption_kwh), consumption_kwh, NULL) AS consumption_kwh,
         if(isfinite(location.lat), location.lat, NULL) AS lat,
         if(isfinite(location.lon), location.lon, NULL) AS lon
  FROM meter_readings
),
measured AS (FROM readings WHERE event_time IS NOT NULL AND consumption_kwh IS NOT NULL),
attributed AS (FROM measured WHERE meter_id IS NOT NULL),
corrected AS (
  FROM attributed
  QUALIFY row_number() OVER (
    PARTITION BY meter_id, event_time
    ORDER BY received_at DESC, consumption_kwh DESC, city DESC NULLS LAST) = 1
),
minutes AS (
  SELECT date_trunc('minute', event_time) AS window_start, city,
         avg(consumption_kwh) AS avg_consumption, sum(consumption_kwh) AS total_kwh
  FROM measured GROUP BY ALL
)"""

# Topic records with their parsed payload fields.
RECORDS_CTE = r"""
objects AS (
  SELECT * REPLACE (make_timestamp(epoch_us(appended_at)) AS appended_at),
         try(decode(payload)) AS text,
         CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS object
  FROM topic_records
),
fields AS (
  SELECT *, object ->> '$.timestamp' AS clock,
         [CASE WHEN json_type(object, path) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               THEN (object ->> path)::DOUBLE END
          FOR path IN ['$.consumption_kWh', '$.location.lat', '$.location.lon']] AS numbers
  FROM objects
),
records AS (
  SELECT topic, partition_id, record_offset, appended_at, payload,
         object IS NOT NULL AS readable,
         CASE
           WHEN regexp_full_match(clock, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[\d:.]+)?')
             THEN try_cast(clock AS TIMESTAMP)
           WHEN regexp_full_match(clock, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[\d:.]+(Z|[+-][\d:]+)')
             THEN make_timestamp(epoch_us(try_cast(clock AS TIMESTAMPTZ)))
         END AS event_time,
         if(isfinite(numbers[1]), numbers[1], NULL) AS consumption_kwh,
         object ->> '$.meter_id' AS meter_id,
         if(isfinite(numbers[2]), numbers[2], NULL) AS lat,
         if(isfinite(numbers[3]), numbers[3], NULL) AS lon,
         object ->> '$.city' AS city
  FROM fields
),
timed AS (
  SELECT *, date_trunc('minute', event_time) AS window_start
  FROM records WHERE event_time IS NOT NULL
)"""


def _build_delivered_cte(interval_seconds: int) -> str:
    return f"""{RECORDS_CTE},
deliveries AS (
  SELECT epoch_ms(appended_at) // {interval_seconds}000 AS period,
         row_number() OVER (ORDER BY period) - 1 AS delivery,
         max(max(event_time)) OVER (
           ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS clock
  FROM records GROUP BY period
),
delivered AS (
  SELECT timed.*, delivery, period,
         coalesce(window_start + INTERVAL 1 MINUTE <= clock - INTERVAL 1 MINUTE, false) AS late
  FROM timed JOIN deliveries ON epoch_ms(appended_at) // {interval_seconds}000 = period
),
revisions AS (
  SELECT delivery, period, window_start, city, (sum(count(*)) OVER so_far)::BIGINT AS n_readings,
         sum(sum(consumption_kwh)) OVER so_far / sum(count(consumption_kwh)) OVER so_far
           AS avg_consumption,
         sum(sum(lat)) OVER so_far / sum(count(lat)) OVER so_far AS avg_lat,
         sum(sum(lon)) OVER so_far / sum(count(lon)) OVER so_far AS avg_lon
  FROM delivered WHERE NOT late GROUP BY delivery, period, window_start, city
  WINDOW so_far AS (PARTITION BY window_start, city ORDER BY delivery)
),
pushed AS (
  FROM revisions
  WHERE round(avg_consumption, 6) > 0.1 AND city IS NOT NULL AND avg_lat + avg_lon IS NOT NULL
)"""


# Timestamped records in numbered 20-minute micro-batches, flagged as late when behind the monitor's
# watermark. Also defines the resulting window revisions and the subset pushed to the feed.
DELIVERED_CTE = _build_delivered_cte(20 * 60)

# Same as DELIVERED_CTE, with one-second micro-batches.
DELIVERED_BY_SECOND_CTE = _build_delivered_cte(1)


def _build_parsed_lines_cte(table: str) -> str:
    return rf"""
split AS (
  SELECT *, string_split(line, ', ') AS fields,
         [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
          FOR field IN string_split(line, ', ')[3:5]] AS numbers
  FROM {table}
),
parsed AS (
  SELECT *, fields[1] AS label, fields[2] AS city,
         CASE WHEN regexp_full_match(fields[1], '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
              THEN try_cast(fields[1] AS TIMESTAMP) END AS window_start,
         numbers[1] AS consumption_kwh, numbers[2] AS lat, numbers[3] AS lon
  FROM split
),
updates AS (FROM parsed WHERE window_start IS NOT NULL AND consumption_kwh IS NOT NULL)"""


# Parsed text archive lines, and the subset that are valid window updates.
ARCHIVE_CTE = _build_parsed_lines_cte("archive_lines")

# Parsed feed lines and valid updates, plus the latest update per window and city.
FEED_CTE = f"""{_build_parsed_lines_cte("feed_messages")},
latest AS (FROM updates QUALIFY message_id = max(message_id) OVER (PARTITION BY window_start, city))
"""

VALID_POSITION_SQL = "abs(lat) < 85 AND abs(lon) < 180 AND (lat != 0 OR lon != 0)"

# Haversine distance in metres between the rows aliased as a and b.
DISTANCE_M_SQL = """2 * 6371000 * asin(sqrt(least(1,
  sin(radians(b.lat - a.lat) / 2) ^ 2
  + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)))"""
