"""Independent SQL statements of what several jobs return, for testing them.

Each constant is plain SQL over the input tables registered as views named
``yellow_trips``, ``taxi_zones`` and ``landing_manifest``.  The statements
are written for DuckDB and compute results the slow, obvious way (window
ranks over whole months, joins before aggregation) so they share no logic
with the Spark jobs they check.  Exact-cutoff cleaning is used throughout.
"""

from __future__ import annotations

# Cleaning chain as common table expressions: valid -> ruled -> cutoffs -> clean.
CLEAN_TRIPS_CTE = """
valid AS (
  SELECT * FROM yellow_trips
  WHERE trip_distance > 0.1 AND total_amount > 2.5 AND passenger_count > 0
    AND tpep_dropoff_datetime > tpep_pickup_datetime
),
priced AS (
  SELECT *, CASE WHEN trip_distance = 0 THEN NULL ELSE total_amount / trip_distance END AS price_per_mile
  FROM valid
),
ruled AS (
  SELECT * FROM priced
  WHERE (RatecodeID = 1 AND price_per_mile > 2 AND price_per_mile < 25)
     OR (RatecodeID = 2 AND total_amount > 50 AND total_amount < 150)
     OR (RatecodeID IN (3, 4, 5) AND total_amount < 500)
),
ranked AS (
  SELECT source_month, trip_distance,
         row_number() OVER (PARTITION BY source_month ORDER BY trip_distance) AS rn,
         count(*) OVER (PARTITION BY source_month) AS n
  FROM ruled
),
cutoffs AS (
  SELECT source_month, max(n) AS n_rows,
         max(CASE WHEN rn = CAST(ceil(0.997 * n) AS BIGINT) THEN trip_distance END) AS cutoff
  FROM ranked GROUP BY source_month
),
clean AS (
  SELECT r.* FROM ruled r JOIN cutoffs c ON r.source_month = c.source_month
  WHERE r.trip_distance < c.cutoff
),
facts AS (
  SELECT CAST(round_even(VendorID, 0) AS INTEGER) AS vendor_id,
         strftime(tpep_pickup_datetime, '%Y%m%d%H') AS pickup_datetime_id,
         strftime(tpep_dropoff_datetime, '%Y%m%d%H') AS dropoff_datetime_id,
         CAST(round_even(PULocationID, 0) AS INTEGER) AS pickup_location_id,
         CAST(round_even(DOLocationID, 0) AS INTEGER) AS dropoff_location_id,
         CAST(round_even(RatecodeID, 0) AS INTEGER) AS rate_code_id,
         CAST(round_even(payment_type, 0) AS INTEGER) AS payment_type_id,
         CAST(round_even(passenger_count, 0) AS INTEGER) AS passenger_count,
         trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, airport_fee
  FROM clean
),
zones AS (
  SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone,
         service_zone
  FROM taxi_zones
),
payment_types AS (
  SELECT * FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
                        (5, 'Unknown'), (6, 'Voided trip')) t(payment_type_id, description)
),
rate_codes AS (
  SELECT * FROM (VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
                        (5, 'Negotiated fare'), (6, 'Group ride'), (99, 'Unknown')) t(rate_code_id, description)
),
hours AS (
  SELECT DISTINCT date_trunc('hour', ts) AS timestamp_value FROM (
    SELECT tpep_pickup_datetime AS ts FROM clean UNION ALL SELECT tpep_dropoff_datetime FROM clean
  ) WHERE ts IS NOT NULL
),
dim_datetime AS (
  SELECT strftime(timestamp_value, '%Y%m%d%H') AS datetime_id, timestamp_value,
         CAST(year(timestamp_value) AS INTEGER) AS year, CAST(month(timestamp_value) AS INTEGER) AS month,
         CAST(day(timestamp_value) AS INTEGER) AS day, CAST(hour(timestamp_value) AS INTEGER) AS hour,
         CAST(dayofweek(timestamp_value) + 1 AS INTEGER) AS weekday,
         dayofweek(timestamp_value) IN (0, 6) AS is_weekend
  FROM hours
)
"""

RAW_COLUMN_LIST = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_month"""


def _with(body: str) -> str:
    return "WITH " + CLEAN_TRIPS_CTE.strip() + "\n" + body.strip()


READ_RAW_TRIPS_SQL = f"SELECT {RAW_COLUMN_LIST} FROM yellow_trips"
FILTER_VALID_TRIPS_SQL = _with(f"SELECT {RAW_COLUMN_LIST} FROM valid")
PRICE_PER_MILE_SQL = (
    f"SELECT {RAW_COLUMN_LIST}, CASE WHEN trip_distance = 0 THEN NULL ELSE total_amount / trip_distance END"
    " AS price_per_mile FROM yellow_trips"
)
FILTER_RATE_RULES_SQL = _with(f"SELECT {RAW_COLUMN_LIST}, price_per_mile FROM ruled")
DISTANCE_CUTOFF_EXACT_SQL = _with("SELECT source_month, n_rows, cutoff FROM cutoffs")
TRIM_DISTANCE_OUTLIERS_SQL = _with(f"SELECT {RAW_COLUMN_LIST}, price_per_mile FROM clean")

CLASSIFIED_CTE_BODY = """
classified AS (
  SELECT y.*, CASE
    WHEN NOT coalesce(y.trip_distance > 0.1 AND y.total_amount > 2.5 AND y.passenger_count > 0
                      AND y.tpep_dropoff_datetime > y.tpep_pickup_datetime, false) THEN 'invalid'
    WHEN NOT coalesce((y.RatecodeID = 1 AND y.total_amount / y.trip_distance > 2 AND y.total_amount / y.trip_distance < 25)
                      OR (y.RatecodeID = 2 AND y.total_amount > 50 AND y.total_amount < 150)
                      OR (y.RatecodeID IN (3, 4, 5) AND y.total_amount < 500), false) THEN 'rate_rule'
    WHEN NOT coalesce(y.trip_distance < c.cutoff, false) THEN 'distance_outlier'
    ELSE 'kept' END AS reason
  FROM yellow_trips y LEFT JOIN cutoffs c ON y.source_month = c.source_month
)
"""
REJECTION_REASONS_SQL = (
    "WITH " + CLEAN_TRIPS_CTE.strip() + "," + CLASSIFIED_CTE_BODY
    + "SELECT source_month, reason, count(*) AS trip_count FROM classified GROUP BY source_month, reason"
)
QUARANTINE_REJECTED_TRIPS_SQL = (
    "WITH " + CLEAN_TRIPS_CTE.strip() + "," + CLASSIFIED_CTE_BODY
    + f"SELECT {RAW_COLUMN_LIST}, reason AS reject_reason FROM classified WHERE reason <> 'kept'"
)

BUILD_DIM_DATETIME_SQL = _with("SELECT * FROM dim_datetime")
BUILD_FACT_TRIPS_SQL = _with("SELECT * FROM facts")
LOAD_ZONE_DIMENSION_SQL = _with("SELECT * FROM zones")

TIP_BY_PAYMENT_TYPE_SQL = _with("""
SELECT p.description, count(*) AS trip_count, avg(f.tip_amount) AS avg_tip_amount,
       avg(f.total_amount) AS avg_total_amount,
       CAST(count(*) FILTER (WHERE f.tip_amount > 0) AS DOUBLE) / count(*) AS tipped_share
FROM facts f JOIN payment_types p ON f.payment_type_id = p.payment_type_id
GROUP BY p.description
""")
PICKUP_HEATMAP_MATRIX_SQL = _with("""
, cells AS (
  SELECT CAST(d.weekday - 1 AS INTEGER) AS dow, d.hour AS h, count(*) AS n
  FROM facts f JOIN dim_datetime d ON f.pickup_datetime_id = d.datetime_id GROUP BY 1, 2
), days AS (
  SELECT * FROM (VALUES (0, 'Monday', 1), (1, 'Tuesday', 2), (2, 'Wednesday', 3), (3, 'Thursday', 4),
                        (4, 'Friday', 5), (5, 'Saturday', 6), (6, 'Sunday', 0)) t(pos, day_name, dow)
)
SELECT days.day_name, """ + ", ".join(
    f'max(CASE WHEN cells.h = {h} THEN cells.n END) AS "{h}"' for h in range(24)
) + """
FROM days LEFT JOIN cells ON days.dow = cells.dow
GROUP BY days.pos, days.day_name ORDER BY days.pos
""")


HOURLY_ZONE_DEMAND_SQL = _with("""
SELECT CAST(PULocationID AS INTEGER) AS pickup_location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
       count(*) AS trip_count
FROM clean WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
""")
MONTHLY_RATE_MIX_SQL = _with("""
SELECT c.source_month, r.description, count(*) AS trip_count
FROM clean c JOIN rate_codes r ON c.RatecodeID = r.rate_code_id
GROUP BY c.source_month, r.description
""")
PICKUP_HEATMAP_BY_MONTH_SQL = _with("""
SELECT source_month, CAST(dayofweek(tpep_pickup_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day,
       ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][dayofweek(tpep_pickup_datetime) + 1] AS day_name,
       count(*) AS trip_count
FROM clean WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3, 4
""")
TOP_ROUTES_BY_MONTH_SQL = _with("""
, counted AS (
  SELECT c.source_month, p.zone AS pickup_zone, d.zone AS dropoff_zone, count(*) AS trip_count
  FROM clean c JOIN zones p ON c.PULocationID = p.location_id JOIN zones d ON c.DOLocationID = d.location_id
  GROUP BY 1, 2, 3
), ranked_routes AS (
  SELECT *, row_number() OVER (PARTITION BY source_month ORDER BY trip_count DESC,
         pickup_zone ASC NULLS FIRST, dropoff_zone ASC NULLS FIRST) AS rk FROM counted
)
SELECT source_month, pickup_zone, dropoff_zone, trip_count, pickup_zone || ' to ' || dropoff_zone AS route
FROM ranked_routes WHERE rk <= 10
""")

DUPLICATE_TRIPS_SQL = f"""
SELECT {RAW_COLUMN_LIST}, count(*) AS copies FROM yellow_trips
GROUP BY ALL HAVING count(*) > 1
"""
LATE_TRIPS_SQL = """
SELECT source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trip_count
FROM yellow_trips
WHERE tpep_pickup_datetime IS NULL OR strftime(tpep_pickup_datetime, '%Y-%m') <> source_month
GROUP BY 1, 2
"""
COLUMN_NULL_PROFILE_SQL = """
SELECT source_month, column_name, count(*) FILTER (WHERE is_null) AS null_count, count(*) AS row_count
FROM (
  UNPIVOT (SELECT source_month, """ + ", ".join(
    f"{c} IS NULL AS {c}" for c in [
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
        "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
        "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
        "congestion_surcharge", "airport_fee",
    ]
) + """ FROM yellow_trips)
  ON COLUMNS(* EXCLUDE (source_month)) INTO NAME column_name VALUE is_null
) GROUP BY 1, 2
"""
FARE_FEATURES_SQL = _with("""
SELECT trip_distance, RatecodeID, PULocationID, DOLocationID, passenger_count,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS day_of_week, total_amount
FROM clean
""")
TABLE_SHAPE_SQL = _with("""
SELECT 'payment_detail' AS dataset, count(*) AS n_rows, 5 AS n_cols
FROM facts f JOIN payment_types p ON f.payment_type_id = p.payment_type_id
UNION ALL
SELECT 'fare_features', count(*), 7 FROM clean
""")
HOURLY_VALID_PICKUPS_SQL = _with("""
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trip_count FROM valid GROUP BY 1
""")
RATE_RULED_PICKUP_ZONES_SQL = _with("""
SELECT z.zone, z.borough, count(*) AS trip_count, z.zone || ' (' || z.borough || ')' AS location_full
FROM ruled r JOIN zones z ON r.PULocationID = z.location_id
GROUP BY z.zone, z.borough
""")
FARE_COMPONENT_MISMATCH_SQL = """
SELECT source_month, payment_type, count(*) AS trip_count,
       count(*) FILTER (WHERE total_amount IS NOT NULL AND abs(total_amount - (
         coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
         + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
         + coalesce(airport_fee, 0))) > 0.005) AS mismatched_rows
FROM yellow_trips GROUP BY 1, 2
"""
TRIP_DURATION_QUANTILES_SQL = _with("""
, durations AS (
  SELECT source_month, RatecodeID,
         (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0 AS minutes
  FROM clean WHERE RatecodeID IS NOT NULL
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY source_month, RatecodeID ORDER BY minutes) AS rn,
         count(*) OVER (PARTITION BY source_month, RatecodeID) AS n
  FROM durations
)
SELECT source_month, RatecodeID, max(n) AS trip_count,
       max(CASE WHEN rn = CAST(ceil(0.5 * n) AS BIGINT) THEN minutes END) AS p50_minutes,
       max(CASE WHEN rn = CAST(ceil(0.9 * n) AS BIGINT) THEN minutes END) AS p90_minutes
FROM ordered GROUP BY 1, 2
""")
AIRPORT_TRIPS_SQL = _with("""
, roles AS (
  SELECT source_month, 'pickup' AS role, PULocationID AS location_id, total_amount FROM clean
  UNION ALL SELECT source_month, 'dropoff', DOLocationID, total_amount FROM clean
)
SELECT r.source_month, z.zone, r.role, count(*) AS trip_count, avg(r.total_amount) AS avg_total_amount
FROM roles r JOIN zones z ON r.location_id = z.location_id
WHERE z.service_zone IN ('Airports', 'Airfield')
GROUP BY 1, 2, 3
""")
REFUND_MIRROR_SUMMARY_SQL = """
WITH keyed AS (
  SELECT source_month, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
         """ + ", ".join(
    f"{c} * (CASE WHEN total_amount < 0 AND payment_type IN (3, 4) THEN -1.0 ELSE 1.0 END) + 0.0 AS k_{c}"
    for c in [
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
        "total_amount", "congestion_surcharge", "airport_fee",
    ]
) + """,
         total_amount < 0 AND payment_type IN (3, 4) AS is_mirror
  FROM yellow_trips
  WHERE (total_amount < 0 AND payment_type IN (3, 4)) OR total_amount > 0
), per_key AS (
  SELECT source_month, count(*) FILTER (WHERE is_mirror) AS m, count(*) FILTER (WHERE NOT is_mirror) AS o
  FROM keyed
  GROUP BY source_month, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
           """ + ", ".join(
    f"k_{c}"
    for c in [
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
        "total_amount", "congestion_surcharge", "airport_fee",
    ]
) + """
  HAVING count(*) FILTER (WHERE is_mirror) > 0
)
SELECT source_month, sum(m)::BIGINT AS mirror_rows, sum(least(m, o))::BIGINT AS matched_rows,
       (sum(m) - sum(least(m, o)))::BIGINT AS unmatched_rows
FROM per_key GROUP BY source_month
"""
CHECK_FOREIGN_KEYS_SQL = _with("""
, refs AS (
  SELECT 'pickup_datetime_id' AS column_name, pickup_datetime_id AS key_value FROM facts
  UNION ALL SELECT 'dropoff_datetime_id', dropoff_datetime_id FROM facts
  UNION ALL SELECT 'pickup_location_id', CAST(pickup_location_id AS VARCHAR) FROM facts
  UNION ALL SELECT 'dropoff_location_id', CAST(dropoff_location_id AS VARCHAR) FROM facts
  UNION ALL SELECT 'rate_code_id', CAST(rate_code_id AS VARCHAR) FROM facts
  UNION ALL SELECT 'payment_type_id', CAST(payment_type_id AS VARCHAR) FROM facts
), keys AS (
  SELECT 'pickup_datetime_id' AS column_name, datetime_id AS key_value FROM dim_datetime
  UNION ALL SELECT 'dropoff_datetime_id', datetime_id FROM dim_datetime
  UNION ALL SELECT 'pickup_location_id', CAST(location_id AS VARCHAR) FROM zones
  UNION ALL SELECT 'dropoff_location_id', CAST(location_id AS VARCHAR) FROM zones
  UNION ALL SELECT 'rate_code_id', CAST(rate_code_id AS VARCHAR) FROM rate_codes
  UNION ALL SELECT 'payment_type_id', CAST(payment_type_id AS VARCHAR) FROM payment_types
)
SELECT r.column_name, r.key_value, count(*) AS trip_count
FROM refs r WHERE r.key_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.column_name = r.column_name AND k.key_value = r.key_value)
GROUP BY 1, 2
""")


__all__ = [name for name in dir() if name.endswith("_SQL")]
