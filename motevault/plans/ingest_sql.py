"""DuckDB SQL equivalents of the plans in `motevault.plans.ingest`."""

from motevault.plans.inputs import RUN_DATE
from motevault.plans.shared_sql import (
    INVENTORY_CTE,
    MEASURE_LIST,
    MISSING_DAYS_CTE,
    REGISTRY_CTE,
    RESPONSES_CTE,
    ARCHIVE_ROWS_CTE,
    data_objects_sql,
    build_manifest_cte,
    query,
    utc_timestamp_sql,
)
from motevault.schema import MEASURES

_WRITTEN_CTE = f"""{MISSING_DAYS_CTE}, {RESPONSES_CTE},
    answered AS (
        SELECT station, date, sensor, response_id, len(entries) AS row_count
        FROM missing JOIN answers USING (sensor, date) WHERE verdict IN ('ok', 'empty')
    ),
    written AS (
        SELECT answered.station, answered.date, answered.sensor, time_stamp, {MEASURE_LIST}
        FROM answered JOIN samples USING (response_id)
    )"""

NIGHTLY_ARCHIVE_RUN = query(
    _WRITTEN_CTE,
    build_manifest_cte("(FROM archived UNION SELECT station, date FROM answered)"),
    """
    SELECT manifest.*, count(*) FILTER (row_count > 0) AS days_written,
           coalesce(sum(row_count), 0)::BIGINT AS rows_written,
           count(*) FILTER (row_count = 0) AS empty_days
    FROM manifest LEFT JOIN answered ON id = station GROUP BY ALL""",
)

BACKFILL_ARCHIVE = query(_WRITTEN_CTE, "SELECT * FROM written")

BACKFILL_RESUME = query(
    _WRITTEN_CTE,
    """
    SELECT station, date, sensor, count(*) AS row_count, min(time_stamp) AS first_time,
           max(time_stamp) AS last_time, 1::BIGINT AS file_count
    FROM written GROUP BY station, date, sensor""",
)

VALIDATE_REGISTRY = query(
    REGISTRY_CTE,
    f"""
    SELECT *, CASE
        WHEN station IS NULL THEN 'no_station'
        WHEN sensor IS NULL THEN 'no_sensor'
        WHEN deployment_date IS NULL THEN 'no_start'
        WHEN row_number() OVER (
            PARTITION BY station, sensor, deployment_date ORDER BY page_no, record_no
        ) > 1 THEN 'repeat'
        WHEN deployment_date >= DATE '{RUN_DATE}' THEN 'future'
        ELSE 'ok'
    END AS verdict
    FROM records""",
)

CLAIM_STATION_DAYS = query(
    REGISTRY_CTE,
    "SELECT station, date, sensor, deployment_id, page_no, record_no FROM claims",
)

_REQUEST = f"""
    station, date, sensor, deployment_id, epoch(date)::BIGINT AS start_timestamp,
    epoch(date + 1)::BIGINT AS end_timestamp, 0 AS average, '{",".join(MEASURES)}' AS fields"""

PLAN_MISSING_REQUESTS = query(MISSING_DAYS_CTE, f"SELECT {_REQUEST} FROM missing")

# SQL cannot decode the binary file contents in `legacy_files`, so this query matches
# `plan_refetch_requests` only if the rows of those files have been appended to `readings`.
REFETCH_REQUESTS_OF_ALL_ROWS = query(
    REGISTRY_CTE,
    INVENTORY_CTE,
    ARCHIVE_ROWS_CTE,
    f"""
    days AS (
        FROM archived UNION SELECT station, date FROM ({data_objects_sql("legacy_files")})
        UNION SELECT station, date FROM archive_rows
    ),
    short AS (
        SELECT station, date, unnest(list(DISTINCT sensor)) AS stored,
               (count(DISTINCT hour(time_stamp)) FILTER (time_stamp::DATE = date))::INTEGER
                   AS hours_covered
        FROM days LEFT JOIN archive_rows USING (station, date)
        GROUP BY station, date HAVING hours_covered < 18
    )""",
    f"""
    SELECT {_REQUEST}, hours_covered, basis FROM (
        SELECT station, date, hours_covered, coalesce(stored, claims.sensor) AS sensor,
               if(stored IS NULL OR stored = claims.sensor, deployment_id, NULL) AS deployment_id,
               CASE WHEN stored IS NOT NULL THEN 'stored_sensor'
                    WHEN claims.sensor IS NOT NULL THEN 'claiming_sensor'
                    ELSE 'no_sensor' END AS basis
        FROM short LEFT JOIN claims USING (station, date)
    )""",
)

THROTTLED_HISTORY_FETCH = query(
    MISSING_DAYS_CTE,
    RESPONSES_CTE,
    """
    SELECT station, date, sensor, response_id, status, strlen(body) AS body_bytes,
           CASE WHEN response_id IS NULL THEN 'unanswered' WHEN status = 200 THEN 'fetched'
                ELSE 'failed' END AS outcome
    FROM missing LEFT JOIN answers USING (sensor, date)""",
)

VALIDATE_RESPONSES = query(
    RESPONSES_CTE,
    f"""
    figures AS (
        SELECT response_id, count(sample_no) AS sample_count,
               count(sample_no) - count(time_stamp) AS null_times,
               count(*) FILTER (time_stamp::DATE != samples.date) AS outside_day,
               len(list_filter({list(MEASURES)}, lambda name: name NOT IN header))::INTEGER
                   AS missing_measures,
               list_sort(list_filter(header, lambda name: name NOT IN {("time_stamp", *MEASURES)}))
                   AS unknown_fields
        FROM checked LEFT JOIN samples USING (response_id)
        WHERE verdict IN ('ok', 'empty') GROUP BY response_id, header
    )""",
    """
    SELECT response_id, verdict, figures.* EXCLUDE (response_id)
    FROM checked LEFT JOIN figures USING (response_id)""",
)

HISTORY_SERVICE_REPORT = query(
    RESPONSES_CTE,
    f"""
    SELECT {utc_timestamp_sql("received_at")}::DATE AS received_day, count(*) AS call_count,
           count(*) FILTER (attempt > 1) AS repeat_calls,
           count(*) FILTER (verdict = 'ok') AS with_samples,
           count(*) FILTER (verdict = 'empty') AS without_samples,
           count(*) - count(status) AS timeouts, count(*) FILTER (status = 429) AS throttled,
           count(*) FILTER (verdict = 'http_error') - timeouts - throttled AS other_errors,
           count(*) FILTER (verdict LIKE 'bad%') AS malformed,
           count(*) FILTER (verdict NOT IN ('ok', 'empty') AND sound_later) AS made_good
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor, date ORDER BY response_id) AS attempt,
               bool_or(verdict IN ('ok', 'empty'))
                   OVER (PARTITION BY sensor, date ORDER BY response_id DESC) AS sound_later
        FROM checked
    ) GROUP BY received_day""",
)

DECODE_HISTORY = query(RESPONSES_CTE, "SELECT * FROM samples")
