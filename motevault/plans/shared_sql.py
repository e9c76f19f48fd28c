"""Common table expressions, in DuckDB's SQL, from which the plans' expected results are stated.

The SQL says what a result is in the most direct way, without regard for cost, so that it shares
no shortcuts with the plans. It reads the input tables as views and gives times as naive UTC.
"""

from motevault.plans.inputs import RUN_DATE
from motevault.schema import MEASURES

MEASURE_LIST = ", ".join(MEASURES)
YESTERDAY = f"DATE '{RUN_DATE}' - 1"


def query(*parts: str) -> str:
    """The last part, as a statement that can use the table expressions before it."""
    return f"WITH RECURSIVE {','.join(parts[:-1])} {parts[-1]}"


def utc_timestamp_sql(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))"


def measure_by_name_sql(name: str) -> str:
    cases = " ".join(f"WHEN '{measure}' THEN {measure}" for measure in MEASURES)
    return f"CASE {name} {cases} END"


def channel_mean_sql(quantity: str, low: str = "0", high: str = "1000") -> str:
    channels = f"[{quantity}_a, {quantity}_b]"
    return f"list_avg(list_filter({channels}, lambda value: value BETWEEN {low} AND {high}))"


def distance_km(first: str, second: str) -> str:
    return f"""
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians({second}.lat - {first}.lat) / 2), 2)
            + cos(radians({first}.lat)) * cos(radians({second}.lat))
              * pow(sin(radians({second}.lon - {first}.lon) / 2), 2))))"""


def data_objects_sql(table: str) -> str:
    folders = "station=([^/]+)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/"
    return f"""
        SELECT * FROM (
            SELECT *, regexp_extract(object_key, '{folders}', 1) AS station,
                   TRY_CAST(regexp_extract(object_key, '{folders}', 2) AS DATE) AS date
            FROM {table} WHERE ends_with(object_key, '.parquet')
        ) WHERE date >= DATE '0001-01-01'"""


ARCHIVE_ROWS_CTE = f"""
    archive_rows AS (SELECT * REPLACE ({utc_timestamp_sql("time_stamp")} AS time_stamp) FROM readings)"""

CELLS_CTE = f"""{ARCHIVE_ROWS_CTE},
    cells AS (
        SELECT * FROM archive_rows
        UNPIVOT INCLUDE NULLS (value FOR variable_name IN ({MEASURE_LIST}))
    )"""

INVENTORY_CTE = f"""
    data_objects AS ({data_objects_sql("archive_objects")}),
    archived AS (SELECT DISTINCT station, date FROM data_objects),
    recent AS (
        SELECT * FROM archived
        QUALIFY row_number() OVER (PARTITION BY station ORDER BY date DESC) <= 7
    ),
    windows AS (
        SELECT station, min(date) AS default_start, max(date) AS default_end
        FROM recent GROUP BY station
    )"""

REGISTRY_CTE = f"""
    listed_records AS (
        SELECT page_no, generate_subscripts(entries, 1) - 1 AS position, unnest(entries) AS entry
        FROM (
            SELECT page_no,
                   json_extract(if(json_valid(body), body, NULL), '$.records[*]') AS entries
            FROM registry_pages
        )
    ),
    records AS (
        SELECT * EXCLUDE (start),
               if(regexp_full_match(start, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND start >= '0001',
                  TRY_CAST(start AS DATE), NULL) AS deployment_date
        FROM (
            SELECT page_no, position::INTEGER AS record_no,
                   entry ->> '$.fields."Deployment ID"' AS deployment_id,
                   nullif(entry ->> '$.fields."Station ID"[0]', '') AS station,
                   nullif(entry ->> '$.fields."Registration ID"', '') AS sensor,
                   entry ->> '$.fields."Deployment Date"' AS start
            FROM listed_records
        )
    ),
    usable AS (
        SELECT * FROM records
        WHERE station IS NOT NULL AND sensor IS NOT NULL AND deployment_date IS NOT NULL
    ),
    covered AS (
        SELECT *,
               unnest(generate_series(deployment_date, {YESTERDAY}, INTERVAL 1 DAY))::DATE AS date
        FROM usable
    ),
    claims AS (
        SELECT * FROM covered
        QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY page_no, record_no) = 1
    )"""

MISSING_DAYS_CTE = f"""{REGISTRY_CTE}, {INVENTORY_CTE},
    missing AS (SELECT * FROM claims ANTI JOIN archived USING (station, date))"""

_SAMPLE_VALUES = ", ".join(
    f"sample[list_position(header, '{measure}')] AS {measure}" for measure in MEASURES
)

RESPONSES_CTE = f"""
    bodies AS (
        SELECT *, if(json_valid(body), body, NULL) AS document,
               json_extract_string(document, '$.fields[*]') AS header,
               json_extract(document, '$.data[*]') AS entries
        FROM history_responses
    ),
    checked AS (
        SELECT *, CASE
            WHEN status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN list_distinct(json_type(document, '$.fields[*]')) != ['VARCHAR']
                OR list_unique(header) != len(header)
                OR NOT list_contains(header, 'time_stamp') THEN 'bad_header'
            WHEN coalesce(json_type(document, '$.data'), 'NULL') NOT IN ('NULL', 'ARRAY')
                OR list_bool_or(list_transform(entries, lambda entry:
                    coalesce(json_type(entry), 'NULL') != 'ARRAY'
                    OR json_array_length(entry) != len(header)
                    OR NOT list_has_all(
                        ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(entry, '$[*]'))
                    OR TRY_CAST(entry AS DOUBLE[])[list_position(header, 'time_stamp')] % 1 != 0
                )) THEN 'bad_rows'
            WHEN len(entries) = 0 THEN 'empty'
            ELSE 'ok'
        END AS verdict
        FROM bodies
    ),
    answers AS (
        SELECT * EXCLUDE (station) FROM checked
        QUALIFY response_id = max(response_id) OVER (PARTITION BY sensor, date)
    ),
    samples AS (
        SELECT response_id, (position - 1)::INTEGER AS sample_no, station, date, sensor,
               make_timestamp(sample[list_position(header, 'time_stamp')]::BIGINT * 1000000)
                   AS time_stamp,
               {_SAMPLE_VALUES}
        FROM (
            SELECT response_id, station, date, sensor, header,
                   generate_subscripts(entries, 1) AS position, unnest(entries)::DOUBLE[] AS sample
            FROM checked WHERE verdict = 'ok'
        )
    )"""

METADATA_CTE = """
    metadata AS (
        SELECT station, ord, name, latitude AS lat, longitude AS lon, elevation
        FROM station_meta WHERE station != ''
        QUALIFY ord = max(ord) OVER (PARTITION BY station)
    ),
    positions AS (SELECT * FROM metadata WHERE abs(lat) <= 90 AND abs(lon) <= 180)"""

PM25_CTE = f"""{ARCHIVE_ROWS_CTE},
    pm25_rows AS (
        SELECT *, {channel_mean_sql("pm2_5_atm")} AS pm25, date_trunc('hour', time_stamp) AS hour_start
        FROM archive_rows WHERE pm25 IS NOT NULL AND time_stamp IS NOT NULL
    ),
    hourly AS (SELECT station, hour_start, avg(pm25) AS pm25 FROM pm25_rows GROUP BY ALL),
    daily AS (
        SELECT station, hour_start::DATE AS sample_day, count(*) AS hour_count, avg(pm25) AS pm25
        FROM hourly GROUP BY ALL HAVING count(*) >= 18
    )"""


def build_manifest_cte(days: str) -> str:
    """The expression ``manifest`` for the station-days in ``days``; needs the registry's."""
    return f"""{METADATA_CTE},
    manifest AS (
        SELECT station AS id, coalesce(nullif(name, ''), station) AS name, lat, lon, elevation,
               deployment_date, coalesce(dates, []) AS dates
        FROM (
            SELECT station, deployment_date FROM records WHERE station IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY station ORDER BY page_no, record_no) = 1
        )
        FULL JOIN (
            SELECT station, list(DISTINCT date ORDER BY date) AS dates FROM {days} GROUP BY station
        ) USING (station)
        LEFT JOIN metadata USING (station)
    )"""
