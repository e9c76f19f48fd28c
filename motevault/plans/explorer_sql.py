"""DuckDB SQL equivalents of the plans in `motevault.plans.explorer`."""

from motevault.plans.inputs import BUCKET_BASE, STUDY_DAY
from motevault.plans.shared_sql import (
    INVENTORY_CTE,
    MEASURE_LIST,
    ARCHIVE_ROWS_CTE,
    measure_by_name_sql,
    query,
)
from motevault.schema import MEASURES

_TIME_TEXT = "strftime(time_stamp, '%Y-%m-%d %H:%M:%S')"


def _format_number_sql(value: str) -> str:
    """Return SQL that formats whole numbers as integers and other values to two decimal places.

    ``printf`` rounds the exact value half to even. Exact ties are always multiples of 1/8, so those
    values get a small offset to round them away from zero.
    """
    adjusted = f"{value} + if({value} * 8 % 1 = 0, sign({value}) / 1024, 0)"
    return f"if({value} % 1 = 0, {value}::HUGEINT::VARCHAR, printf('%.2f', {adjusted}))"


_DISPLAY_EXPRESSIONS = {
    "station": "station",
    "date": "date::VARCHAR",
    "sensor": "sensor",
    "time_stamp": _TIME_TEXT,
    **{measure: _format_number_sql(measure) for measure in MEASURES},
}

_SELECTIONS_CTE = f"""{ARCHIVE_ROWS_CTE}, {INVENTORY_CTE},
    selected_days AS (
        SELECT * FROM (
            SELECT * REPLACE (
                coalesce(start_date, default_start) AS start_date,
                coalesce(end_date, default_end) AS end_date,
                coalesce(variable_name, 'pm2_5_atm_a') AS variable_name
            )
            FROM explorer_requests JOIN windows USING (station)
        ) JOIN archived USING (station)
        WHERE date BETWEEN start_date AND end_date
    ),
    selected_rows AS (SELECT * FROM selected_days JOIN archive_rows USING (station, date)),
    points AS (
        SELECT request_id, station, variable_name, floor(epoch_us(time_stamp) / 1000)::BIGINT AS x,
               {measure_by_name_sql("variable_name")} AS y
        FROM selected_rows WHERE time_stamp IS NOT NULL
    )"""

EXPLORE_RECENT_READINGS = query(
    ARCHIVE_ROWS_CTE,
    INVENTORY_CTE,
    f"""
    SELECT station, date, sensor, {MEASURE_LIST},
           floor(epoch_us(time_stamp) / 1000)::BIGINT AS _ts_ms, {_TIME_TEXT} AS time_stamp
    FROM archive_rows SEMI JOIN recent USING (station, date)""",
)

PUBLISH_DAILY_FILES = """
    SELECT station, date, format('station={0}/date={1}/{0}_{1}.parquet', name, date) AS object_key,
           count(*) AS row_count
    FROM (SELECT *, replace(replace(station, '%', '%25'), '/', '%2F') AS name FROM readings)
    GROUP BY ALL"""

STATION_TIME_RANGE = query(
    ARCHIVE_ROWS_CTE,
    f"""
    SELECT * FROM archive_rows
    WHERE station = 'testyard' AND time_stamp::DATE = DATE '{STUDY_DAY}'""",
)

VARIABLE_SERIES = query(
    ARCHIVE_ROWS_CTE,
    f"""
    SELECT station, sensor, variable_name, label, floor(epoch_us(time_stamp) / 1000)::BIGINT AS x,
           {measure_by_name_sql("variable_name")} AS y
    FROM archive_rows JOIN variable_catalog ON charted AND time_stamp IS NOT NULL""",
)

EXPORT_READINGS_TABLE = query(
    ARCHIVE_ROWS_CTE,
    f"""
    SELECT {", ".join(f"coalesce({expr}, '') AS {name}" for name, expr in _DISPLAY_EXPRESSIONS.items())}
    FROM archive_rows""",
)

EXPLORE_SELECTIONS = query(_SELECTIONS_CTE, "SELECT * FROM points")

SELECT_FILES = query(
    _SELECTIONS_CTE,
    f"""
    SELECT request_id, date, station,
           '{BUCKET_BASE}/station=' || station || '/date=' || date AS folder,
           folder || '/' || station || '_' || date || '.parquet' AS url
    FROM selected_days""",
)

SELECTION_SUMMARY = query(
    _SELECTIONS_CTE,
    """
    SELECT request_id, station, start_date, end_date, count(DISTINCT date) AS file_count,
           count(sensor) AS row_count
    FROM selected_days LEFT JOIN archive_rows USING (station, date) GROUP BY ALL""",
)

CHART_DOWNSAMPLE = query(
    _SELECTIONS_CTE,
    """
    SELECT request_id, (100 * (x - low) // (high - low + 1))::INTEGER AS bucket,
           count(*) AS point_count, count(*) - count(y) AS gap_count,
           min(x) AS x_first, max(x) AS x_last, min(y) AS y_min, max(y) AS y_max
    FROM (
        SELECT *, min(x) OVER request AS low, max(x) OVER request AS high
        FROM points WINDOW request AS (PARTITION BY request_id)
    ) GROUP BY ALL""",
)

SEARCH_SELECTIONS = query(
    _SELECTIONS_CTE,
    rf"""
    SELECT request_id, station, date, sensor, time_stamp, pm2_5_atm_a AS pm25_a
    FROM (
        SELECT *, [{", ".join(_DISPLAY_EXPRESSIONS.values())}] AS shown,
               regexp_extract_all(lower(coalesce(search_text, '')), '[^ \t\n\v\f\r]+') AS words
        FROM selected_rows
    )
    WHERE words = list_filter(words, lambda word:
        list_bool_or(list_transform(shown, lambda cell: contains(lower(cell), word))))""",
)

PAGE_SELECTIONS = query(
    _SELECTIONS_CTE,
    f"""
    keyed AS (
        SELECT *, {measure_by_name_sql("sort_column")} AS sort_value,
               if(sort_column IN {MEASURES}, sort_value, epoch_us(time_stamp)) AS sort_key
        FROM selected_rows
    )""",
    """
    SELECT request_id,
           row_number() OVER (
               PARTITION BY request_id
               ORDER BY if(sort_desc, sort_key, NULL) DESC NULLS LAST, sort_key NULLS LAST,
                        time_stamp NULLS LAST, sensor, date
           ) AS row_no,
           date, sensor, time_stamp, sort_value,
           count(*) OVER (PARTITION BY request_id) AS total_rows
    FROM keyed QUALIFY (row_no - 1) // 50 = greatest(coalesce(page_index, 0), 0)""",
)
