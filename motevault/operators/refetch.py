"""Identify incomplete archived days to refetch and the sensors to request them from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.operators.health import compute_daily_completeness
from motevault.operators.registry import build_request_parameters
from motevault.schema import STATION_DAY


def build_refetch_requests(
    readings: DataFrame, inventory: DataFrame, claims: DataFrame
) -> DataFrame:
    """Build requests for listed or stored days with too few ``hours_covered``, including empty days.

    ``basis`` records how the sensor was chosen. A day with rows gets one request per
    ``stored_sensor``, because another sensor's response would overwrite those rows. An empty day
    falls back to its ``claiming_sensor``. A day with neither is still returned, marked
    ``no_sensor``, but cannot be requested.
    """
    incomplete_days = (
        compute_daily_completeness(readings)
        .join(inventory, STATION_DAY, "full")
        .filter("complete IS NOT TRUE")
        .selectExpr(*STATION_DAY, "coalesce(hours_covered, 0) AS hours_covered")
    )
    stored_sensors = readings.selectExpr(*STATION_DAY, "sensor AS stored").distinct()
    claiming_sensors = claims.selectExpr(
        *STATION_DAY, "sensor AS claiming", "deployment_id"
    )
    basis_sql = """
        CASE
            WHEN stored IS NOT NULL THEN 'stored_sensor'
            WHEN claiming IS NOT NULL THEN 'claiming_sensor'
            ELSE 'no_sensor'
        END AS basis"""
    return (
        incomplete_days.join(stored_sensors, STATION_DAY, "left")
        .join(claiming_sensors, STATION_DAY, "left")
        .select(
            *STATION_DAY,
            F.expr("coalesce(stored, claiming) AS sensor"),
            F.expr("if(stored != claiming, NULL, deployment_id) AS deployment_id"),
            *build_request_parameters(),
            "hours_covered",
            F.expr(basis_sql),
        )
    )
