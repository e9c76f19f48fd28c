"""PM2.5 channel fault classification, trained on technician-labelled sensor-days."""

import math
from datetime import date

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.functions.measures import PM25_RANGE, in_range_sql
from motevault.operators.ranking import first_per_key
from motevault.scratch import materialize_with_count

VERDICTS = ("ok", "stuck", "dead", "noisy", "drift")
SENSOR_DAY_KEY = ["sensor", "date"]

_EXAMPLES_PER_TASK = 5000


def _quartiles_sql(expr: str) -> str:
    return f"approx_percentile({expr}, array(0.25, 0.5, 0.75), 1000)"


def _iqr_sql(expr: str) -> str:
    return f"{_quartiles_sql(expr)}[2] - {_quartiles_sql(expr)}[0]"


# Daily aggregates of the log-transformed channels a and b. All are symmetric in the two channels.
_FEATURE_EXPRESSIONS = {
    "zero_share": "greatest(avg(int(a = 0)), avg(int(b = 0)))",
    "least_spread": f"least({_iqr_sql('a')}, {_iqr_sql('b')})",
    "least_deviation": "least(stddev_pop(a), stddev_pop(b))",
    "deviation_gap": "abs(stddev_pop(a) - stddev_pop(b))",
    "typical_offset": f"abs({_quartiles_sql('a - b')}[1])",
    "offset_spread": _iqr_sql("a - b"),
    "offset_deviation": "stddev_pop(a - b)",
    "far_apart_share": "avg(int(abs(a - b) > 0.5))",
}


def get_sensor_day_labels(field_checks: DataFrame) -> DataFrame:
    """Return the latest valid ``verdict`` for each sensor-day."""
    valid_checks = field_checks.filter(F.col("verdict").isin(*VERDICTS))
    return first_per_key(valid_checks, SENSOR_DAY_KEY, [F.desc("check_id")]).select(
        *SENSOR_DAY_KEY, "verdict"
    )


def compute_sensor_day_features(readings: DataFrame) -> DataFrame:
    """Compute channel flatness, offset and noise features per sensor-day, filling nulls with -1."""
    log_exprs = [
        f"if({in_range_sql(f'pm2_5_atm_{c}', PM25_RANGE)}, log1p(pm2_5_atm_{c}), NULL) AS {c}"
        for c in "ab"
    ]
    features = [
        f"coalesce(round({sql}, 6), -1) AS {name}"
        for name, sql in _FEATURE_EXPRESSIONS.items()
    ]
    return (
        readings.selectExpr(*SENSOR_DAY_KEY, *log_exprs)
        .groupBy(*SENSOR_DAY_KEY)
        .agg(F.expr("count(*) AS row_count"), *map(F.expr, features))
    )


def classify_faults(
    readings: DataFrame, field_checks: DataFrame, cutoff: date, seed: int = 0
) -> DataFrame:
    """Train a random forest on labelled days before ``cutoff`` and classify days on or after it.

    If there are no training labels, every day is predicted ``ok`` with zero confidence.
    """
    is_past = F.col("date") < cutoff
    is_training = is_past & F.col("verdict").isNotNull()
    labels = get_sensor_day_labels(field_checks)
    labelled = compute_sensor_day_features(readings).join(
        labels, SENSOR_DAY_KEY, "left"
    )
    sensor_days, training_count = materialize_with_count(labelled, where=is_training)
    output_cols = [*SENSOR_DAY_KEY, "row_count", "verdict"]
    if not training_count:
        return sensor_days.filter(~is_past).selectExpr(
            *output_cols, "'ok' AS predicted", "0D AS confidence"
        )

    sensor_days = VectorAssembler(
        inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"
    ).transform(sensor_days)
    training = (
        sensor_days.filter(is_training)
        .withColumn("label", F.expr(f"array_position(array{VERDICTS}, verdict) - 1"))
        # Deterministic partitioning and row order make the forest's sampling reproducible.
        .repartition(math.ceil(training_count / _EXAMPLES_PER_TASK), *SENSOR_DAY_KEY)
        .sortWithinPartitions(*SENSOR_DAY_KEY)
    )
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=2, seed=seed
    )
    return (
        classifier.fit(training)
        .transform(sensor_days.filter(~is_past))
        .select(
            *output_cols,
            F.expr(f"array{VERDICTS}[int(prediction)] AS predicted"),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )
    )
