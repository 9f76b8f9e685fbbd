"""Binary classifier, trained on manual verdicts, that separates incidents from other changes."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit

from flowfence.functions.times import interval_sql
from flowfence.learning.labels import READING_KEY_COLUMNS, get_latest_verdicts
from flowfence.operators.history import history_columns, with_history
from flowfence.operators.selection import is_plausible_sql
from flowfence.plans.joins import split_by_bloom_filter
from flowfence.plans.scratch import materialize
from flowfence.plans.slices import split_into_slices
from flowfence.schemas import READINGS_SCHEMA, VERDICTS_SCHEMA
from flowfence.series import GAP_THRESHOLD, Series
from flowfence.sources.commits import publish, published_folder
from flowfence.sources.tables import read_table

HISTORY_DEPTH = 8
# Deduplicate by timestamp so each verdict maps to one example. Timestamps with no count are kept.
_DEDUPLICATED_SERIES = Series(winner=("vehicle_count",))

# Noise grows with the square root of the count, so a sqrt transform makes roads comparable.
FEATURES = {
    "rise": "sqrt(count) - sqrt(level)",
    "size_of_change": "abs(sqrt(count) - sqrt(level))",
    "rise_beyond_doubt": "greatest(sqrt(count) - sqrt(level) - 1.5, 0)",
    "rise_over_last": "sqrt(count) - sqrt(get(history, 0))",
    "rise_over_peak": "sqrt(count) - sqrt(array_max(history))",
    "busy_road": "sqrt(level)",
    "cannot_compare": "double(count IS NULL OR level IS NULL)",
    "after_hole": f"double(starttime - previous_time >= {interval_sql(GAP_THRESHOLD)})",
}


def build_incident_features(readings: DataFrame, reading_keys: DataFrame) -> DataFrame:
    """Add ``features`` to ``reading_keys``, dropping rows with no matching reading.

    The features measure how far the count deviates from the preceding plausible counts.
    """
    lag_columns_sql = ", ".join(history_columns(HISTORY_DEPTH))
    level_sql = "try_divide(aggregate(history, 0, (total, count) -> total + count), size(history))"
    features = array(
        *[expr(f"coalesce({formula}, 0D)") for formula in FEATURES.values()]
    )
    candidates, _ = split_by_bloom_filter(
        with_history(readings, _DEDUPLICATED_SERIES, HISTORY_DEPTH),
        reading_keys,
        READING_KEY_COLUMNS,
    )
    return (
        candidates.join(reading_keys, READING_KEY_COLUMNS)
        .withColumn("count", expr(f"IF({is_plausible_sql()}, vehicle_count, NULL)"))
        .withColumn(
            "history",
            expr(f"filter(array({lag_columns_sql}), c -> {is_plausible_sql('c')})"),
        )
        .withColumn("level", expr(level_sql))
        .select(*reading_keys.columns, features.alias("features"))
    )


def train_incident_model(examples: DataFrame, model: str) -> None:
    """Fit a logistic regression of ``is_incident`` on ``features`` and publish it to ``model``."""
    spark = examples.sparkSession
    # One all-zero example per class acts as a prior, so the fit is defined if a class is missing.
    prior = spark.sql(
        f"SELECT array_repeat(0D, {len(FEATURES)}), explode(array(false, true))"
    )
    training_data = (
        examples.select("features", "is_incident")
        .union(prior)
        .withColumns(
            {"features": array_to_vector("features"), "label": expr("int(is_incident)")}
        )
    )
    classifier = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(
        training_data
    )
    publish(spark, model, classifier.save)


def score_incidents(examples: DataFrame, model: str) -> DataFrame:
    """Replace ``features`` with ``score``, the incident probability from the published model."""
    classifier = LogisticRegressionModel.load(
        published_folder(examples.sparkSession, model)
    )
    scored = classifier.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    passthrough_columns = [name for name in examples.columns if name != "features"]
    return scored.select(
        *passthrough_columns, vector_to_array("probability")[1].alias("score")
    )


def learn_incident_scores(
    spark: SparkSession,
    source: str,
    verdicts: str,
    model: str,
    training_percent: int = 70,
) -> DataFrame:
    """Train on the earliest labelled readings, store the model, and score the later ones."""
    labels = materialize(
        get_latest_verdicts(read_table(spark, verdicts, VERDICTS_SCHEMA))
    )
    examples = materialize(
        build_incident_features(read_table(spark, source, READINGS_SCHEMA), labels)
    )
    is_holdout = col("starttime") > _time_at_percentile(examples, training_percent)
    train_incident_model(examples.where(~is_holdout), model)
    return score_incidents(examples.where(is_holdout), model)


def _time_at_percentile(examples: DataFrame, percentile: int) -> Column:
    """Return the ``starttime`` at the given percentile (0-100), using the nearest-rank method."""
    cutoff_rank = (examples.count() * percentile + 99) // 100
    sliced = split_into_slices(
        examples.select(*READING_KEY_COLUMNS), [], ["starttime", "detector_id"]
    )
    earliest_rows = (
        sliced.running_sums(rank=lit(1)).result().where(f"rank <= {cutoff_rank}")
    )
    # Collect as a string, since a Python datetime would pick up the session time zone.
    return lit(earliest_rows.selectExpr("string(max(starttime))").first()[0]).cast(
        "timestamp_ntz"
    )
