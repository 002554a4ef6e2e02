"""Models for clustering facilities by seasonality and predicting drive times."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, rint

from roadtide.functions import geometry
from roadtide.operators import kmeans

CENTROID_COLUMNS = ("zip_cent_x", "zip_cent_y", "facil_cent_x", "facil_cent_y")
HOLD_OUT_EVERY = 5
TRAINING_PARTITIONS = 8

# Features used in addition to the two centroids: distance, heading and midpoint.
_FEATURE_EXPRESSIONS = {
    "reach": "hypot(facil_cent_x - zip_cent_x, facil_cent_y - zip_cent_y)",
    "heading": "pmod(atan2(facil_cent_y - zip_cent_y, facil_cent_x - zip_cent_x), pi())",
    "middle_x": "(zip_cent_x + facil_cent_x) / 2",
    "middle_y": "(zip_cent_y + facil_cent_y) / 2",
}
# Access distance in metres, added to every trip for entering and leaving the main roads. It keeps
# the pace of very short trips finite.
_ACCESS_M = 100_000


def season_profiles(stays: DataFrame) -> DataFrame:
    """Compute each facility's `profile` (share of stays per calendar month) and its peak."""
    monthly_shares = ", ".join(
        f"count_if(month = {month}) / count(*)" for month in range(1, 13)
    )
    by_facility = stays.withColumn("month", F.month("startdate")).groupBy("facilityid")
    profiles = by_facility.agg(
        count("*").alias("reservations"),
        F.expr(f"array({monthly_shares})").alias("profile"),
    )
    return profiles.selectExpr(
        "*",
        "int(array_position(profile, array_max(profile))) AS peak_month",
        "array_max(profile) AS peak_share",
    )


def with_season_type(profiles: DataFrame, num_types: int, seed: int) -> DataFrame:
    return kmeans.learn(profiles, col("profile"), num_types, seed, "season_type")


def mean_profiles(labelled_profiles: DataFrame) -> DataFrame:
    means = array(*(avg(col("profile")[month]) for month in range(12)))
    return labelled_profiles.groupBy("season_type").agg(
        count("*").alias("facilities"), means.alias("profile")
    )


def build_drive_dataset(routes: DataFrame) -> DataFrame:
    """Return routed trips with their centroids, straight-line distance and holdout flag."""
    return routes.select(
        "trip_id",
        "agg_cost",
        *(rint(name).alias(name) for name in CENTROID_COLUMNS),
        geometry.distance(*CENTROID_COLUMNS).alias("straight_m"),
        F.expr(f"(zip_k_clusters + facil_k_clusters) % {HOLD_OUT_EVERY} = 0").alias(
            "held_out"
        ),
    )


def fit_drive_model(train_df: DataFrame, seed: int) -> PipelineModel:
    """Fit a random forest predicting pace (hours per 1000 straight-line km) from trip centroids.

    Distance explains most of the drive time, so the model only has to learn where travel is slow.
    Training is deterministic: rows are partitioned and sorted by trip id, and rounding coordinates
    to whole metres and paces to binary fractions makes sums independent of order.
    """
    features_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[*CENTROID_COLUMNS, *_FEATURE_EXPRESSIONS], outputCol="features"
        ),
        RandomForestRegressor(
            labelCol="pace",
            numTrees=16,
            maxDepth=8,
            featureSubsetStrategy="0.5",
            seed=seed,
        ),
    ]
    pace_expr = f"1e6 * agg_cost / (straight_m + {_ACCESS_M})"
    labelled = train_df.selectExpr("*", f"rint(1024 * {pace_expr}) / 1024 AS pace")
    partitioned = labelled.repartition(
        TRAINING_PARTITIONS, "trip_id"
    ).sortWithinPartitions("trip_id")
    return Pipeline(stages=stages).fit(partitioned)


def with_predicted_hours(trips: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted_hours` to trips, which must include `CENTROID_COLUMNS`."""
    hours_expr = f"prediction * (reach + {_ACCESS_M}) / 1e6 AS predicted_hours"
    return model.transform(trips).selectExpr(*trips.columns, hours_expr)


def prediction_errors(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        "count(*) AS held_out_trips",
        "avg(abs(predicted_hours - agg_cost)) AS model_mean_abs_error",
        "avg(abs(baseline_hours - agg_cost)) AS baseline_mean_abs_error",
    )
