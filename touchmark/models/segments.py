"""Cluster users by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.functions.dates import day
from touchmark.functions.measures import sums
from touchmark.functions.traffic import USER_KEY, is_user_action
from touchmark.models.fitting import latest_fit, log_scale, store_fit
from touchmark.session import checkpoint, resolve_output_dir
from touchmark.sources.schemas import to_output_types
from touchmark.sources.tables import Source, read_conversions

_FEATURE_COLUMNS = ("active_days", "idle_days", "revenues")

# About 1 in 40 k-means runs converges to a poor local optimum, so train with multiple seeds and keep the best model.
_SEEDS = (0, 1)


def _build_user_features(conversions: DataFrame) -> DataFrame:
    """Build each user's RFM features and the log-scaled feature vector ``traits``."""
    user_activity = checkpoint(
        conversions.filter(is_user_action())
        .groupBy(USER_KEY, day("log_created").alias("date"))
        .agg(*sums(revenues="revenues_usd"))
        .groupBy(USER_KEY)
        .agg(
            F.count("*").alias("active_days"),
            F.max("date").alias("last_day"),
            F.greatest(F.sum("revenues"), F.lit(0)).alias("revenues"),
        )
    )
    [latest_date] = user_activity.agg(F.max("last_day")).first()
    users = user_activity.withColumn(
        "idle_days", F.datediff(F.lit(latest_date), "last_day")
    )
    return users.withColumn(
        "traits",
        array_to_vector(
            F.array(*(log_scale(F.col(name)) for name in _FEATURE_COLUMNS))
        ),
    )


def _fit(users: DataFrame, num_segments: int) -> PipelineModel:
    # MLlib's k-means requires k >= 2 and at least k distinct points.
    num_distinct = users.select(*_FEATURE_COLUMNS).distinct().count()
    if num_distinct < 2:
        dummy_vector = array_to_vector(
            F.array_repeat(-1.0 - F.col("id"), len(_FEATURE_COLUMNS))
        )
        users = users.select("traits").union(
            users.sparkSession.range(2 - num_distinct).select(dummy_vector)
        )
    num_segments = max(min(num_segments, num_distinct), 2)
    scaler_model = StandardScaler(
        inputCol="traits", outputCol="features", withMean=True
    ).fit(users)
    kmeans = KMeans(
        k=num_segments,
        initSteps=num_segments,
        maxIter=100,
        tol=0.005,
        predictionCol="segment",
    )
    models = [
        kmeans.setSeed(seed).fit(scaler_model.transform(users)) for seed in _SEEDS
    ]
    return PipelineModel(
        [scaler_model, min(models, key=lambda model: model.summary.trainingCost)]
    )


def user_segments(
    spark: SparkSession,
    source: Source,
    segments: int = 5,
    output: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Assign each user to a segment based on active days, days since last activity and revenue.

    Features are log-scaled, standardised and clustered with k-means. The saved model is an MLlib pipeline containing
    the scaler and the centroids. Users with identical features share a segment, so some segments are empty if there
    are fewer distinct feature vectors than ``segments``.
    """
    if segments < 2:
        raise ValueError(f"segments must be at least 2, got {segments}")
    users = _build_user_features(read_conversions(spark, source))
    model_path = resolve_output_dir(spark, output, "segment_model")
    if train:
        store_fit(_fit(users, segments), model_path)
    return to_output_types(
        PipelineModel.load(latest_fit(model_path)).transform(users),
        USER_KEY,
        *_FEATURE_COLUMNS,
        "segment",
    )
