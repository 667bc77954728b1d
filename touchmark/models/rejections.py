"""Predict which installs will be rejected."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchmark.defaults import HOLDOUT_START
from touchmark.functions.dates import midnight
from touchmark.functions.measures import or_default, sums
from touchmark.functions.traffic import has_type, all_not_null, is_production
from touchmark.models.fitting import latest_fit, repeatable, store_fit, with_prior
from touchmark.operators.filters import deduplicate_conversions
from touchmark.params import parse_date
from touchmark.session import checkpoint, resolve_output_dir
from touchmark.sources.tables import Source, read_conversions

# Categorical features describing an install's source and device.
_FEATURE_COLUMNS = (
    "install_publisher_id",
    "install_ad_network_id",
    "site_id",
    "device_type",
    "device_carrier",
    "country_code",
)

# Feature hashing needs no vocabulary and handles unseen values; the bucket count bounds the model's size.
_NUM_HASH_FEATURES = 1 << 14

# L2 penalty on the summed loss. It shrinks rare categories toward the average and matters less as training data grows.
_REGULARIZATION_STRENGTH = 3.0


def _with_features(installs: DataFrame) -> DataFrame:
    """Add the hashed ``features`` vector. Nulls get their own category, since fraudulent installs often have them."""
    categorical_columns = {
        name: or_default(F.col(name).cast("string"), "(missing)")
        for name in _FEATURE_COLUMNS
    }
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return hasher.transform(installs.withColumns(categorical_columns))


def _train(installs: DataFrame, model_path: str) -> None:
    """Train and save the rejection model.

    Installs with identical features and label are aggregated into one weighted example, so the cost of each optimiser
    iteration does not grow with the size of the log.
    """
    examples = with_prior(
        installs.withColumn("label", F.col("rejected").cast("double"))
    )
    training_df = checkpoint(
        examples.groupBy(*_FEATURE_COLUMNS, "label").agg(*sums("weight"))
    )
    [total_weight] = training_df.agg(F.sum("weight")).first()
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION_STRENGTH / total_weight,
        standardization=False,
        maxIter=100,
        tol=1e-4,
    )
    store_fit(estimator.fit(_with_features(training_df)), model_path)


def rejected_install_scoring(
    spark: SparkSession,
    source: Source,
    holdout_start: date | str = HOLDOUT_START,
    output: str | None = None,
    train: bool = True,
) -> DataFrame:
    """Predict each install's probability of rejection from its source and device.

    A logistic regression is trained on approved and rejected installs from before ``holdout_start``. Newer and pending
    installs are ``held_out``; ``rejected`` is null for pending ones.
    """
    status = F.col("log_status")
    has_label = status.isin("approved", "rejected")
    is_held_out = ~has_label | (
        F.col("log_created") >= midnight(parse_date(holdout_start))
    )
    raw_installs = read_conversions(spark, source).filter(
        is_production()
        & has_type("install")
        & all_not_null("log_created")
        & (has_label | (status == "pending"))
    )
    is_rejected = F.when(has_label, status == "rejected")
    installs = checkpoint(
        deduplicate_conversions(
            raw_installs,
            is_held_out.alias("held_out"),
            is_rejected.alias("rejected"),
            *_FEATURE_COLUMNS,
        )
    )
    model_path = resolve_output_dir(spark, output, "rejection_model")
    if train:
        _train(installs.filter(~F.col("held_out")), model_path)
    predictions = LogisticRegressionModel.load(latest_fit(model_path)).transform(
        _with_features(installs)
    )
    score = repeatable(vector_to_array(F.col("probability"))[1])
    return predictions.select("log_id", "held_out", "rejected", score.alias("score"))
