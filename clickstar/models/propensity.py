"""Predict add-to-cart propensity from the first second of a session."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.analytics.journeys import filter_timestamped_views
from clickstar.functions.numbers import sum_if
from clickstar.functions.urls import query_parameter
from clickstar.operators.sessions import to_time_slot, with_session_start
from clickstar.sources.literals import literal
from clickstar.sources.scratch import materialize

FEATURES = ("device_key", "referrer_key", "store_key", "collection", "utm_source")
_NUM_HASHED_FEATURES = 2**14
# Precision of the Gaussian prior on each weight. Regularises rare values, less so as data grows.
_PRIOR_PRECISION = 8.0


def session_openings(fact: DataFrame) -> DataFrame:
    """Return each session's first-second `FEATURES` and whether an add-to-cart event followed."""
    timestamp = F.col("time_stamp")
    views = filter_timestamped_views(fact).withColumn(
        "utm_source", F.lower(query_parameter(F.col("current_url"), "utm_source"))
    )
    time_slots = views.groupBy("ip_address", to_time_slot()).agg(
        F.min(timestamp).alias("first_stamp"),
        F.max(timestamp).alias("last_stamp"),
        F.min(F.struct(timestamp, *FEATURES)).alias("opening"),
        F.max(F.when(F.col("collection") == "cart_add", timestamp)).alias("last_added"),
    )
    added_to_cart = F.coalesce(
        F.max("last_added") > F.col("session_start"), F.lit(False)
    )
    return (
        with_session_start(time_slots, "ip_address")
        .groupBy("ip_address", "session_start")
        .agg(added_to_cart.alias("added_to_cart"), F.min("opening").alias("opening"))
        .withColumns({name: _to_category(F.col("opening")[name]) for name in FEATURES})
        .drop("opening")
    )


def predict_cart_adds(fact: DataFrame, train_before: int) -> DataFrame:
    """Predict add-to-cart probability for sessions from `train_before` (epoch seconds) onwards.

    Trains a logistic regression on hashed categorical features, using earlier sessions only.
    Sessions with identical features and label are aggregated into one weighted example, so the
    cost per iteration does not grow with traffic.
    """
    sessions = materialize(session_openings(fact), "session-openings")
    is_training = F.col("session_start") < train_before
    train_df = sessions.filter(is_training).groupBy(*FEATURES, "added_to_cart").count()
    label = F.col("added_to_cart")
    num_positive, num_negative = train_df.agg(
        sum_if(label, "count"), sum_if(~label, "count")
    ).first()

    holdout_df = sessions.filter(~is_training)
    if num_positive and num_negative:
        hasher = FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_PRECISION / (num_positive + num_negative),
            standardization=False,
            tol=1e-5,
        )
        model = estimator.fit(
            hasher.transform(train_df.withColumn("label", label.cast("double")))
        )
        holdout_df = hasher.transform(holdout_df)
        probability = _predict_probability(model, F.unwrap_udt("features"))
    else:
        probability = F.lit((num_positive + 1) / (num_positive + num_negative + 2))
    return holdout_df.select(
        "ip_address", "session_start", label, probability.alias("probability")
    )


def _predict_probability(model: LogisticRegressionModel, features: Column) -> Column:
    """Score a sparse feature vector with the model's weights.

    `model.transform` would serialise the training summary and the SparkSession it references,
    which fails in Spark 4.1 once the session has observed a metric.
    """
    weights = literal(model.coefficients.toArray().tolist(), "array<double>")
    terms = F.zip_with(
        features["indices"], features["values"], lambda i, value: weights[i] * value
    )
    return 1 / (
        1 + F.exp(-F.aggregate(terms, F.lit(model.intercept), lambda acc, x: acc + x))
    )


def _to_category(value: Column) -> Column:
    """Encode a value as a string. Null is its own category, as no referrer means a direct visit."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("null"))
