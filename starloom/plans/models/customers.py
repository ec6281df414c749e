"""Customer segmentation and repeat purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.reports.customers import compute_rfm_measures
from starloom.plans.star.facts import read_sales_lines
from starloom.scratch import checkpoint, observe_metrics
from starloom.session import estimate_partition_count

CUTOFF = date(2025, 7, 1)
HORIZON = timedelta(days=184)

SEGMENT_FEATURES = {
    name: f"log1p(greatest(double({name}), 0))"
    for name in ("recency_days", "orders", "revenue")
}
# Aggregates over a customer's purchase dates, where ``age`` is the number of days before the prediction date.
REPEAT_PURCHASE_FEATURES = (
    "ln(min(age))",
    "least(min(age) / 365, 10)",
    "ln(max(age))",
    "ln(count(*))",
    "log1p(count_if(age <= 365))",
)
# Floating-point summation order is nondeterministic, which affects the last digits of fitted values.
# Rounding them makes runs reproducible.
_ROUNDING_DIGITS = 8


def with_segments(rfm_df: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Add a k-means ``segment`` based on standardized log recency, orders and revenue; 0 has the lowest spend."""
    rfm_df, observation = observe_metrics(
        rfm_df,
        customers="count(*)",
        **{
            f"mean_{name}": f"round(avg({sql}), {_ROUNDING_DIGITS})"
            for name, sql in SEGMENT_FEATURES.items()
        },
        **{
            f"spread_{name}": f"round(stddev_pop({sql}), {_ROUNDING_DIGITS})"
            for name, sql in SEGMENT_FEATURES.items()
        },
    )
    rfm_df = checkpoint(rfm_df)
    stats = observation.get
    if not stats["customers"]:
        return rfm_df.withColumn("segment", F.lit(0))

    def standardize(name: str) -> Column:
        mean = stats[f"mean_{name}"]
        stddev = stats[f"spread_{name}"]
        return (
            (F.expr(SEGMENT_FEATURES[name]) - mean) / stddev if stddev else F.lit(0.0)
        )

    # Seeded initialization picks centroids by row position, so partitioning and row order must be deterministic.
    num_partitions = estimate_partition_count(rfm_df.sparkSession, stats["customers"])
    features_df = rfm_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    features_df = features_df.withColumn(
        "features", array_to_vector(F.array(*map(standardize, SEGMENT_FEATURES)))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)
    centroid_revenue = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(centroid_revenue)), key=centroid_revenue.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_revenue), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm_df.columns, segment.cast("int").alias("segment")
    )


def _build_features(purchase_dates: DataFrame, as_of: date) -> DataFrame:
    history_df = purchase_dates.selectExpr(
        "customer_id", f"datediff(DATE '{as_of}', order_date) AS age"
    ).filter("age > 0")
    return history_df.groupBy("customer_id").agg(
        F.expr(f"array({', '.join(REPEAT_PURCHASE_FEATURES)}) AS features")
    )


def _with_label(
    features_df: DataFrame, purchase_dates: DataFrame, as_of: date, horizon: timedelta
) -> DataFrame:
    repeat_buyers = purchase_dates.filter(
        f"order_date >= DATE '{as_of}' AND order_date < DATE '{as_of + horizon}'"
    )
    repeat_buyers = repeat_buyers.groupBy("customer_id").agg(
        F.lit(True).alias("returned")
    )
    return features_df.join(repeat_buyers, "customer_id", "left").fillna(
        False, ["returned"]
    )


def _fit_logistic_regression(labeled_df: DataFrame) -> Column:
    """Fit a logistic regression of ``returned`` on ``features`` and return the probability as a column expression."""
    labeled_df, observation = observe_metrics(
        labeled_df, all="count(*)", returned="count_if(returned)"
    )
    labeled_df = checkpoint(labeled_df)
    counts = observation.get
    if counts["returned"] in (0, counts["all"]):
        return F.lit((counts["returned"] + 1) / (counts["all"] + 2))
    training_df = labeled_df.select(
        array_to_vector("features").alias("features"),
        F.expr("double(returned) AS label"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=0.001).fit(
        training_df
    )
    terms = [
        f"{weight:.{_ROUNDING_DIGITS}f}D * features[{index}]"
        for index, weight in enumerate(model.coefficients)
    ]
    return F.expr(
        f"1 / (1 + exp(-({model.intercept:.{_ROUNDING_DIGITS}f}D + {' + '.join(terms)})))"
    )


def predict_repeat_purchases(
    lines: DataFrame, cutoff: date = CUTOFF, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return the purchase ``probability`` within ``horizon`` and the actual outcome for each buyer before ``cutoff``.

    To avoid leakage, the model is trained as of one horizon earlier, so all training labels precede the cutoff.
    """
    purchase_dates = checkpoint(
        lines.select("customer_id", "order_date").dropna().distinct()
    )
    training_cutoff = cutoff - horizon
    probability = _fit_logistic_regression(
        _with_label(
            _build_features(purchase_dates, training_cutoff),
            purchase_dates,
            training_cutoff,
            horizon,
        )
    )
    scoring_df = _with_label(
        _build_features(purchase_dates, cutoff), purchase_dates, cutoff, horizon
    )
    return scoring_df.select(
        "customer_id", "returned", probability.alias("probability")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return with_segments(compute_rfm_measures(read_sales_lines(spark, data_dir)))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's predicted probability of ordering again within six months, with the actual outcome."""
    return predict_repeat_purchases(read_sales_lines(spark, data_dir))
