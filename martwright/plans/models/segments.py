"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    xxhash64,
)

from martwright.plans.reports.customers import compute_rfm_metrics

MEASURES = ["recency_days", "order_days", "spend"]


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's RFM metrics and segment, clustering on log-transformed, standardised metrics."""
    customers = compute_rfm_metrics(orders)
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in MEASURES
    ]
    distinct_count, means, stddevs = customers.agg(
        approx_count_distinct(xxhash64(*log_features)),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if distinct_count < 2:
        return customers.withColumn("segment", lit(0))
    scaled_features = (
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    )
    customer_features = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=min(num_segments, distinct_count),
        seed=seed,
        tol=0.005,
        maxIter=50,
        predictionCol="segment",
    ).fit(customer_features)
    return model.transform(customer_features).drop("features")
