"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, datediff, expr, lit

from tillhouse.functions.money import coalesce_zero, total
from tillhouse.scratch import materialize

RFM_COLUMNS = ("recency_days", "order_count", "total_spending")


def segment_customers(
    customers: DataFrame,
    orders: DataFrame,
    business_date: date,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return the RFM metrics and a k-means ``segment`` for every customer who has ordered.

    The metrics are heavy-tailed, so they are log-transformed and standardised before clustering.
    Segments are numbered from 0 by ascending centroid spending to keep labels stable across runs.
    """
    rfm = materialize(
        orders.groupBy("customer_id")
        .agg(
            datediff(lit(business_date), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            coalesce_zero(total("total_amount")).alias("total_spending"),
        )
        .join(customers.select("customer_id"), "customer_id")
    )
    log_cols = {
        f"log_{name}": expr(f"log1p(greatest(double({name}), 0))")
        for name in RFM_COLUMNS
    }
    if rfm.select(*log_cols.values()).distinct().limit(2).count() < 2:
        return rfm.withColumn("segment", lit(0))

    assembled = VectorAssembler(inputCols=list(log_cols), outputCol="raw").transform(
        rfm.withColumns(log_cols)
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.02).fit(scaled)

    centroid_spending = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spending = sorted(
        range(len(centroid_spending)), key=centroid_spending.__getitem__
    )
    segment = (array_position(lit(clusters_by_spending), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(scaled).select(
        "customer_id", *RFM_COLUMNS, segment.alias("segment")
    )
