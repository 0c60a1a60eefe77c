"""Grouping customers by recency, frequency and spend with k-means.

Features are log-scaled (so a few very large customers do not dominate) and
standardised with the population mean and deviation of all customers. Spark
MLlib's distributed k-means finds the clusters; a few extra Lloyd steps, each
one distributed assignment plus one grouped mean, then run until no customer
changes cluster, so the published clusters are an exact fixed point: every
centroid is the mean of its members and every customer sits with its nearest
centroid. Only the k centroids ever reach the driver.
"""

from __future__ import annotations

import posixpath

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("f_recency", "f_frequency", "f_monetary")


def rfm_features(metrics: DataFrame) -> DataFrame:
    """Standardised ln(1 + x) of recency days, orders and revenue per customer (0 where nothing varies)."""
    logged = metrics.select(
        "customer_id",
        F.log1p(F.col("recency_days").cast("double")).alias("_r"),
        F.log1p(F.col("n_orders").cast("double")).alias("_f"),
        F.log1p(F.col("revenue").cast("double")).alias("_m"),
    )
    stats = logged.select(
        F.struct(
            *[F.avg(c).alias(f"{c}_mean") for c in ("_r", "_f", "_m")],
            *[F.stddev_pop(c).alias(f"{c}_sd") for c in ("_r", "_f", "_m")],
        )
    ).scalar()

    def scaled(c: str) -> Column:
        sd = stats[f"{c}_sd"]
        return F.when(sd > 0, (F.col(c) - stats[f"{c}_mean"]) / sd).otherwise(F.lit(0.0))

    return logged.select(
        "customer_id", *[scaled(c).alias(name) for c, name in zip(("_r", "_f", "_m"), FEATURES)]
    )


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    best_index, best_dist = F.lit(0), None
    for i, centre in enumerate(centers):
        dist = sum((F.col(f) - F.lit(float(c))) ** 2 for f, c in zip(FEATURES, centre))
        if best_dist is None:
            best_dist = dist
            continue
        closer = dist < best_dist
        best_index = F.when(closer, F.lit(i)).otherwise(best_index)
        best_dist = F.when(closer, dist).otherwise(best_dist)
    return best_index


def _means(assigned: DataFrame, centers: list[list[float]]) -> list[list[float]]:
    """The mean of each cluster; an empty one moves to the customers farthest from their own centre."""
    rows = {r["cluster"]: [r[f] for f in FEATURES] for r in assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in FEATURES]).collect()}
    empty = [i for i in range(len(centers)) if i not in rows]
    if empty:
        own = F.element_at(F.array(*[F.array(*map(F.lit, c)) for c in centers]), F.col("cluster") + 1)
        far = sum((F.col(f) - own[i]) ** 2 for i, f in enumerate(FEATURES))
        spots = assigned.select(*FEATURES, far.alias("far")).filter("far > 0").distinct().orderBy(F.desc("far"), *FEATURES).limit(len(empty))
        rows.update(zip(empty, ([r[f] for f in FEATURES] for r in spots.collect())))
    return [rows.get(i, center) for i, center in enumerate(centers)]


def kmeans_segments(features: DataFrame, work_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster 0..k-1 for every customer, at a fixed point of Lloyd's algorithm.

    ``features`` is written once under ``work_dir`` so that every iteration
    reads the stored table instead of recomputing customer metrics.
    """
    spark = features.sparkSession
    stored_path = posixpath.join(work_dir, "features")
    features.write.mode("overwrite").parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    if stored.isEmpty():
        return stored.select("customer_id", F.lit(0).alias("cluster"), *FEATURES)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_v").transform(stored)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="_v").fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = stored.withColumn("cluster", _nearest(centers))
    while True:
        updated = _means(assigned, centers)
        if all(abs(a - b) <= 1e-12 for u, c in zip(updated, centers) for a, b in zip(u, c)):
            break
        centers = updated
        assigned = stored.withColumn("cluster", _nearest(centers))
    return assigned.select("customer_id", F.col("cluster").cast("int").alias("cluster"), *FEATURES)
