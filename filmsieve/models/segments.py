"""Segment films by release year, rating score and popularity."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmsieve.workspace import materialize

FILM_COLUMNS = ("movie_id", "year", "rating_score", "rating_count")

_AXES = ("age", "merit", "reach")
# Grid cell width in standard deviations, much smaller than any cluster.
_CELL_WIDTH = 0.1

Point = Sequence[float]


def cluster_films(valid_df: DataFrame, k: int = 8, seed: int = 1) -> DataFrame:
    """Assign each film a 0-based ``segment`` by k-means on standardised year, score and log votes.

    Films are first aggregated into a fine grid whose size does not grow with the catalogue, and
    k-means runs on the weighted cells. All ``k`` segments are used given enough distinct points.
    """
    points_df = _standardise_features(
        materialize(valid_df.select(*FILM_COLUMNS), "films")
    )
    cell_coords = [F.floor(F.col(axis) / _CELL_WIDTH) for axis in _AXES]
    cells_df = materialize(
        points_df.groupBy(*cell_coords)
        .agg(
            F.array(*map(F.avg, _AXES)).alias("features"), F.count("*").alias("weight")
        )
        .select("features", "weight"),
        "cells",
    )
    centres = [cell["features"] for cell in cells_df.take(k + 1)]
    if len(centres) > k:
        # Unlike the default, random initialisation always yields k centres, which MLlib relies on.
        k_means = KMeans(
            k=k, seed=seed, initMode="random", weightCol="weight", maxIter=100, tol=0.01
        )
        model = k_means.fit(
            cells_df.withColumn("features", array_to_vector(F.col("features")))
        )
        centres = [centre.tolist() for centre in model.clusterCenters()]
    centres = (
        _reseed_empty_clusters(points_df, centres, k) if centres else [(0.0, 0.0, 0.0)]
    )
    return points_df.select(
        *FILM_COLUMNS, _nearest_centre(centres)["segment"].alias("segment")
    )


def _standardise_features(films_df: DataFrame) -> DataFrame:
    """Add the three features as z-scores. Constant features and null values become 0."""
    features = [F.col("year"), F.col("rating_score"), F.log("rating_count")]
    stats = films_df.agg(
        *[
            F.struct(F.avg(c), F.when(F.min(c) < F.max(c), F.stddev_samp(c)))
            for c in features
        ]
    ).first()
    return films_df.withColumns(
        {
            axis: (
                F.coalesce((feature - mean) / stddev, F.lit(0.0))
                if stddev
                else F.lit(0.0)
            )
            for axis, feature, (mean, stddev) in zip(
                _AXES, features, stats, strict=True
            )
        }
    )


def _nearest_centre(centres: Sequence[Point]) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and index (``segment``)."""

    def distance_sql(index: int, centre: Point) -> str:
        squares = [
            f"pow({axis} - ({x!r}D), 2)" for axis, x in zip(_AXES, centre, strict=True)
        ]
        return f"named_struct('distance', {' + '.join(squares)}, 'segment', {index})"

    return F.array_min(
        F.array(*[F.expr(distance_sql(*pair)) for pair in enumerate(centres)])
    )


def _reseed_empty_clusters(
    points_df: DataFrame, centres: list[Point], k: int
) -> list[Point]:
    """Drop empty clusters and add the farthest points as new centres, up to ``k`` in total."""
    while True:
        assigned_df = points_df.withColumn("nearest", _nearest_centre(centres))
        outlier = F.max(F.struct("nearest.distance", *_AXES))
        cluster_outliers = sorted(
            assigned_df.groupBy("nearest.segment").agg(outlier).collect()
        )
        centres = [centres[segment] for segment, _ in cluster_outliers]
        distance, *farthest_point = max(candidate for _, candidate in cluster_outliers)
        if len(centres) == k or distance == 0:
            return centres
        centres.append(farthest_point)
