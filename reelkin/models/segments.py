"""Clustering users by the genres that they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.functions.numbers import array_sum
from reelkin.operators.joins import lookup_join
from reelkin.operators.ranking import with_global_rank
from reelkin.storage.scratch import materialize, materialize_with_metrics

# k-means stops once no centre moves further than this share of the profiles' spread.
TOLERANCE = 0.01
SEED = 7


def build_genre_profiles(genre_rows: DataFrame) -> DataFrame:
    """Each genre's share of each user's rows, as the map ``profile`` and the vector ``features``.

    The vector is sparse, and has an axis for every genre that occurs.
    """
    counts = materialize(genre_rows.groupBy("user_id", "genre").count())
    axes, genres = materialize_with_metrics(
        with_global_rank(counts.select("genre").distinct(), ["genre"]),
        size=F.count("*"),
    )
    entry = F.struct((F.col("rank") - 1).cast("int").alias("axis"), "genre", "count")
    shares = F.transform("entries.count", lambda count: count / F.col("total"))
    return (
        lookup_join(counts, axes, "genre")
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.sum("count").alias("total"),
        )
        .select(
            "user_id",
            F.map_from_arrays("entries.genre", shares).alias("profile"),
            _sparse_vector(genres["size"], F.col("entries.axis"), shares).alias(
                "features"
            ),
        )
    )


def segment_users(profiles: DataFrame, segments: int) -> tuple[DataFrame, DataFrame]:
    """Cluster profiles with k-means.

    Returns each user's ``segment`` and squared ``distance`` from its mean profile, and each
    segment's ``size`` and ``mean_profile``.
    """
    assigned = _run_kmeans(materialize(profiles), segments)
    sizes = assigned.groupBy("segment").agg(F.count("*").alias("size"))
    mean = F.col("total") / F.col("size")
    means = materialize(
        assigned.select("segment", F.explode("profile").alias("genre", "share"))
        .groupBy("segment", "genre")
        .agg(F.sum("share").alias("total"))
        .join(F.broadcast(sizes), "segment")
        .groupBy("segment", "size")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("genre", mean))).alias(
                "mean_profile"
            ),
            F.sum(mean * mean).alias("norm"),
        )
    )

    # |profile - mean|² is |mean|² plus share × (share - 2 × mean) for each of the user's genres.
    def excess(entry: Column) -> Column:
        return entry["value"] * (
            entry["value"] - 2 * F.col("mean_profile")[entry["key"]]
        )

    distance = F.greatest(
        F.col("norm") + array_sum(F.map_entries("profile"), excess), F.lit(0.0)
    )
    users = lookup_join(assigned, means, "segment")
    return users.select("user_id", "segment", distance.alias("distance")), means.drop(
        "norm"
    )


def _run_kmeans(profiles: DataFrame, segments: int) -> DataFrame:
    users = profiles.count()
    if not users:
        return profiles.withColumn("segment", F.lit(0))
    share = F.col("value")
    variances = (
        profiles.select(F.explode("profile"))
        .groupBy("key")
        .agg(
            (F.sum(share * share) / users - F.pow(F.sum(share) / users, 2)).alias(
                "variance"
            )
        )
    )
    spread = max(variances.agg(F.sum("variance")).first()[0], 0) ** 0.5
    k_means = KMeans(
        k=segments, seed=SEED, tol=TOLERANCE * spread, predictionCol="segment"
    )
    return materialize(k_means.fit(profiles).transform(profiles).drop("features"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """An MLlib vector. No function builds a sparse one, but it can be parsed from its fields."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*(column.alias(name) for name, column in fields.items()))
    schema = StructType().add("vector", VectorUDT())
    return F.from_json(F.to_json(F.struct(vector.alias("vector"))), schema)["vector"]
