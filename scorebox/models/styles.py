"""Batter scoring profiles, similarity search and style clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from scorebox.functions import scoring
from scorebox.operators.neighbours import nearest_neighbours
from scorebox.sources.scratch import materialize

MIN_BALLS = 60

# Maps each share column to the `runs_batter` values it counts.
RUN_SHARES = {
    "dot_share": (0,),
    "single_share": (1,),
    "two_share": (2,),
    "four_share": (4,),
    "six_share": (6,),
    "boundary_share": (4, 6),
}
SIMILARITY_FEATURES = [
    "dot_share",
    "single_share",
    "two_share",
    "four_share",
    "six_share",
]
STYLE_FEATURES = ["dot_share", "single_share", "boundary_share"]


def build_scoring_profiles(
    deliveries: DataFrame, matches: DataFrame, min_balls: int = MIN_BALLS
) -> DataFrame:
    """Compute `balls` and `RUN_SHARES` for batters who faced at least `min_balls` in `matches`."""
    counts = (
        count_if(col("runs_batter").isin(*runs)).alias(name)
        for name, runs in RUN_SHARES.items()
    )
    shares = ((F.sum(name) / F.sum("balls")).alias(name) for name in RUN_SHARES)
    return (
        deliveries.dropna(subset=["batter", "runs_batter"])
        .filter(scoring.is_ball_faced())
        .groupBy("match_id", col("batter").alias("player_name"))
        .agg(count("*").alias("balls"), *counts)
        .join(matches, "match_id", "left_semi")
        .groupBy("player_name")
        .agg(F.sum("balls").alias("balls"), *shares)
        .filter(col("balls") >= min_balls)
    )


def find_similar_batters(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each batter's exact `k` nearest neighbours by scoring profile."""
    return nearest_neighbours(profiles, "player_name", SIMILARITY_FEATURES, k)


def cluster_batting_styles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each batter a 0-based `style` using k-means on the unscaled `STYLE_FEATURES`."""
    batters = materialize(
        profiles.select("player_name", "balls", *STYLE_FEATURES), "profiles"
    )
    # Spark's k-means fails if there are fewer distinct points than clusters.
    num_clusters = batters.select(STYLE_FEATURES).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return batters.withColumn("style", lit(0))
    features_df = VectorAssembler(
        inputCols=STYLE_FEATURES, outputCol="features"
    ).transform(batters)
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="style").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def style_centres(clustered: DataFrame) -> DataFrame:
    """Compute the size and centroid of each cluster from `cluster_batting_styles`."""
    return clustered.groupBy("style").agg(
        count("*").alias("batters"), *(avg(name).alias(name) for name in STYLE_FEATURES)
    )
