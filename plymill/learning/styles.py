"""Cluster games into playing styles by the share of plies made by each of the six piece types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plymill.analytics.archive import with_plies
from plymill.functions import notation
from plymill.schemas import PIECES
from plymill.sources.files import Folder
from plymill.sources.scratch import materialize
from plymill.sources.tables import save

STYLES = 8
MIN_PLIES = 20


def cluster_styles(
    raw_games: DataFrame, folder: Folder, num_clusters: int = STYLES, seed: int = 0
) -> DataFrame:
    """Return the piece ``shares`` and k-means ``cluster`` of each game with at least ``MIN_PLIES`` plies.

    The centroid and size of each cluster are saved to ``folder``.
    """
    games = materialize(piece_shares(raw_games))
    # k-means needs at least two distinct points.
    if not games.agg(F.min("shares") != F.max("shares")).first()[0]:
        clustered = games.withColumn("cluster", F.lit(0))
    else:
        points = games.withColumn("features", array_to_vector("shares"))
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=5e-4, predictionCol="cluster"
        )
        clustered = kmeans.fit(points).transform(points).drop("features")
    centroid = F.array(*(F.avg(F.col("shares")[i]) for i in range(len(PIECES))))
    save(
        clustered.groupBy("cluster").agg(
            centroid.alias("mean"), F.count("*").alias("games")
        ),
        folder / "clusters",
    )
    return clustered


def piece_shares(raw_games: DataFrame) -> DataFrame:
    """Return the fraction of each game's plies made by king, queen, rook, bishop, knight and pawn."""
    games = with_plies(raw_games, at_least=MIN_PLIES).select(
        "src_row", F.transform("plies", notation.piece).alias("movers")
    )
    ply_count = F.size("movers")
    shares = [
        (ply_count - F.size(F.array_remove("movers", F.lit(piece).cast("tinyint"))))
        / ply_count
        for piece in PIECES
    ]
    return games.select("src_row", F.array(*shares).alias("shares"))
