"""Clustering of team seasons by playing style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from pitchledger.config import TEAM_SEASON_KEY
from pitchledger.functions.predicates import all_not_null
from pitchledger.sources.workspace import checkpoint

# Feature name -> season total that is divided by games played.
_STYLE_FEATURES = {
    "scored_per_game": "goals_for",
    "conceded_per_game": "goals_against",
    "draw_share": "draws",
}
_MIN_GAMES = 10


def cluster_styles(
    current_standings: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster team seasons with k-means on standardised style features."""
    feature_exprs = (
        f"{total} / played as {name}" for name, total in _STYLE_FEATURES.items()
    )
    teams = checkpoint(
        current_standings.filter(all_not_null(*_STYLE_FEATURES.values()))
        .filter(col("played") >= _MIN_GAMES)
        .selectExpr(*TEAM_SEASON_KEY, *feature_exprs)
    )
    has_variance = F.min(struct(*_STYLE_FEATURES)) != F.max(struct(*_STYLE_FEATURES))
    if not teams.select(has_variance).first()[0]:
        return teams.withColumn("cluster", lit(0).cast("bigint"))
    dataset = teams.withColumn("traits", array_to_vector(array(*_STYLE_FEATURES)))
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True).fit(
        dataset
    )
    scaled = scaler.transform(dataset)
    model = KMeans(k=num_clusters, seed=seed, maxIter=60, tol=1e-2).fit(scaled)
    return model.transform(scaled).selectExpr(
        *teams.columns, "bigint(prediction) as cluster"
    )
