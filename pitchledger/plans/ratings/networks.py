"""Team networks: connected components of the match graph, within which ratings are comparable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pitchledger.operators.graph import connected_components
from pitchledger.operators.joins import join_dimension


def assign_network_ids(
    matches: DataFrame, src_col: str = "home_team_id", dst_col: str = "away_team_id"
) -> DataFrame:
    """Map each ``team_id`` to its ``network_id``, the smallest team id in its network."""
    components = connected_components(matches, src_col, dst_col)
    return components.selectExpr("node as team_id", "component as network_id")


def with_network_sizes(networks: DataFrame) -> DataFrame:
    """Add a ``network_size`` column with the number of teams in each team's network."""
    sizes = networks.groupBy("network_id").agg(count("*").alias("network_size"))
    return join_dimension(networks, sizes, ["network_id"], "inner")
