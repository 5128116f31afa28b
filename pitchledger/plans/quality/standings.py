"""Data quality checks for archived standings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline_outer,
    lit,
    struct,
    when,
)

from pitchledger.config import (
    LEAGUE_SEASON_KEY,
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    TEAM_SEASON_KEY,
)
from pitchledger.functions.names import comparable_name
from pitchledger.functions.predicates import all_not_null
from pitchledger.operators.joins import join_dimension
from pitchledger.plans.archive import identified_standings, polled_standings, team_games
from pitchledger.sources.workspace import checkpoint

# Row-level validation rules. Each condition evaluates to null if any of its columns is null.
ROW_RULES = {
    "played": "played = wins + draws + losses",
    "points": f"points = {POINTS_FOR_WIN} * wins + {POINTS_FOR_DRAW} * draws",
    "goals_diff": "goals_diff = goals_for - goals_against",
    "venue_split": """abs(home_wins + away_wins - wins) + abs(home_draws + away_draws - draws)
        + abs(home_losses + away_losses - losses) = 0""",
    "form": """if(form is null or played is null, null,
        length(form) = least(played, 5) and form not rlike '[^WDL]')""",
}


def count_rule_violations(standing_rows: DataFrame) -> DataFrame:
    """Count the checked and failed rows per league for each rule in ``ROW_RULES``."""
    # Cast to decimal so that extreme values fail a rule instead of overflowing.
    bigint_columns = (
        name
        for name, dtype in standing_rows.dtypes
        if dtype == "bigint" and name != "row_id"
    )
    widened = standing_rows.withColumns(
        {c: expr(f"{c}::decimal(19,0)") for c in bigint_columns}
    )
    rule_results = widened.select(
        "row_id",
        "league_id",
        *(expr(condition).alias(rule) for rule, condition in ROW_RULES.items()),
    ).distinct()
    rule_counts = (
        struct(
            lit(rule).alias("rule"),
            count(rule).alias("checked"),
            count_if(~col(rule)).alias("failed"),
        )
        for rule in ROW_RULES
    )
    per_league = rule_results.groupBy("league_id").agg(
        array(*rule_counts).alias("tallies")
    )
    return per_league.select("league_id", inline_outer("tallies"))


def find_unbalanced_snapshots(standing_rows: DataFrame) -> DataFrame:
    """Find snapshots with missing teams, or with unbalanced win/loss or goal totals."""
    snapshot_totals = checkpoint(
        polled_standings(standing_rows)
        .groupBy(*LEAGUE_SEASON_KEY, "snapshot_at")
        .agg(
            count("*").alias("teams"),
            expr("sum(coalesce(wins, 0) - coalesce(losses, 0)) as win_gap"),
            expr(
                "sum(coalesce(goals_for, 0) - coalesce(goals_against, 0)) as goal_gap"
            ),
        )
    )
    league_sizes = snapshot_totals.groupBy(*LEAGUE_SEASON_KEY).agg(
        F.max("teams").alias("expected_teams")
    )
    return (
        join_dimension(snapshot_totals, league_sizes, LEAGUE_SEASON_KEY)
        .filter("win_gap != 0 or goal_gap != 0 or teams < expected_teams")
        .select(
            *LEAGUE_SEASON_KEY,
            "snapshot_at",
            "teams",
            "expected_teams",
            "win_gap",
            "goal_gap",
        )
    )


def find_teams_behind_latest_update(standing_rows: DataFrame) -> DataFrame:
    """Find teams that have no row at their league season's latest update time."""
    team_updates = (
        identified_standings(standing_rows)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.max("updated_at").alias("team_update"))
    )
    league_update = F.max("team_update").over(Window.partitionBy(*LEAGUE_SEASON_KEY))
    return team_updates.select(
        *TEAM_SEASON_KEY, league_update.alias("league_update"), "team_update"
    ).filter("not team_update <=> league_update")


def reconcile_with_results(
    current_standings: DataFrame, results: DataFrame
) -> DataFrame:
    """Reconcile each standing with the team's results that kicked off before its snapshot."""
    reported_totals = checkpoint(
        current_standings.selectExpr(
            *TEAM_SEASON_KEY,
            "snapshot_at",
            "played as reported_played",
            "points as reported_points",
        )
    )
    computed_totals = (
        join_dimension(team_games(results), reported_totals, TEAM_SEASON_KEY, "inner")
        .filter("fixture_date < snapshot_at")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("counted_played"), F.sum("points").alias("counted_points")
        )
    )
    status = (
        when(~all_not_null("reported_played", "reported_points"), "unknown")
        .when(expr("reported_played != counted_played"), "games_differ")
        .when(expr("reported_points != counted_points"), "points_differ")
        .otherwise("agrees")
    )
    return (
        reported_totals.join(computed_totals, list(TEAM_SEASON_KEY), "left")
        .fillna(0, ["counted_played", "counted_points"])
        .select(
            *TEAM_SEASON_KEY,
            "reported_played",
            "counted_played",
            "reported_points",
            "counted_points",
            status.alias("verdict"),
        )
    )


def recover_team_ids(standing_rows: DataFrame) -> DataFrame:
    """Look up missing team ids by normalized team name within the same league season.

    An id is recovered only if there is exactly one candidate.
    """
    name_key = [*LEAGUE_SEASON_KEY, "team_name"]
    team_names = checkpoint(
        standing_rows.filter(all_not_null(*name_key))
        .select(*name_key, "team_id")
        .distinct()
        .withColumn("name", comparable_name("team_name"))
    )
    candidates = team_names.groupBy(*LEAGUE_SEASON_KEY, "name").agg(
        count_distinct("team_id").alias("candidates"),
        F.min("team_id").alias("candidate"),
    )
    id_lookup = team_names.filter("team_id is null").join(
        candidates, [*LEAGUE_SEASON_KEY, "name"]
    )
    missing_id_rows = (
        standing_rows.filter("team_id is null").select("row_id", *name_key).distinct()
    )
    return join_dimension(missing_id_rows, id_lookup, name_key).selectExpr(
        "row_id",
        "coalesce(candidates, 0) as candidates",
        "if(candidates = 1, candidate, null) as recovered_team_id",
    )
