"""Data quality jobs that read from the source catalog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pitchledger.plans.archive import read_current_standings, read_results
from pitchledger.plans.quality import anomalies, delivery, fixtures, standings
from pitchledger.sources.catalog import FIXTURE_ROWS, INCOMING_STANDINGS, STANDING_ROWS


def standings_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count internally inconsistent standings rows per league and rule.

    The rules cover games played, points, goal difference, the home/away split and the form string.
    A rule skips rows where any of its inputs is null. Points deductions count as failures.
    """
    return standings.count_rule_violations(STANDING_ROWS.read(spark, data_dir))


def unbalanced_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find standings snapshots with missing teams or unbalanced totals.

    In a complete table, total wins equal total losses and goals scored equal goals conceded. A
    snapshot is also reported if it has fewer teams than the largest snapshot of its league season.
    """
    return standings.find_unbalanced_snapshots(STANDING_ROWS.read(spark, data_dir))


def teams_behind_latest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams that a mart filtered to the latest update would silently drop.

    Returns one row per league season and team, with the latest update time of each.
    """
    return standings.find_teams_behind_latest_update(
        STANDING_ROWS.read(spark, data_dir)
    )


def standings_vs_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's reported games and points with those derived from its results.

    Returns one row per current standing, counting the results that kicked off before its snapshot.
    ``games_differ`` suggests missing or awarded matches, and ``points_differ`` suggests deductions
    or incorrect scores.
    """
    return standings.reconcile_with_results(
        read_current_standings(spark, data_dir), read_results(spark, data_dir)
    )


def recover_missing_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a team id for each standings row that lacks one, by matching on team name.

    Names are matched within the league season after normalizing case, padding and Unicode form. An
    id is suggested only if the name maps to exactly one.
    """
    return standings.recover_team_ids(STANDING_ROWS.read(spark, data_dir))


def duplicate_prediction_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fixtures fail the prediction mart's uniqueness test, and why.

    The mart has one row per distinct version of an unplayed fixture. ``versions`` counts them, and
    three flags indicate whether the date, the teams or the names differ.
    """
    return fixtures.find_duplicate_mart_fixtures(FIXTURE_ROWS.read(spark, data_dir))


def stale_unplayed_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished or overdue fixtures that are still in the prediction mart.

    Any snapshot, however old, can add a fixture to the mart. ``reason`` is ``finished`` if that is
    its latest status, or ``overdue`` if it is still pending a week after kick-off.
    """
    return fixtures.find_stale_fixtures(FIXTURE_ROWS.read(spark, data_dir))


def teams_without_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List teams that are predicted without stats because they have no standings.

    The formula defaults all their stats to 0, which makes them look weak rather than unknown.
    ``unplayed_fixtures`` counts the affected fixtures.
    """
    return fixtures.find_teams_without_standings(
        FIXTURE_ROWS.read(spark, data_dir), STANDING_ROWS.read(spark, data_dir)
    )


def score_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full-time scores that were later corrected, and flag whether the outcome changed.

    Returns one row per match, with its first and last score and the time of the last change.
    Anything settled on the first score should be reviewed.
    """
    return fixtures.find_corrected_scores(FIXTURE_ROWS.read(spark, data_dir))


def league_freshness(
    spark: SparkSession, data_dir: str, stale_hours: int = 24
) -> DataFrame:
    """Report each league's latest snapshot times and flag leagues that missed the daily schedule.

    ``hours_behind`` is relative to the latest snapshot of any league rather than wall-clock time,
    so the report stays meaningful on an old copy of the archive.
    """
    return delivery.compute_freshness(
        STANDING_ROWS.read(spark, data_dir),
        FIXTURE_ROWS.read(spark, data_dir),
        stale_hours,
    )


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many fixtures and teams the snapshots cover per month, per year and overall.

    Row counts are exact. Distinct counts use HyperLogLog sketches with an error of about 1%, which
    avoids shuffling every fixture id three times.
    """
    return delivery.compute_monthly_coverage(FIXTURE_ROWS.read(spark, data_dir))


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case snapshot-to-load delay, to decide how long to wait for data.

    Returns one row per dataset and month, in whole seconds. The count and the maximum are exact.
    """
    return delivery.compute_load_delay_quantiles(
        FIXTURE_ROWS.read(spark, data_dir), STANDING_ROWS.read(spark, data_dir)
    )


def snapshot_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Compute a league-relative anomaly score for each standings snapshot at or after ``since``.

    Baselines are fitted on the snapshots before ``since``. ``score`` is in standard deviations,
    ``reason`` names the metric that produced it, and ``suspicious`` flags the snapshots to exclude
    from the marts.
    """
    metrics = anomalies.compute_snapshot_metrics(
        STANDING_ROWS.read(spark, data_dir), read_results(spark, data_dir)
    )
    return anomalies.score_snapshots(metrics, since).drop("is_archived")


def screen_incoming_standings(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Compute anomaly scores for the raw, unvalidated snapshots in ``incoming_standings``.

    The output schema matches ``snapshot_anomaly_scores``. Each snapshot is compared only with
    earlier archived data, so one corrupt snapshot does not cause a false positive on the next.
    """
    metrics = anomalies.compute_snapshot_metrics(
        STANDING_ROWS.read(spark, data_dir),
        read_results(spark, data_dir),
        INCOMING_STANDINGS.read(spark, data_dir),
    )
    return (
        anomalies.score_snapshots(metrics, since)
        .filter("not is_archived")
        .drop("is_archived")
    )
