SELECT fixture_id, snapshot_at AS changed_at, lag(snapshot_at) OVER polls AS previous_at,
    lag(fixture_date) OVER polls AS old_date, fixture_date AS new_date,
    lag(status_short) OVER polls AS old_status, status_short AS new_status,
    lag(home_goals) OVER polls AS old_home_goals, home_goals AS new_home_goals,
    lag(away_goals) OVER polls AS old_away_goals, away_goals AS new_away_goals
FROM (SELECT DISTINCT ON (fixture_id, snapshot_at) * FROM fixture_rows
      WHERE fixture_id IS NOT NULL ORDER BY row_id DESC)
WINDOW polls AS (PARTITION BY fixture_id ORDER BY snapshot_at)
QUALIFY previous_at IS NOT NULL AND (old_date, old_status, old_home_goals, old_away_goals)
    IS DISTINCT FROM (new_date, new_status, new_home_goals, new_away_goals)
