-- uses: polled_standings
SELECT league_id, season, snapshot_at, count(*) AS teams,
    max(count(*)) OVER (PARTITION BY league_id, season) AS expected_teams,
    (coalesce(sum(wins), 0) - coalesce(sum(losses), 0))::BIGINT AS win_gap,
    (coalesce(sum(goals_for), 0) - coalesce(sum(goals_against), 0))::BIGINT AS goal_gap
FROM polled_standings
GROUP BY league_id, season, snapshot_at
QUALIFY win_gap <> 0 OR goal_gap <> 0 OR teams < expected_teams
