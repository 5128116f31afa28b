-- The true counts that approx_monthly_coverage estimates.
SELECT CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
    year, month, count(*) // 2 AS row_count,
    count(DISTINCT fixture_id) AS fixtures, count(DISTINCT team_id) AS teams
FROM (
    SELECT year(timezone('UTC', snapshot_at)) AS year, month(timezone('UTC', snapshot_at)) AS month,
        fixture_id, unnest([home_team_id, away_team_id]) AS team_id
    FROM fixture_rows
)
GROUP BY ROLLUP (year, month) HAVING count(*) > 0
