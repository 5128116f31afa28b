-- uses: current_standings
SELECT country, season, team_id, sum(goals_for)::BIGINT AS goals, count(*) AS competitions,
    rank() OVER (PARTITION BY country, season ORDER BY goals DESC) AS place
FROM current_standings
WHERE country IS NOT NULL AND goals_for IS NOT NULL
GROUP BY country, season, team_id
QUALIFY place <= 3
