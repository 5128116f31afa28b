-- uses: team_games
SELECT fixture_id, team_id, venue, count(*) OVER earlier AS games,
    coalesce(reverse(string_agg(letter, '') OVER earlier), '') AS form,
    coalesce(sum(points) OVER earlier, 0)::BIGINT AS points,
    coalesce(sum(goals_for) OVER earlier, 0)::BIGINT AS goals_for,
    coalesce(sum(goals_against) OVER earlier, 0)::BIGINT AS goals_against,
    day - max(day) OVER earlier AS rest_days
FROM (SELECT *, timezone('UTC', fixture_date)::DATE AS day,
          CASE points WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END AS letter FROM team_games)
WINDOW earlier AS (PARTITION BY team_id ORDER BY fixture_date, fixture_id
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
