-- uses: current_standings
SELECT league_id, season, team_id, len(letters) AS games,
    3 * len([c FOR c IN letters IF c = 'W']) + len([c FOR c IN letters IF c = 'D']) AS form_points,
    coalesce(list_position([c = letters[1] FOR c IN letters], false) - 1, games) AS current_run,
    rank() OVER (PARTITION BY league_id, season ORDER BY form_points DESC) AS form_rank,
    rank - form_rank AS places_gained
FROM (
    SELECT *, [c FOR c IN string_split(upper(coalesce(form, '')), '') IF c IN ('W', 'D', 'L')]
        AS letters
    FROM current_standings
)
