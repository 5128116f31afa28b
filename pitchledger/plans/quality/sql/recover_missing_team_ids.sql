WITH named AS (
    SELECT row_id, league_id, season, team_id, trim(lower(nfc_normalize(team_name)), ' ') AS name
    FROM standing_rows
)
SELECT orphan.row_id, count(DISTINCT known.team_id) AS candidates,
    if(candidates = 1, min(known.team_id), NULL) AS recovered_team_id
FROM named orphan LEFT JOIN named known USING (league_id, season, name)
WHERE orphan.team_id IS NULL
GROUP BY orphan.row_id
