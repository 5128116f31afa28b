-- uses: latest_lines
SELECT team_id, row_id, league_id, season, team_name, rank, points, goals_diff, played, form,
    updated_at
FROM (SELECT unnest(line) FROM latest_lines)
