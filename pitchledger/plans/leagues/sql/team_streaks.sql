-- uses: team_games
SELECT team_id, length(story) AS games,
    list_max([length(run) FOR run IN regexp_split_to_array(story, '[DL]')]) AS longest_winning,
    list_max([length(run) FOR run IN regexp_split_to_array(story, 'L')]) AS longest_unbeaten,
    list_max([length(run) FOR run IN regexp_split_to_array(story, '[WD]')]) AS longest_losing,
    story[-1] AS current_outcome, games - length(rtrim(story, story[-1])) AS current_length
FROM (
    SELECT team_id, string_agg(CASE points WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END, ''
        ORDER BY fixture_date, fixture_id) AS story
    FROM team_games GROUP BY team_id
)
