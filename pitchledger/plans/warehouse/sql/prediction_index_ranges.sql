-- uses: mart_match_prediction
WITH measured AS (
    SELECT *
    FROM (SELECT COLUMNS('_index$'), home_win_index + draw_index + away_win_index AS index_sum
          FROM mart_match_prediction)
    UNPIVOT (amount FOR measure IN (home_win_index, draw_index, away_win_index, index_sum))
)
SELECT measure, count(amount) AS checked, min(amount) AS lowest, max(amount) AS highest,
    count(*) FILTER (amount NOT BETWEEN low AND 100) AS outside
FROM (VALUES ('home_win_index', 0), ('draw_index', 0), ('away_win_index', 0), ('index_sum', 100))
    AS allowed(measure, low)
LEFT JOIN measured USING (measure)
GROUP BY measure
