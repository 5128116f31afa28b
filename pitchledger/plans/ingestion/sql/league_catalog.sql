-- uses: listed_leagues
SELECT *,
    if(league_name IS NULL, 0, count(*) OVER (PARTITION BY lower(league_name)) - 1) AS namesakes
FROM (
    SELECT league_id,
        first(league_name ORDER BY landed_at DESC, load_id DESC, place) AS league_name,
        first(country ORDER BY landed_at DESC, load_id DESC, place) AS country,
        min(try_cast(regexp_extract(season, '^-?\d+$') AS BIGINT)) AS first_season,
        max(try_cast(regexp_extract(season, '^-?\d+$') AS BIGINT)) AS last_season,
        max(landed_at) AS last_listed_at
    FROM listed_leagues GROUP BY league_id
)
