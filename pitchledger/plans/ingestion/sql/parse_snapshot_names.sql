-- uses: raw_documents
WITH pieces AS (
    SELECT dataset, load_id, season, regexp_extract(file_path,
        '^raw/([^/]+)/(\d{8}T\d{6})Z_([^/]+)_season_(\d{4})\.json$',
        ['folder', 'stamp', 'rest', 'year']) AS p
    FROM raw_documents WHERE dataset <> 'leagues'
), judged AS (
    SELECT *, timezone('UTC', try_strptime(p.stamp, '%Y%m%dT%H%M%S')) AS stamp,
        substr(p.rest, length(p.folder) + 2) AS rest,
        stamp IS NOT NULL AND starts_with(p.rest, p.folder || '_') AND rest <> '' AS conforms
    FROM pieces
)
SELECT dataset, load_id, conforms, if(conforms, p.folder, NULL) AS folder,
    if(conforms, stamp, NULL) AS snapshot_at, if(conforms, rest, NULL) AS subject,
    if(conforms, p.year, NULL) AS name_season, if(conforms, p.year = season, NULL) AS season_agrees
FROM judged
