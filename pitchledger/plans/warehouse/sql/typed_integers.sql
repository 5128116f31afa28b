-- Fragment: the list of JSON values "numbers" as the list of integers "n". A string has to be
-- digits with an optional minus, while a number may have a fraction.
list_transform(numbers, lambda v: CASE
    WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(v->>'$', '-?\d+')
    THEN try_cast(v->>'$' AS BIGINT) END) AS n
