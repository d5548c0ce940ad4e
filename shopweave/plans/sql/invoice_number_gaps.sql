WITH parts AS (
    SELECT regexp_extract(reference, '(?s)^(.+)-([0-9]{1,18}) *$', ['series', 'digits']) AS part
    FROM shop_bill
),
numbers AS (
    SELECT DISTINCT
        translate(part.series, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS series,
        part.digits::BIGINT AS number
    FROM parts
    WHERE part.series <> ''
)
SELECT series,
       lag(number) OVER numbering + 1 AS first_missing,
       number - 1 AS last_missing,
       number - lag(number) OVER numbering - 1 AS missing_count
FROM numbers
WINDOW numbering AS (PARTITION BY series ORDER BY number)
QUALIFY missing_count > 0
