SELECT min(city) AS city, count(*) AS total_clientes
FROM shop_address AS a
WHERE is_default
GROUP BY lower(strip_accents(rtrim(a.city, ' ')))
