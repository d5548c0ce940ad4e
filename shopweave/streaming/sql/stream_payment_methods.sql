SELECT coalesce(paid_at, created_at)::DATE AS pay_date, min(method) AS method,
       count(*) AS payments, sum(amount) AS amount
FROM shop_payment AS p
WHERE status = 'COMPLETED'
GROUP BY pay_date, lower(strip_accents(rtrim(p.method, ' ')))
