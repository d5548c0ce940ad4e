WITH carriers AS (
    SELECT min(shipping_method) AS carrier, count(*) AS shipments,
           count(*) FILTER (status = 'RETURNED') AS returned,
           list_sort(list(date_diff('second', shipped_at, delivered_at))
                     FILTER (status = 'DELIVERED' AND delivered_at >= shipped_at)) AS durations
    FROM shop_shipment
    GROUP BY lower(strip_accents(rtrim(shipping_method, ' ')))
)
SELECT carrier, shipments, returned, coalesce(len(durations), 0) AS timed,
       durations[(len(durations) + 1) // 2] AS median_seconds,
       durations[(9 * len(durations) + 9) // 10] AS p90_seconds
FROM carriers
