WITH ${sales},
dated AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM sales
),
sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT user_id) AS buyers, sum(total) AS revenue
FROM dated JOIN sizes USING (cohort_month)
GROUP BY ALL
