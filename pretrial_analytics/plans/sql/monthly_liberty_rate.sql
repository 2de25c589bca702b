liberty_days AS (
    SELECT DISTINCT person_id, CAST(unnest(generate_series(
        CAST(greatest(start_date + 1, DATE '2018-01-01') AS TIMESTAMP),
        CAST(least(end_date, DATE '2021-08-01') AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM case_intervals
    WHERE person_id IS NOT NULL
),
months AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2021-08-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
monthly_days AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT person_id) AS persons, count(*) AS person_days
    FROM liberty_days
    GROUP BY 1
),
monthly_arrests AS (
    SELECT CAST(date_trunc('month', offense_date) AS DATE) AS month, count(DISTINCT arrest_id) AS arrests
    FROM violent_arrests
    WHERE charge_order = 1 AND at_liberty = 1 AND offense_date <= DATE '2021-08-01'
    GROUP BY 1
)
SELECT m.month, coalesce(d.persons, 0) AS persons, coalesce(d.person_days, 0) AS person_days,
       coalesce(a.arrests, 0) AS arrests, 100000.0 * coalesce(a.arrests, 0) / nullif(d.person_days, 0) AS rate
FROM months m
LEFT JOIN monthly_days d ON d.month = m.month
LEFT JOIN monthly_arrests a ON a.month = m.month
