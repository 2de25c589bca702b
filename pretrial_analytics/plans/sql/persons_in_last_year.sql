counted AS (
    SELECT DISTINCT arrest_id, coalesce('p' || person_id, 'a' || arrest_id) AS person, offense_date
    FROM violent_arrests
    WHERE charge_order = 1
),
calendar AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2018-12-31', TIMESTAMP '2021-08-01', INTERVAL 1 DAY)) AS DATE) AS day
),
per_person AS (
    SELECT d.day, c.person, count(*) AS arrests
    FROM calendar d
    JOIN counted c ON c.offense_date BETWEEN d.day - 364 AND d.day
    GROUP BY ALL
)
SELECT d.day, count(p.person) AS persons, count(*) FILTER (WHERE p.arrests > 1) AS repeat_persons
FROM calendar d
LEFT JOIN per_person p ON p.day = d.day
GROUP BY d.day
