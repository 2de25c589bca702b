first_arrests AS (
    SELECT p.case_id, min(a.offense_date) AS first_arrest
    FROM arrest_case_pairs p
    JOIN pair_arrests a ON a.arrest_id = p.arrest_id
    WHERE p.strict = 1
    GROUP BY p.case_id
),
observations AS (
    SELECT r.release_status, f.first_arrest IS NOT NULL AS event,
           coalesce(f.first_arrest, i.last_end) - i.start_date AS day
    FROM (SELECT DISTINCT case_id, release_status FROM released_cases) r
    JOIN (SELECT case_id, start_date, max(end_date) AS last_end FROM case_intervals GROUP BY ALL) i ON i.case_id = r.case_id
    LEFT JOIN first_arrests f ON f.case_id = r.case_id
),
event_days AS (
    SELECT release_status, day, count(*) AS events,
           (SELECT count(*) FROM observations o WHERE o.release_status = e.release_status AND o.day >= e.day) AS at_risk
    FROM observations e
    WHERE event
    GROUP BY release_status, day
)
SELECT d.release_status, CAST(d.day AS INTEGER) AS day, d.at_risk, d.events,
       1 - (SELECT product(1 - CAST(e.events AS DOUBLE) / e.at_risk) FROM event_days e
            WHERE e.release_status = d.release_status AND e.day <= d.day) AS rearrest_share
FROM event_days d
