joint_arrests AS (
    SELECT a.arrest_id, a.person_id, a.offense_date, min(b.person_id) AS first_person
    FROM eligible a
    JOIN eligible b ON b.officer_id = a.officer_id AND b.borough = a.borough AND b.arrest_date = a.arrest_date
    WHERE a.person_id IS NOT NULL AND b.person_id IS NOT NULL AND a.borough <> ''
    GROUP BY ALL
    HAVING count(DISTINCT b.person_id) > 1
),
person_links AS (
    SELECT person_id AS one, first_person AS other FROM joint_arrests
    UNION
    SELECT first_person, person_id FROM joint_arrests
),
person_groups AS (
    SELECT one AS person_id, min(other) AS group_id
    FROM (
        WITH RECURSIVE reached AS (
            SELECT one, one AS other FROM person_links
            UNION
            SELECT r.one, l.other FROM reached r JOIN person_links l ON l.one = r.other
        )
        SELECT * FROM reached
    )
    GROUP BY one
),
person_facts AS (
    SELECT j.person_id, count(DISTINCT j.arrest_id) AS arrests, count(i.case_id) > 0 AS pending
    FROM joint_arrests j
    LEFT JOIN case_intervals i ON i.person_id = j.person_id AND i.start_date < j.offense_date AND j.offense_date <= i.end_date
    GROUP BY j.person_id
)
SELECT g.group_id, count(*) AS persons, CAST(sum(f.arrests) AS BIGINT) AS arrests, count(*) FILTER (WHERE f.pending) AS pending_persons
FROM person_groups g
JOIN person_facts f ON f.person_id = g.person_id
GROUP BY g.group_id
