everyone AS (
    SELECT oy, count(DISTINCT arrest_id) AS arrests,
           count(DISTINCT coalesce(person_id, arrest_id)) AS persons
    FROM top_arrests
    WHERE true
    GROUP BY oy
),
at_liberty AS (
    SELECT oy, count(DISTINCT arrest_id) AS liberty_arrests,
           count(DISTINCT coalesce(person_id, arrest_id)) AS liberty_persons,
           count(DISTINCT case_id) AS cases
    FROM liberty_pairs
    WHERE true
    GROUP BY oy
),
yearly AS (
    SELECT e.oy, e.arrests, coalesce(l.liberty_arrests, 0) AS liberty_arrests, e.persons,
           coalesce(l.liberty_persons, 0) AS liberty_persons, coalesce(l.cases, 0) AS cases
    FROM everyone e
    LEFT JOIN at_liberty l ON e.oy = l.oy
),
summary_rows AS (
    SELECT CASE WHEN oy = 2021 THEN '2021 to date' ELSE CAST(oy AS VARCHAR) END AS year, arrests, liberty_arrests, persons, liberty_persons, cases
    FROM yearly
    UNION ALL
    SELECT 'Total', sum(arrests), sum(liberty_arrests), sum(persons), sum(liberty_persons), sum(cases)
    FROM yearly
    
)
SELECT year, CAST(arrests AS BIGINT) AS arrests, CAST(liberty_arrests AS BIGINT) AS liberty_arrests,
       printf('%.2f%%', round_even(CAST(liberty_arrests AS DOUBLE) * 10000.0 / arrests, 0) / 100) AS liberty_arrest_pct,
       CAST(persons AS BIGINT) AS persons, CAST(liberty_persons AS BIGINT) AS liberty_persons,
       printf('%.2f%%', round_even(CAST(liberty_persons AS DOUBLE) * 10000.0 / persons, 0) / 100) AS liberty_person_pct,
       CAST(cases AS BIGINT) AS cases
FROM summary_rows
