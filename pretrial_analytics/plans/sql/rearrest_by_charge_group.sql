grouped_cases AS (
    SELECT DISTINCT r.case_id, k.major_group, s.case_type
    FROM released_cases r
    JOIN case_summary s ON s.case_id = r.case_id
    JOIN charge_catalog k ON k.mod_id = r.top_mod_id
),
strict_pairs AS (SELECT arrest_id, case_id FROM arrest_case_pairs WHERE strict = 1),
group_counts AS (
    SELECT g.major_group, g.case_type, count(DISTINCT g.case_id) AS cases,
           count(DISTINCT p.case_id) AS rearrested_cases, count(DISTINCT p.arrest_id) AS arrests
    FROM grouped_cases g
    LEFT JOIN strict_pairs p ON p.case_id = g.case_id
    GROUP BY g.major_group, g.case_type
)
SELECT major_group, case_type, cases, rearrested_cases,
       printf('%.2f%%', round_even(CAST(rearrested_cases AS DOUBLE) * 10000.0 / cases, 0) / 100) AS pct, arrests
FROM group_counts
