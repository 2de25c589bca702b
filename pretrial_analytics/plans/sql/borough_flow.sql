flows AS (
    SELECT nullif(upper(trim(c.arrest_borough)), '') AS case_borough, v.borough AS arrest_borough,
           count(DISTINCT v.arrest_id) AS arrests
    FROM violent_arrests v
    JOIN most_serious_pending p ON p.arrest_id = v.arrest_id
    LEFT JOIN case_arrests c ON c.case_id = p.pending_case_id
    WHERE v.charge_order = 1 AND v.at_liberty = 1
    GROUP BY 1, 2
)
SELECT case_borough, arrest_borough, arrests,
       printf('%.2f%%', round_even(CAST(arrests AS DOUBLE) * 10000.0
                                   / sum(arrests) OVER (PARTITION BY case_borough), 0) / 100) AS pct
FROM flows
