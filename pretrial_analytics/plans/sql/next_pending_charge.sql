SELECT p.arrest_id, p.case_id,
       lead(c.top_mod_id) OVER (
           PARTITION BY p.arrest_id
           ORDER BY c.class_order DESC NULLS LAST, c.score ASC NULLS LAST, c.case_id
       ) AS next_mod_id
FROM arrest_case_pairs p
JOIN case_facts c ON p.case_id = c.case_id
