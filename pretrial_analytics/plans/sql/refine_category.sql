SELECT case_id,
       CASE
           WHEN top_category = 'Felony' AND is_vfo = 1 THEN 'Violent Felony'
           WHEN top_category = 'Felony' AND is_vfo = 0 THEN 'Non-Violent Felony'
           ELSE top_category
       END AS category
FROM assemble_cases
