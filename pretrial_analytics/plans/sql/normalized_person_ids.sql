SELECT case_id, person_id AS raw_person_id,
       nullif(trim(regexp_replace(person_id, '\s+', ' ', 'g')), '') AS person_id
FROM case_summary
