SELECT source_file, arrest_id,
       nullif(trim(regexp_replace(person_id, '\s+', ' ', 'g')), '') AS person_id,
       upper(trim(borough)) AS borough, seal_code, top_class
FROM current_versions
