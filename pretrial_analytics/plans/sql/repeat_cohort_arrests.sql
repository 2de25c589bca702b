SELECT arrest_id, person_id, CAST(charge_order AS INTEGER) AS charge_order, charge_code, offense_date, borough,
       CAST(is_vfo AS INTEGER) AS is_vfo, CAST(is_office_violent AS INTEGER) AS is_office_violent, description, category,
       CAST(at_liberty AS INTEGER) AS at_liberty, CAST(open_cases AS BIGINT) AS open_cases,
       CAST(out_on_bail AS INTEGER) AS out_on_bail, pending_category
FROM violent_arrests
WHERE person_id IN (SELECT person_id FROM cohort)
