SELECT arrest_id, CAST(charge_order AS INTEGER) AS charge_order,
       nullif(upper(rtrim(code)), '') AS charge_code, upper(trim(cls)) AS charge_class,
       coalesce(att, 0) AS is_attempt
FROM slots_raw
WHERE nullif(upper(rtrim(code)), '') IS NOT NULL AND cls IS NOT NULL
