SELECT arrest_id, CAST(charge_order AS INTEGER) AS charge_order, charge_code, is_attempt,
       is_vfo, is_office_violent
FROM drop_duplicate_arrests
