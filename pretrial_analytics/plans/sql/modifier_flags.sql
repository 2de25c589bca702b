SELECT arrest_id, CAST(charge_order AS INTEGER) AS charge_order, charge_code, is_smo, is_hate, is_terror
FROM flagged
