SELECT arrest_id, CAST(charge_order AS INTEGER) AS charge_order, charge_code, charge_class, is_attempt
FROM charge_slot_rows
