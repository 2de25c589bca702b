SELECT d.arrest_id, CAST(d.charge_order AS INTEGER) AS charge_order, d.charge_code,
       x.description, x.category
FROM drop_duplicate_arrests d
LEFT JOIN descriptions x ON x.code = d.charge_code
