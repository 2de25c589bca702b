SELECT arrest_id, CAST(at_liberty AS INTEGER) AS at_liberty, CAST(out_on_bail AS INTEGER) AS out_on_bail
FROM flag_at_liberty
