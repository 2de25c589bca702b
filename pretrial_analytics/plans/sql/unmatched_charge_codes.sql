variants AS (
    SELECT k.statute_key, m.is_attempt, m.is_smo, m.is_hate, m.is_terror
    FROM catalog_statute_keys k
    JOIN charge_modifiers m ON m.mod_id = k.mod_id
)
SELECT f.charge_code, f.is_attempt, f.is_smo, f.is_hate, f.is_terror, f.statute_key,
       CASE WHEN f.statute_key IN (SELECT statute_key FROM variants WHERE statute_key IS NOT NULL) THEN 1 ELSE 0 END AS key_known,
       (SELECT count(DISTINCT s.arrest_id) FROM charge_slot_rows s
        WHERE s.charge_code = f.charge_code AND s.is_attempt = f.is_attempt AND s.charge_class = 'F') AS arrests
FROM feed_statute_keys f
WHERE NOT EXISTS (
    SELECT 1 FROM variants v
    WHERE v.statute_key = f.statute_key AND v.is_attempt = f.is_attempt AND v.is_smo = f.is_smo
      AND v.is_hate = f.is_hate AND v.is_terror = f.is_terror)
