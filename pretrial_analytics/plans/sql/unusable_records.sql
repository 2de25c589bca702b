SELECT DISTINCT 'arrest_feed' AS source_table, source_file AS record_id, 'no current record' AS problem
FROM arrest_feed WHERE arrest_id NOT IN (SELECT arrest_id FROM arrest_current)
UNION
SELECT 'arrest_feed', source_file, 'bad offense date'
FROM arrest_feed
WHERE source_file IN (SELECT last_source_file FROM arrest_current)
  AND (NOT coalesce(regexp_full_match(offense_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false) OR try_cast(offense_date AS DATE) IS NULL)
UNION
SELECT 'arrest_current', arrest_id, 'version missing'
FROM arrest_current WHERE last_source_file NOT IN (SELECT source_file FROM arrest_feed)
UNION
SELECT 'case_summary', CAST(case_id AS VARCHAR), 'no person'
FROM case_summary WHERE coalesce(trim(regexp_replace(person_id, '\s+', ' ', 'g')), '') = ''
UNION
SELECT 'case_summary', CAST(case_id AS VARCHAR), 'no arraignment'
FROM case_summary c WHERE NOT EXISTS (FROM arraignments a WHERE a.arraignment_id = c.arraignment_id)
UNION
SELECT 'case_summary', CAST(case_id AS VARCHAR), 'no top charge'
FROM case_summary c WHERE NOT EXISTS (FROM charge_catalog k WHERE k.mod_id = c.top_mod_id)
UNION
SELECT 'case_summary', CAST(case_id AS VARCHAR), 'ends before start'
FROM case_intervals WHERE end_date < start_date
UNION
SELECT 'arraignments', CAST(arraignment_id AS VARCHAR), 'no case'
FROM arraignments a WHERE NOT EXISTS (FROM case_summary c WHERE c.arraignment_id = a.arraignment_id)
UNION
SELECT 'arraignments', CAST(arraignment_id AS VARCHAR), 'no date'
FROM arraignments WHERE arraign_date IS NULL
UNION
SELECT 'dispositions', CAST(case_id AS VARCHAR), 'no case'
FROM dispositions WHERE case_id NOT IN (SELECT case_id FROM case_summary)
UNION
SELECT 'alert_links', CAST(level_id AS VARCHAR), 'unknown level'
FROM alert_links WHERE level_id NOT IN (SELECT level_id FROM alert_levels)
