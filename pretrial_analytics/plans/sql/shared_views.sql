-- Shared views of the reference SQL: the whole analysis written as plain
-- SQL over the ten source tables (DuckDB dialect). Each query file adds
-- its final SELECT, optionally preceded by more views.
-- Parameters: start 2018-01-01, as_of 2021-08-01, focus borough M,
-- repeat threshold 4, top 5.
WITH
named_files AS (
    SELECT last_source_file AS source_file, min(upper(trim(top_class))) AS top_class
    FROM arrest_current
    GROUP BY last_source_file
),
current_versions AS (
    SELECT DISTINCT ON (f.source_file) f.*, n.top_class
    FROM arrest_feed f
    JOIN named_files n ON f.source_file = n.source_file
),
timed_versions AS (
    SELECT
        v.*,
        CASE WHEN regexp_full_match(v.offense_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(v.offense_date AS DATE) END AS off_date,
        CASE WHEN regexp_full_match(v.arrest_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(v.arrest_date AS DATE) END AS arr_date,
        CASE WHEN regexp_full_match(v.offense_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND regexp_full_match(v.offense_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_cast(v.offense_date || ' ' || v.offense_time AS TIMESTAMP) END AS off_ts,
        CASE WHEN regexp_full_match(v.arrest_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND regexp_full_match(v.arrest_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_cast(v.arrest_date || ' ' || v.arrest_time AS TIMESTAMP) END AS arr_ts
    FROM current_versions v
),
eligible AS (
    SELECT
        arrest_id,
        nullif(trim(regexp_replace(person_id, '\s+', ' ', 'g')), '') AS person_id,
        nullif(trim(regexp_replace(officer_id, '\s+', ' ', 'g')), '') AS officer_id,
        upper(trim(borough)) AS borough,
        off_date AS offense_date,
        off_ts AS offense_ts,
        arr_date AS arrest_date,
        arr_ts AS arrest_ts,
        CAST(year(off_date) AS INTEGER) AS offense_year,
        code_t, class_t, attempt_t, code_2, class_2, attempt_2, code_3, class_3, attempt_3,
        code_4, class_4, attempt_4, code_5, class_5, attempt_5
    FROM timed_versions
    WHERE off_date >= DATE '2018-01-01'
      AND top_class = 'F'
      AND coalesce(trim(seal_code) NOT IN ('1', '2', '3', '4', '5', '6', 'V'), true)
),
slots_raw AS (
    SELECT arrest_id, 1 AS charge_order, code_t AS code, class_t AS cls, attempt_t AS att FROM eligible
    UNION ALL SELECT arrest_id, 2, code_2, class_2, attempt_2 FROM eligible
    UNION ALL SELECT arrest_id, 3, code_3, class_3, attempt_3 FROM eligible
    UNION ALL SELECT arrest_id, 4, code_4, class_4, attempt_4 FROM eligible
    UNION ALL SELECT arrest_id, 5, code_5, class_5, attempt_5 FROM eligible
),
charge_slot_rows AS (
    SELECT
        arrest_id,
        charge_order,
        nullif(upper(rtrim(code)), '') AS charge_code,
        upper(trim(cls)) AS charge_class,
        att AS is_attempt
    FROM slots_raw
    WHERE nullif(upper(rtrim(code)), '') IS NOT NULL AND cls IS NOT NULL AND att IS NOT NULL
),
flagged AS (
    SELECT
        *,
        CASE WHEN charge_code LIKE '%X' THEN 1 ELSE 0 END AS is_smo,
        CASE WHEN charge_code LIKE '%H' THEN 1 ELSE 0 END AS is_hate,
        CASE WHEN charge_code LIKE '%T' THEN 1 ELSE 0 END AS is_terror
    FROM charge_slot_rows
),
felony_penal_codes AS (
    SELECT DISTINCT charge_code, is_attempt, is_smo, is_hate, is_terror
    FROM flagged
    WHERE charge_code LIKE 'PL%' AND charge_class = 'F'
),
feed_code_parts AS (
    SELECT *, replace(charge_code, 'PL ', '') AS body, length(charge_code) AS n
    FROM felony_penal_codes
),
feed_statute_keys AS (
    SELECT
        charge_code, is_attempt, is_smo, is_hate, is_terror,
        'PL ' || substr(body, 1, 3) || '.' || substr(body, 4, 2) ||
        CASE
            WHEN n = 9 AND regexp_full_match(right(charge_code, 1), '[1-9]')
                THEN '(' || right(charge_code, 1) || ')'
            WHEN n = 10 AND regexp_full_match(right(charge_code, 2), '0[1-9]')
                THEN '(' || right(charge_code, 1) || ')'
            WHEN n = 10 AND regexp_full_match(right(charge_code, 2), '1[0-9]')
                THEN '(' || right(charge_code, 2) || ')'
            WHEN n = 10 AND regexp_full_match(right(charge_code, 2), '[1-9][A-Za-z]')
                THEN '(' || substr(body, 6, 1) || ')'
            ELSE ''
        END AS statute_key
    FROM feed_code_parts
),
catalog_parts AS (
    SELECT mod_id, charge_clean, replace(charge_clean, '110/', '') AS s
    FROM charge_catalog
),
catalog_statute_keys AS (
    SELECT
        mod_id,
        charge_clean,
        CASE
            WHEN regexp_full_match(substr(s, 11, 1), '[1-9]')
             AND regexp_full_match(substr(s, 12, 1), '[0-9]')
             AND substr(s, 13, 1) = ')' THEN left(s, 13)
            WHEN regexp_full_match(substr(s, 11, 1), '[1-9]')
             AND substr(s, 12, 1) = ')' THEN left(s, 12)
            ELSE left(s, 9)
        END AS statute_key
    FROM catalog_parts
),
violent_catalog AS (
    SELECT
        c.mod_id,
        k.statute_key,
        m.is_attempt, m.is_smo, m.is_hate, m.is_terror,
        CASE WHEN c.charge_clean LIKE 'PL 120.05%' THEN 1 ELSE c.is_vfo END AS is_vfo,
        CASE WHEN c.charge_clean LIKE 'PL 120.05%' THEN 1 ELSE c.is_office_violent END AS is_office_violent
    FROM charge_catalog c
    JOIN charge_modifiers m ON c.mod_id = m.mod_id
    JOIN catalog_statute_keys k ON k.mod_id = c.mod_id
    WHERE c.category = 'Felony'
      AND (c.is_vfo = 1 OR c.is_office_violent = 1)
      AND c.charge_clean NOT LIKE 'PL 110/120.05%'
      AND NOT coalesce(c.is_active = 0 AND c.last_updated <= TIMESTAMP '2018-01-08 00:00:00', false)
),
match_charges AS (
    SELECT DISTINCT f.charge_code, f.is_attempt, f.is_smo, f.is_hate, f.is_terror, v.is_vfo, v.is_office_violent
    FROM feed_statute_keys f
    JOIN violent_catalog v
      ON f.statute_key = v.statute_key AND f.is_attempt = v.is_attempt AND f.is_smo = v.is_smo
     AND f.is_terror = v.is_terror AND f.is_hate = v.is_hate
),
violent_charge_rows AS (
    SELECT DISTINCT s.arrest_id, s.charge_order, s.charge_code, s.is_attempt, m.is_vfo, m.is_office_violent
    FROM flagged s
    JOIN match_charges m
      ON s.charge_code = m.charge_code AND s.is_attempt = m.is_attempt
     AND s.is_smo = m.is_smo AND s.is_terror = m.is_terror
),
dup_arrests AS (
    SELECT arrest_id, person_id, offense_ts, arrest_ts, borough, officer_id
    FROM eligible
    WHERE arrest_id IN (SELECT arrest_id FROM violent_charge_rows)
      AND person_id IS NOT NULL AND offense_ts IS NOT NULL AND arrest_ts IS NOT NULL
      AND borough IS NOT NULL AND officer_id IS NOT NULL
),
duplicate_arrest_groups AS (
    SELECT person_id, offense_ts, arrest_ts, borough, officer_id,
           min(arrest_id) AS keep_id, count(DISTINCT arrest_id) AS arrest_ids
    FROM dup_arrests
    GROUP BY person_id, offense_ts, arrest_ts, borough, officer_id
    HAVING count(DISTINCT arrest_id) > 1
),
losers AS (
    SELECT d.arrest_id
    FROM dup_arrests d
    JOIN duplicate_arrest_groups g
      ON d.person_id = g.person_id AND d.offense_ts = g.offense_ts AND d.arrest_ts = g.arrest_ts
     AND d.borough = g.borough AND d.officer_id = g.officer_id
    WHERE d.arrest_id > g.keep_id
),
drop_duplicate_arrests AS (
    SELECT * FROM violent_charge_rows WHERE arrest_id NOT IN (SELECT arrest_id FROM losers)
),
descriptions AS (
    SELECT code, description, category
    FROM (
        SELECT replace(charge_code, 'PL', 'PL ') AS code, description, category,
               row_number() OVER (PARTITION BY replace(charge_code, 'PL', 'PL ') ORDER BY mod_id) AS rn
        FROM charge_catalog
    ) WHERE rn = 1
),
closing_dispositions AS (
    SELECT DISTINCT case_id, dispo_date, disposition
    FROM dispositions
    WHERE event_order = 1 AND interim_type IS DISTINCT FROM 'Partial Conviction'
),
case_core AS (
    SELECT
        s.case_id,
        nullif(trim(regexp_replace(s.person_id, '\s+', ' ', 'g')), '') AS person_id,
        a.arraign_date,
        trim(a.release_status) AS release_status,
        a.bail_amount,
        a.survived,
        s.top_mod_id,
        s.top_category,
        c.is_vfo,
        c.class_order,
        c.score,
        c.charge_clean,
        c.description
    FROM case_summary s
    JOIN arraignments a ON s.arraignment_id = a.arraignment_id
    JOIN charge_catalog c ON s.top_mod_id = c.mod_id
),
assemble_cases AS (
    SELECT DISTINCT k.case_id, k.person_id, k.arraign_date, k.release_status, k.bail_amount, k.survived,
           d.dispo_date, k.top_mod_id, k.top_category, k.is_vfo, k.class_order, k.score,
           k.charge_clean, k.description
    FROM case_core k
    LEFT JOIN (SELECT DISTINCT case_id, dispo_date FROM closing_dispositions) d ON k.case_id = d.case_id
),
released_cases AS (
    SELECT
        case_id, person_id, arraign_date,
        CASE lower(trim(release_status))
            WHEN 'bail' THEN 'Bail'
            WHEN 'bail with curfew' THEN 'Bail With Curfew'
            WHEN 'ror' THEN 'ROR'
            WHEN 'ror with curfew' THEN 'ROR With Curfew'
            WHEN 'supervised release' THEN 'Supervised Release'
            WHEN 'intensive community monitoring' THEN 'Intensive Community Monitoring'
            WHEN 'parole' THEN 'Parole'
        END AS release_status,
        bail_amount, survived, dispo_date, top_mod_id, top_category, is_vfo, class_order, score,
        charge_clean, description
    FROM assemble_cases
    WHERE arraign_date >= DATE '2018-01-01'
      AND survived IS DISTINCT FROM 0
      AND lower(trim(release_status)) IN (
          'bail', 'bail with curfew', 'ror', 'ror with curfew', 'supervised release',
          'intensive community monitoring', 'parole')
),
case_intervals AS (
    SELECT DISTINCT case_id, person_id, arraign_date AS start_date,
           coalesce(dispo_date, DATE '2021-08-01') AS end_date,
           CASE WHEN dispo_date IS NULL THEN 1 ELSE 0 END AS open
    FROM released_cases
),
case_facts AS (
    SELECT DISTINCT
        case_id, release_status, bail_amount, top_mod_id, class_order, score, charge_clean, description,
        CASE
            WHEN top_category = 'Felony' AND is_vfo = 1 THEN 'Violent Felony'
            WHEN top_category = 'Felony' AND is_vfo = 0 THEN 'Non-Violent Felony'
            ELSE top_category
        END AS category
    FROM released_cases
),
pair_arrests AS (
    SELECT DISTINCT d.arrest_id, e.person_id, e.offense_date, e.offense_ts, e.borough
    FROM drop_duplicate_arrests d
    JOIN eligible e ON d.arrest_id = e.arrest_id
),
arrest_case_pairs AS (
    SELECT a.arrest_id, i.case_id,
           max(CASE WHEN a.offense_date > i.start_date AND a.offense_ts IS NOT NULL THEN 1 ELSE 0 END) AS strict
    FROM pair_arrests a
    JOIN case_intervals i
      ON a.person_id = i.person_id AND i.start_date <= a.offense_date AND a.offense_date <= i.end_date
    GROUP BY a.arrest_id, i.case_id
),
violent_arrest_ids AS (
    SELECT DISTINCT arrest_id FROM drop_duplicate_arrests
),
flag_at_liberty AS (
    SELECT
        a.arrest_id,
        coalesce(max(p.strict), 0) AS at_liberty,
        coalesce(max(CASE WHEN p.strict = 1 AND (c.bail_amount > 1 OR c.release_status = 'Bail')
                          THEN 1 ELSE 0 END), 0) AS out_on_bail
    FROM violent_arrest_ids a
    LEFT JOIN arrest_case_pairs p ON a.arrest_id = p.arrest_id
    LEFT JOIN case_facts c ON p.case_id = c.case_id
    GROUP BY a.arrest_id
),
open_cases AS (
    SELECT a.arrest_id, count(DISTINCT CASE WHEN p.strict = 1 THEN p.case_id END) AS open_cases
    FROM violent_arrest_ids a
    LEFT JOIN arrest_case_pairs p ON a.arrest_id = p.arrest_id
    GROUP BY a.arrest_id
),
pending_candidates AS (
    SELECT
        p.arrest_id, c.case_id, c.category, c.charge_clean, c.description,
        row_number() OVER (
            PARTITION BY p.arrest_id
            ORDER BY
                CASE c.category
                    WHEN 'Violent Felony' THEN 1
                    WHEN 'Non-Violent Felony' THEN 2
                    WHEN 'Misdemeanor' THEN 3
                    WHEN 'Violation/Infraction' THEN 4
                    WHEN 'Unknown' THEN 5
                    ELSE 6
                END,
                c.class_order DESC NULLS LAST,
                c.score ASC NULLS LAST,
                c.case_id
        ) AS rn
    FROM arrest_case_pairs p
    JOIN case_facts c ON p.case_id = c.case_id
    WHERE p.arrest_id IN (SELECT arrest_id FROM flag_at_liberty WHERE at_liberty = 1)
      AND p.arrest_id IN (SELECT arrest_id FROM drop_duplicate_arrests WHERE charge_order = 1)
),
most_serious_pending AS (
    SELECT arrest_id, case_id AS pending_case_id, category AS pending_category,
           charge_clean AS pending_charge, description AS pending_text
    FROM pending_candidates
    WHERE rn = 1
),
released_case_ids AS (
    SELECT DISTINCT case_id FROM released_cases
),
arrests_per_case AS (
    SELECT
        r.case_id,
        count(DISTINCT CASE WHEN p.strict = 1 THEN p.arrest_id END) AS violent_arrests,
        count(DISTINCT CASE WHEN p.strict = 1 AND e.borough = 'M' THEN p.arrest_id END) AS focus_arrests
    FROM released_case_ids r
    LEFT JOIN arrest_case_pairs p ON r.case_id = p.case_id
    LEFT JOIN pair_arrests e ON p.arrest_id = e.arrest_id
    GROUP BY r.case_id
),
case_codes AS (
    SELECT DISTINCT p.case_id, d.charge_code
    FROM arrest_case_pairs p
    JOIN drop_duplicate_arrests d ON p.arrest_id = d.arrest_id
    WHERE p.strict = 1
),
charge_list AS (
    SELECT r.case_id, left(string_agg(c.charge_code, ' / ' ORDER BY c.charge_code), 2000) AS charge_list
    FROM released_case_ids r
    LEFT JOIN case_codes c ON r.case_id = c.case_id
    GROUP BY r.case_id
),
person_convictions AS (
    SELECT DISTINCT nullif(trim(regexp_replace(person_id, '\s+', ' ', 'g')), '') AS person_id, case_id, top_category
    FROM convictions
),
other_case_convictions AS (
    SELECT DISTINCT c.person_id, c.case_id, c.top_category
    FROM person_convictions c
    WHERE c.person_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM released_cases r WHERE r.person_id = c.person_id AND r.case_id <> c.case_id)
),
conviction_history AS (
    SELECT
        person_id,
        count(DISTINCT case_id) AS convictions,
        count(DISTINCT CASE WHEN top_category = 'Felony' THEN case_id END) AS felony_convictions,
        count(DISTINCT CASE WHEN top_category = 'Misdemeanor' THEN case_id END) AS misdemeanor_convictions,
        count(DISTINCT CASE WHEN top_category = 'Violation/Infraction' THEN case_id END) AS violation_convictions
    FROM other_case_convictions
    GROUP BY person_id
),
liberty_cases AS (
    SELECT
        r.case_id,
        r.person_id,
        r.arraign_date,
        r.dispo_date,
        r.release_status,
        r.bail_amount,
        CASE
            WHEN r.bail_amount BETWEEN 2 AND 500 THEN '2-500'
            WHEN r.bail_amount BETWEEN 501 AND 1000 THEN '501-1000'
            WHEN r.bail_amount BETWEEN 1001 AND 2500 THEN '1001-2500'
            WHEN r.bail_amount BETWEEN 2501 AND 5000 THEN '2501-5000'
            WHEN r.bail_amount BETWEEN 5001 AND 7500 THEN '5001-7500'
            WHEN r.bail_amount BETWEEN 7501 AND 10000 THEN '7501-10000'
            WHEN r.bail_amount > 10000 THEN 'Over 10000'
            ELSE 'No Bail Set'
        END AS bail_band,
        CASE
            WHEN r.top_category = 'Felony' AND r.is_vfo = 1 THEN 'Violent Felony'
            WHEN r.top_category = 'Felony' AND r.is_vfo = 0 THEN 'Non-Violent Felony'
            ELSE r.top_category
        END AS category,
        coalesce(a.violent_arrests, 0) AS violent_arrests,
        coalesce(a.focus_arrests, 0) AS focus_arrests,
        l.charge_list,
        CASE WHEN contains(l.charge_list, 'PL 14025') THEN 1 ELSE 0 END AS has_burglary,
        coalesce(h.convictions, 0) AS convictions,
        coalesce(h.felony_convictions, 0) AS felony_convictions,
        coalesce(h.misdemeanor_convictions, 0) AS misdemeanor_convictions,
        coalesce(h.violation_convictions, 0) AS violation_convictions
    FROM released_cases r
    LEFT JOIN arrests_per_case a ON r.case_id = a.case_id
    LEFT JOIN charge_list l ON r.case_id = l.case_id
    LEFT JOIN conviction_history h ON r.person_id = h.person_id
),
violent_arrests AS (
    SELECT
        d.arrest_id,
        e.person_id,
        d.charge_order,
        d.charge_code,
        e.offense_date,
        e.borough,
        d.is_vfo,
        d.is_office_violent,
        x.description,
        x.category,
        coalesce(f.at_liberty, 0) AS at_liberty,
        coalesce(o.open_cases, 0) AS open_cases,
        coalesce(f.out_on_bail, 0) AS out_on_bail,
        m.pending_category,
        m.pending_charge,
        m.pending_text
    FROM drop_duplicate_arrests d
    JOIN pair_arrests e ON d.arrest_id = e.arrest_id
    LEFT JOIN descriptions x ON x.code = d.charge_code
    LEFT JOIN flag_at_liberty f ON f.arrest_id = d.arrest_id
    LEFT JOIN open_cases o ON o.arrest_id = d.arrest_id
    LEFT JOIN most_serious_pending m ON m.arrest_id = d.arrest_id
),
cohort AS (
    SELECT DISTINCT person_id FROM liberty_cases WHERE focus_arrests >= 4 AND person_id IS NOT NULL
),
attach_alerts AS (
    SELECT DISTINCT l.person_id, l.level_id, v.alert
    FROM (
        SELECT nullif(trim(regexp_replace(person_id, '\s+', ' ', 'g')), '') AS person_id, level_id
        FROM alert_links
    ) l
    JOIN alert_levels v ON l.level_id = v.level_id
    WHERE l.person_id IN (SELECT person_id FROM cohort)
),
gun_cases AS (
    SELECT s.person_id, count(DISTINCT s.case_id) AS gun_cases
    FROM (
        SELECT nullif(trim(regexp_replace(person_id, '\s+', ' ', 'g')), '') AS person_id,
               case_id, top_mod_id, arrest_date
        FROM case_summary
    ) s
    JOIN charge_catalog c ON s.top_mod_id = c.mod_id
    WHERE year(s.arrest_date) >= 2018
      AND contains(c.charge_clean, '265.')
      AND s.person_id IN (SELECT person_id FROM cohort)
    GROUP BY s.person_id
),
repeat_detail AS (
    SELECT DISTINCT
        a.person_id,
        a.alert,
        coalesce(h.convictions, 0) AS convictions,
        coalesce(h.felony_convictions, 0) AS felony_convictions,
        coalesce(h.misdemeanor_convictions, 0) AS misdemeanor_convictions,
        coalesce(h.violation_convictions, 0) AS violation_convictions,
        coalesce(g.gun_cases, 0) AS gun_cases
    FROM attach_alerts a
    LEFT JOIN conviction_history h ON a.person_id = h.person_id
    LEFT JOIN gun_cases g ON a.person_id = g.person_id
),
top_arrests AS (
    SELECT *, CAST(year(offense_date) AS INTEGER) AS oy
    FROM violent_arrests
    WHERE charge_order = 1
),
liberty_pairs AS (
    SELECT t.arrest_id, t.person_id, t.oy, t.borough, p.case_id
    FROM arrest_case_pairs p
    JOIN (SELECT DISTINCT arrest_id, person_id, oy, borough FROM top_arrests WHERE at_liberty = 1) t
      ON p.arrest_id = t.arrest_id
    WHERE p.case_id IN (SELECT case_id FROM liberty_cases WHERE violent_arrests > 0)
)
