funnel AS (
    SELECT 1 AS stage, 'feed' AS name, count(DISTINCT arrest_id) AS arrests FROM arrest_feed
    UNION ALL SELECT 2, 'current', count(DISTINCT arrest_id) FROM timed_versions
    UNION ALL SELECT 3, 'period', count(DISTINCT arrest_id) FROM timed_versions WHERE off_date >= DATE '2018-01-01'
    UNION ALL SELECT 4, 'felony', count(DISTINCT arrest_id) FROM timed_versions
              WHERE off_date >= DATE '2018-01-01' AND top_class = 'F'
    UNION ALL SELECT 5, 'unsealed', count(DISTINCT arrest_id) FROM eligible
    UNION ALL SELECT 6, 'violent', count(DISTINCT arrest_id) FROM violent_charge_rows
    UNION ALL SELECT 7, 'deduplicated', count(DISTINCT arrest_id) FROM drop_duplicate_arrests
    UNION ALL SELECT 8, 'violent top charge', count(DISTINCT arrest_id) FROM drop_duplicate_arrests WHERE charge_order = 1
    UNION ALL SELECT 9, 'at liberty', count(DISTINCT arrest_id) FROM violent_arrests WHERE charge_order = 1 AND at_liberty = 1
)
SELECT stage, name, arrests, lag(arrests) OVER (ORDER BY stage) - arrests AS removed
FROM funnel
