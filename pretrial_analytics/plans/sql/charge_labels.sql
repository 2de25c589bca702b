SELECT arrest_id,
       coalesce(pending_charge, 'NA') || ' - ' || coalesce(pending_text, 'NA') || ' ('
       || coalesce(pending_category, 'NA') || ')' AS label
FROM most_serious_pending
