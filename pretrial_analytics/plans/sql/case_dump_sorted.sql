SELECT case_id, person_id, violent_arrests, focus_arrests, charge_list
FROM liberty_cases
ORDER BY violent_arrests DESC NULLS LAST, focus_arrests DESC NULLS LAST, case_id ASC NULLS LAST
