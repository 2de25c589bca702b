SELECT case_id, bail_amount, bail_band FROM liberty_cases
