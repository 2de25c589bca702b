SELECT case_id, person_id, start_date, end_date, CAST(open AS INTEGER) AS open FROM case_intervals
