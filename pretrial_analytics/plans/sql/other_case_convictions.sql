SELECT * FROM other_case_convictions
