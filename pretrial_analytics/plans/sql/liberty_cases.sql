SELECT * FROM liberty_cases
