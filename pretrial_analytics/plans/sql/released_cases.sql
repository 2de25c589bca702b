SELECT * FROM released_cases
