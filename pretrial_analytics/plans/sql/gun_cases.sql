SELECT * FROM gun_cases
