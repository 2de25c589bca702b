SELECT * FROM match_charges
