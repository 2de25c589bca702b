SELECT * FROM felony_penal_codes
