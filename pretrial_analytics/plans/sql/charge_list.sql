SELECT * FROM charge_list
