SELECT case_id, CASE WHEN contains(charge_list, 'PL 14025') THEN 1 ELSE 0 END AS has_burglary
FROM charge_list
