SELECT arrest_id, case_id, CAST(strict AS INTEGER) AS strict FROM arrest_case_pairs
