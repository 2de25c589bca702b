SELECT arrest_id, CAST(open_cases AS BIGINT) AS open_cases FROM open_cases
