SELECT source_file, off_date AS offense_date, CAST(year(off_date) AS INTEGER) AS offense_year,
       off_ts AS offense_ts, arr_date AS arrest_date, CAST(year(arr_date) AS INTEGER) AS arrest_year,
       arr_ts AS arrest_ts
FROM timed_versions
