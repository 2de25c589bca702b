SELECT arrest_id, person_id, officer_id, borough, offense_date, offense_ts, arrest_date,
       arrest_ts, offense_year
FROM eligible
