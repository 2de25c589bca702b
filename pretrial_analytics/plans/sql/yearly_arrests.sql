SELECT oy AS offense_year, count(DISTINCT arrest_id) AS arrests,
       count(DISTINCT coalesce(person_id, arrest_id)) AS persons
FROM top_arrests
GROUP BY oy
