SELECT oy AS offense_year, count(DISTINCT arrest_id) AS arrests,
       count(DISTINCT coalesce(person_id, arrest_id)) AS persons, count(DISTINCT case_id) AS cases
FROM liberty_pairs
GROUP BY oy
