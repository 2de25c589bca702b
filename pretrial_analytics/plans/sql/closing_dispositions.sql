SELECT * FROM closing_dispositions
