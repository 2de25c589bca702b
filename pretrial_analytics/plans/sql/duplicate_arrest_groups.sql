SELECT * FROM duplicate_arrest_groups
