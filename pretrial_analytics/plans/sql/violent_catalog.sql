SELECT * FROM violent_catalog
