SELECT * FROM assemble_cases
