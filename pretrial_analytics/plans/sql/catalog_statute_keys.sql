SELECT * FROM catalog_statute_keys
