SELECT * FROM feed_statute_keys
