SELECT * FROM most_serious_pending
