SELECT * FROM repeat_detail
