SELECT * FROM attach_alerts
