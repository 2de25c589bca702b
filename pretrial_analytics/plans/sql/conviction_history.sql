SELECT * FROM conviction_history
