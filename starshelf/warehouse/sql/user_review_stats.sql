SELECT * FROM user_stats
