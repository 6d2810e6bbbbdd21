SELECT * FROM delivered_ratings
