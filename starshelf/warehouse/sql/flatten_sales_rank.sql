SELECT * FROM listed_ranks
