SELECT * FROM best_ranks
