SELECT * FROM listed_categories
