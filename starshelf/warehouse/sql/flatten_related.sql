SELECT * FROM listed_links
