SELECT * FROM links
