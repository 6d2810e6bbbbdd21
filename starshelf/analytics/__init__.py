"""Rankings, trends and summaries of products, brands, categories and reviewers."""
