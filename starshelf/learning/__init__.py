"""Training, persistence and evaluation of models built on the reviews and the catalog."""
