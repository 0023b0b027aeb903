"""Machine learning models trained on orders and reviews, each evaluated on held-out data."""
