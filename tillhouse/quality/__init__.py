"""Data-quality jobs over the feeds and the operational tables."""
