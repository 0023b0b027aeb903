"""Loaders that keep the dimension and fact tables in sync with the operational tables."""
