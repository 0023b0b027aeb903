"""Loaders that apply incoming feed rows to the normalized operational tables."""
