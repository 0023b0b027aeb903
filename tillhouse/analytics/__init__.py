"""Product, customer, promotion and market basket analytics beyond the standard reports."""
