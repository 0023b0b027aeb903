"""Schema definitions and validation rules for the feeds, the operational tables and the warehouse."""
