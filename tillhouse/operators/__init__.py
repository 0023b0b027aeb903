"""Domain-independent DataFrame operators: merges, surrogate keys, history, ranking, graphs and constraint checks."""
