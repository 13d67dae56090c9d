"""Query plans of the sales star, each a DataFrame -> DataFrame function."""
