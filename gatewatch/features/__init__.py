"""Build one row of features per flight from the five input tables."""
