"""Exploratory statistics and chart data over the feature table."""
