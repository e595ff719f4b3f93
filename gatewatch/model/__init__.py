"""Calibrated logistic regression model for predicting departure delays of at least 15 minutes."""
