"""Derive daily ranks, classes and actions from risk scores, and validate exports."""
