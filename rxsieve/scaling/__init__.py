"""Joins, windows, sampling and graph algorithms that handle data skew."""
