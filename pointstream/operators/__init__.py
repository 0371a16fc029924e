"""Outlier, k-center and frequent-item operators on DataFrames."""
