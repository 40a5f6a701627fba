"""Predefined queries over an archive folder. Each takes `(spark, folder)` and returns a DataFrame."""
