"""Predefined jobs for the customer and order warehouse.

Each takes a SparkSession and the input table directory, and returns a DataFrame with hex-encoded
hashes. Jobs that write tables use a scratch store and read their result back from it.
"""
