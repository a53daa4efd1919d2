"""Named queries. Each takes a SparkSession and a dataset directory and returns a DataFrame."""
