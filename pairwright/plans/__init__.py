"""End-to-end jobs: each takes a SparkSession and a data directory and returns a DataFrame."""
