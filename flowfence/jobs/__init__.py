"""Batch jobs: each takes a SparkSession and paths, writes its results and returns what it wrote."""
