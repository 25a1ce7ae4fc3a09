"""Batch job entry points. Each takes a SparkSession and paths, reads its inputs and commits its outputs."""
