"""Named jobs: each takes a SparkSession and a study folder and returns a DataFrame.

The jobs compose the sources and operators; they read only the tables they
need, so Catalyst prunes columns and pushes filters into each Parquet scan.
"""
