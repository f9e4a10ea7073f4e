"""Ready-made jobs: each takes a SparkSession and the folder holding the input
tables (``<base>/<table>.parquet``) and returns a DataFrame."""
