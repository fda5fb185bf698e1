"""Jobs: each takes a SparkSession and the folder of delivered tables and returns a DataFrame."""
