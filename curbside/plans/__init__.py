"""Jobs that take a SparkSession and an input directory and return a DataFrame."""
