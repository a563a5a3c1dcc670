"""Jobs over the project's tables.  Each job takes a SparkSession and the folder
holding the tables (plus its own parameters) and returns a DataFrame."""
