"""Jobs: each function takes a SparkSession and the folder holding the record
tables, reads the whole tables and returns the job's result DataFrame."""
