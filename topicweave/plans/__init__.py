"""Jobs over the tables, each taking a SparkSession and the folder holding them."""
