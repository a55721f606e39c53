"""Jobs over tables: each takes a Spark session and a folder of Parquet tables."""
