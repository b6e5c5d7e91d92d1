"""DataFrame operators and pyspark.ml stages over entity panels."""
