"""Column expressions shared by the jobs (pure `pyspark.sql.functions`)."""
