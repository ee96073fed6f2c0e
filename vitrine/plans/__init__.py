"""Jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame."""
