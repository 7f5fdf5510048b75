"""Ready-made jobs over the staff, bank and photo tables.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
dataset per table, and returns a DataFrame.
"""
