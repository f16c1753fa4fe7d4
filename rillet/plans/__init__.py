"""Jobs: each reads source tables from a folder and returns its result DataFrame.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the tables as
``<name>.parquet``.  Jobs pin the session time zone to UTC.
"""
