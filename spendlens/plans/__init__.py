"""Jobs over a folder of Parquet tables.

Each public function takes ``(spark, data_dir, ...)``, reads the tables it
needs from ``data_dir`` and returns the result DataFrame of one job.
"""
