"""End-to-end jobs over a folder of parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns its result as a DataFrame.
Parameters that a data team would tune are keyword arguments with the
documented defaults.
"""
