"""End-to-end jobs over a data folder of play-count splits.

Every job takes ``(spark, data_dir)`` -- the folder holding
``plays_train.parquet``, ``plays_validation.parquet`` and
``plays_test.parquet`` -- and returns a DataFrame.  Jobs that write tables
take an output folder and default to a fresh one below the shared
checkpoint folder.
"""
