"""End-to-end jobs over a lake folder holding ``<table>.parquet`` files.

Each job takes ``(spark, lake_dir)``, reads the tables it needs and returns a DataFrame;
jobs that persist results write below the session's shared folder
(``spark.checkpoint.dir``) unless given an explicit destination.
"""
