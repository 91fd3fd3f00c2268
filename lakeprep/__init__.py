"""lakeprep: turn raw user-record drops into typed, queryable lake tables with Spark.

The package is a set of plain functions over Spark DataFrames:

* ``sources``   read and write the lake layers (CSV drops, Parquet, JSON, catalog tables)
                and split raw CSV file contents into records;
* ``functions`` column expressions that read raw strings as typed values;
* ``operators`` deduplication, versioning, profiling and type-mapping transforms;
* ``plans``     end-to-end jobs that compose the above and write their results;
* ``streaming`` Structured Streaming versions of the ingestion jobs.

Every transform is lazy and built from Spark's own expressions, so the same code runs
on a laptop or on a cluster.
"""

__version__ = "0.1.0"
