"""quarry: data-cleaning and analytics jobs for business tables, written for Apache Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``quarry.functions``  column expressions (exact cents, text normalization, calendar parts)
* ``quarry.sources``    readers and writers (tables, CSV, JSON documents, JDBC, bulk-index files)
* ``quarry.operators``  checks, cleaning, metrics, cohorts, trends, catalog merging, user flattening
* ``quarry.plans``      whole jobs that read named tables from a folder and compose the operators
* ``quarry.streaming``  incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
