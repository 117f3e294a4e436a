"""tessera: batch analytics and machine learning over tables, built on PySpark.

The library is a set of functions from DataFrames to DataFrames:

* ``tessera.sources``   reading tables (Parquet, CSV, tolerant CSV) and writing them back;
* ``tessera.functions`` column expressions (unit conversion, locale dates, sizes, tokens, tags, hashing);
* ``tessera.operators`` reusable operators (top rows per group, latest row per key, band joins,
  density clustering, connected components, evaluation metrics);
* ``tessera.plans``     the analysis jobs, one module per dataset;
* ``tessera.streaming`` incremental versions of the aggregations over file streams.

Every job exposes a DataFrame-level function and a ``(spark, data_dir)`` function that reads the
named Parquet tables from ``data_dir``.
"""

__version__ = "0.1.0"
