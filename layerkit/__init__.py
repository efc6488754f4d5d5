"""layerkit: layered (bronze, silver, gold) batch and streaming pipelines on Spark.

The package is a set of plain functions from DataFrame to DataFrame:

- ``sources``    read and write the layers: JSON lines, partitioned Parquet, JDBC,
                 raw API responses.
- ``functions``  column expressions: null-safe equality, text normalisation,
                 phone, postal code, website and coordinate parsing.
- ``operators``  reusable DataFrame operators: projection, grouped counts,
                 profiling, latest-version selection, connected components,
                 spatial neighbours, sampling.
- ``plans``      the directory pipeline's jobs, each taking a folder of tables.
- ``streaming``  Structured Streaming versions of the ingestion and upsert jobs.

The caller owns the SparkSession; no function changes its configuration.
"""

__version__ = "0.1.0"
