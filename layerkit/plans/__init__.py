"""The directory pipeline's jobs.

Every job takes a SparkSession and the folder holding the feed's tables
(``brewery_raw``, ``api_pages``, ``load_runs``, ``task_attempts``,
``subdivisions``, each a Parquet file named after the table) and returns a
DataFrame. Jobs that land a layer write it under the session's shared work
folder (see :mod:`layerkit.workspace`) and return what reads back.
"""
