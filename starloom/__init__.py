"""starloom: load nested JSON job postings into a Parquet star schema with Spark.

The package is organised by role:

- ``functions``: column expressions shared by every loader (normalisation,
  date keys, surrogate keys, export formats).
- ``sources``: reading and writing tables, the raw JSON lake, the control log
  and the catalog.
- ``operators``: reusable relational building blocks (new-member detection,
  key lookups, grain de-duplication, integrity checks, connected components).
- ``plans``: the job-postings model and the reports and loads built on it.
- ``streaming``: Structured Streaming versions of the lake loads.
"""
