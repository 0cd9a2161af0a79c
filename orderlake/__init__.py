"""orderlake: an order-analytics pipeline built on Spark DataFrames.

Orders arrive as a source file, travel as JSON messages on a topic, land as
small CSV batch files, load into a typed raw table and are refined into
bronze, silver and gold (a star schema).  Quality checks guard gold, and
reports answer the sales questions (revenue by day, country and category,
top customers and products, payment and status mix).

Sub-packages:

* ``functions``  reusable ``Column`` expressions: measures, validation rules,
  CSV and JSON text handling.
* ``operators``  ``DataFrame -> DataFrame`` steps: cleansing, star schema,
  reports, quality checks and diagnostics.
* ``sources``    readers and writers: tables, the source file, the topic,
  landed files and the loader.
* ``streaming``  Structured Streaming jobs: landing, retries, streaming silver.
* ``plans``      composed jobs: layer builds, upserts, the daily increment.
* ``jobs``       one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
