"""starforge: build and maintain a star-schema warehouse from periodic file drops on Spark.

Layers:
  functions  - column expressions (money, dates, missing-value tokens, measures)
  operators  - DataFrame -> DataFrame building blocks (cleaning, keys, SCD merges)
  sources    - feed readers (tables, CSV, workbooks, JDBC) and the warehouse table store
  plans      - the hospital-finance / occupational-wage model and its named jobs
  streaming  - the same loads driven by Structured Streaming
"""

__version__ = "0.1.0"
