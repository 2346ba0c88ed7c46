"""cabflow: taxi-trip analytics on Apache Spark.

Batch and streaming jobs over raw trip records, written as composable
DataFrame operations:

* ``cabflow.sources``   - readers: Parquet tables, raw CSV export lines, seeds, Avro, message topics
* ``cabflow.sinks``     - writers: Parquet lakes, managed tables, JDBC loads
* ``cabflow.functions`` - column expressions: codes, keys, message codecs
* ``cabflow.operators`` - DataFrame -> DataFrame building blocks: cleaning, dedup, joins, checks
* ``cabflow.plans``     - the jobs: staging and star models, revenue reports, lake loads
* ``cabflow.streaming`` - Structured Streaming jobs over ride message topics
* ``cabflow.ml``        - the tip regression model and its evaluation

Every job takes the folder that holds the source tables and returns a lazy
DataFrame; nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
