"""cardwatch: card-payment fraud and customer analytics on Apache Spark.

The library turns a card-payment feed into per-card velocity, gap, calendar
and distance features, prepares and splits training matrices, trains and
evaluates boosted-tree fraud models, scores tables and streams, and segments
bank customers. Everything is expressed with DataFrames, Spark SQL, MLlib
and Structured Streaming so that it runs unchanged from a laptop to a large
cluster.

Sub-packages:

* ``sources``   - declared schemas, table readers, CSV and JDBC input/output
* ``functions`` - column expressions (UTC calendar, rounding, text rendering)
* ``operators`` - reusable DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end jobs composed from the operators
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
