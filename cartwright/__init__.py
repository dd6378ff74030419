"""cartwright: e-commerce event analytics and warehouse jobs on Apache Spark.

The package turns behaviour, order and payment events into windowed traffic,
revenue, inventory and fraud summaries, quarantines malformed messages, and
maintains two star-schema warehouses (an event warehouse with incremental
merges and a marketplace warehouse with review history).

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst can prune columns, push filters into
the Parquet scan and plan partial aggregation before each shuffle.  Jobs that
read a folder of tables take that folder as an argument.
"""

__version__ = "0.1.0"
