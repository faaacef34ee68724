"""docketflow: case-event ingestion and follow-up reminders on Apache Spark.

Case events arrive from a document store and a CRM, by batch pull or by
stream.  They are landed raw, normalised into one versioned canonical
history, reduced to the latest state of every business key, and turned into
reminder messages for attorneys whose cases have been quiet for longer than
a configurable delay.  Everything is expressed with DataFrames and Spark SQL
over Parquet so that Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
