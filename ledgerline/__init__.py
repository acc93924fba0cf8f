"""ledgerline: account-activity analytics on Spark DataFrames and Structured Streaming.

From a log (or a stream) of payment records the library computes each customer's
balance and spend per time window, both as final tables and as an update after
every record; replaces category codes with labels from a lookup that changes
over time; ingests JSON payloads and quarantines bad ones; drops repeated
deliveries; compacts changelogs; and writes keyed logs and document tables.

Layout:

* ``functions`` - column expressions for the wire formats (UTF-8, JSON, 8-byte longs, time).
* ``sources``   - readers and decoders of the input tables and logs.
* ``operators`` - DataFrame -> DataFrame transformations (totals, enrichment, compaction).
* ``sinks``     - encoders and writers of logs and document collections.
* ``streaming`` - the same work as incremental Structured Streaming queries.
* ``plans``     - ready-to-run jobs ``job(spark, tables_dir) -> DataFrame``.
"""

__version__ = "0.1.0"
