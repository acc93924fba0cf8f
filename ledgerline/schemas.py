"""Declared schemas of the input tables and of the main outputs.

Schemas are always declared, never inferred: a log carries no schema of its own,
and inference would read the data twice and drift with it.
"""

from pyspark.sql import types as T

# A record of a partitioned message log: transaction log and category log.
LOG = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("log_time", T.TimestampType()),
])

# A record of the two compacted totals logs, stored together with the topic name.
TOTAL_LOG = T.StructType([T.StructField("topic", T.StringType())] + LOG.fields)

# Key:value text lines for bulk loading category codes.
CATEGORY_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Change events of the category document collection.
CATEGORY_CHANGES = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("cluster_time", T.TimestampType()),
    T.StructField("operationType", T.StringType()),
    T.StructField("documentKey", T.StructType([T.StructField("_id", T.StringType())])),
    T.StructField("fullDocument", T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("label", T.StringType()),
    ])),
])

# Relational table of raw JSON payloads; id rises in insertion order.
PAYLOAD_ROWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("payload", T.StringType()),
])

# The enriched transaction document collection.
DOCUMENTS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("occurred", T.LongType()),
])

# Names of the logs (topics) the application reads and writes.
TRANSACTIONS_TOPIC = "transaction-topic"
CATEGORIES_TOPIC = "category-topic"
ENHANCED_TRANSACTIONS_TOPIC = "enhanced-transaction-topic"
TOTALS_TOPIC = "customer-total-topic"
ROLLING_TOTALS_TOPIC = "customer-rolling-total-topic"

# Table name -> declared schema, for the tables read by name from a folder.
TABLES = {
    "txn_log": LOG,
    "category_log": LOG,
    "total_log": TOTAL_LOG,
    "category_lines": CATEGORY_LINES,
    "category_changes": CATEGORY_CHANGES,
    "payload_rows": PAYLOAD_ROWS,
    "document_store": DOCUMENTS,
}

# A decoded transaction, identified by its log position.
TRANSACTION_FIELDS = ["customer", "amount", "category", "occurred"]
