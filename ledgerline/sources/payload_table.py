"""Reading the relational table of JSON payloads from a database.

The table is read split into id ranges: one bounds query, then one range per
partition read in parallel, as a table with a rising primary key allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import PAYLOAD_ROWS


def read_payload_table_jdbc(spark: SparkSession, url: str, table: str, partitions: int,
                            properties: dict | None = None) -> DataFrame:
    """``id, payload`` rows of a database table, read in ``partitions`` id ranges.

    Needs the database's JDBC driver on the class path.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], PAYLOAD_ROWS)
    rows = spark.read.jdbc(
        url, table, column="id", lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions, properties=props,
    )
    return rows.selectExpr("CAST(id AS BIGINT) AS id", "CAST(payload AS STRING) AS payload")
