"""Tables that change together: a commit names the folder of each part, and readers follow the latest commit.

Parts are written to new folders first. The commit is one row in one small file, which appears as a whole or not at
all, so a reader never sees some parts of a run without the others, and a run that fails leaves the earlier parts in
place. Parts that a commit doesn't name stay as they were. A part may also lie in several folders, one per line. One job at a time may commit to a folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_COMMIT = "version long, parts map<string, string>"


def latest(spark: SparkSession, base: str) -> tuple[int, dict[str, str]]:
    """Number of the last commit under ``base`` and the folder of each part; 0 and no parts before the first."""
    try:
        commits = spark.read.schema(_COMMIT).parquet(f"{base}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    last = commits.orderBy("version", ascending=False).first()
    return (last["version"], dict(last["parts"])) if last else (0, {})


def commit(spark: SparkSession, base: str, parts: Mapping[str, str]) -> int:
    """Put the complete folders of ``parts`` in place together and return the commit's number."""
    version, before = latest(spark, base)
    row = spark.createDataFrame([(version + 1, before | dict(parts))], _COMMIT)
    row.coalesce(1).write.mode("append").parquet(f"{base}/commits")
    return version + 1
