"""Document collections stored as Parquet snapshots: append, upsert, delete, shape.

Files of a collection are never modified: a job reads the current snapshot and
writes a new one to a fresh folder, so a failed or repeated run never corrupts the
snapshot being read. Ids are derived from log positions, which makes a rerun or a
retried task write the same documents again instead of duplicates.

A collection too large to be written anew for each change is split into buckets by
a hash of the id (:func:`create_buckets`). A change then writes only the buckets that
hold a changed document and puts all of them in place with one commit.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ledgerline.schemas import DOCUMENTS
from ledgerline.sinks import versions

DOC_FIELDS = ["customer", "amount", "category", "occurred"]
# Buckets of a collection that is changed in place.
BUCKETS = 64


def position_id(partition: Column, offset: Column) -> Column:
    """Document id of a log position: decimal partition, ':', decimal offset (e.g. "4:17")."""
    return F.concat(partition.cast("string"), F.lit(":"), offset.cast("string"))


# Prefix of the ids of appended documents.
APPENDED_PREFIX = "e:"


def appended_id(partition: Column, offset: Column, run: str) -> Column:
    """Id of a document that an append run adds for a log position ("e:4:17:9f3c").

    A retry within the run gives the same id, another run a new one; neither can clash
    with position ids ("4:17") or 24-digit object ids."""
    return F.concat(F.lit(APPENDED_PREFIX), position_id(partition, offset), F.lit(f":{run}"))


def as_documents(tx: DataFrame, id_col: Column) -> DataFrame:
    """Transactions as documents ``_id, customer, amount, category, occurred``."""
    return tx.select(id_col.alias("_id"), *DOC_FIELDS)


def append_documents(collection: DataFrame, docs: DataFrame, id_prefix: str | None = None) -> DataFrame:
    """The collection with ``docs`` added; a document whose id is already present is
    not added again, so appending the same rows twice is harmless.

    When all new ids start with ``id_prefix``, only existing ids with that prefix can
    clash; the check then reads just those (the prefix filter reaches the scan).
    """
    existing = collection.select("_id")
    if id_prefix is not None:
        existing = existing.where(F.col("_id").startswith(id_prefix))
    new = docs.join(existing, "_id", "left_anti")
    return collection.select("_id", *DOC_FIELDS).unionByName(new.select("_id", *DOC_FIELDS))


def upsert_documents(collection: DataFrame, docs: DataFrame, delete_ids: DataFrame | None = None) -> DataFrame:
    """The collection after replacing documents by id, inserting new ids and removing
    ``delete_ids`` (a column ``_id``). Old documents not named stay unchanged."""
    touched = docs.select("_id")
    if delete_ids is not None:
        touched = touched.unionByName(delete_ids.select("_id"))
    kept = collection.join(touched, "_id", "left_anti")
    return kept.select("_id", *DOC_FIELDS).unionByName(docs.select("_id", *DOC_FIELDS))


def shape_documents(
    docs: DataFrame,
    projection: str = "none",
    fields: Iterable[str] = (),
    rename: Mapping[str, str] | None = None,
    rename_regex: Iterable[tuple[str, str]] = (),
) -> DataFrame:
    """Project and rename fields before a write; ``_id`` is always kept.

    ``projection`` is "none", "allowlist" (keep only ``fields``) or "blocklist"
    (drop ``fields``). ``rename`` maps old to new names; ``rename_regex`` holds
    (pattern, replacement) pairs applied to names that the mapping left alone.
    """
    fields = list(fields)
    if projection == "allowlist":
        cols = [c for c in docs.columns if c == "_id" or c in fields]
    elif projection == "blocklist":
        cols = [c for c in docs.columns if c == "_id" or c not in fields]
    elif projection == "none":
        cols = list(docs.columns)
    else:
        raise ValueError(f"unknown projection type {projection!r}")
    rename = dict(rename or {})
    out = []
    for c in cols:
        name = c
        if c != "_id":
            if c in rename:
                name = rename[c]
            else:
                for pattern, repl in rename_regex:
                    name = re.sub(pattern, repl, name)
        out.append(F.col(c).alias(name))
    return docs.select(*out)


def write_collection(collection: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a complete snapshot of a collection to a new folder and return the path.

    ``fmt`` is any file format Spark writes ("parquet", "json", ...); a document-store
    connector can be substituted by its format name and options.
    """
    collection.write.mode("errorifexists").format(fmt).save(path)
    return path


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt != "parquet":
        reader = reader.schema(DOCUMENTS)
    return reader.load(path)


def bucket_of(doc_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(buckets)).cast("int")


def _write_buckets(docs: DataFrame, base: str, buckets: int, touched: Collection[int]) -> None:
    """Write the whole content of the ``touched`` buckets to new folders and put them in place together."""
    spark, folder = docs.sparkSession, f"{base}/data/{uuid.uuid4().hex}"
    # Adaptive execution splits large buckets into several files and joins the writing of small ones.
    rows = docs.select("_id", *DOC_FIELDS, bucket_of(F.col("_id"), buckets).alias("bucket")).hint("rebalance", "bucket")
    rows.write.partitionBy("bucket").parquet(folder)
    filled = {row[0] for row in spark.read.schema("bucket int").parquet(folder).distinct().collect()}
    versions.commit(spark, base, {str(k): f"{folder}/bucket={k}" if k in filled else "" for k in touched})


def create_buckets(docs: DataFrame, base: str, buckets: int = BUCKETS) -> None:
    """Write ``docs`` as a collection under ``base`` (a new folder) that can be changed bucket by bucket."""
    _write_buckets(docs, base, buckets, range(buckets))


def read_buckets(spark: SparkSession, base: str, only: Collection[int] | None = None) -> DataFrame:
    """The collection as of its last commit, or only some buckets of it."""
    _, parts = versions.latest(spark, base)
    folders = [folder for k, folder in parts.items() if folder and (only is None or int(k) in only)]
    return spark.read.schema(DOCUMENTS).parquet(*folders) if folders else spark.createDataFrame([], DOCUMENTS)


def upsert_buckets(spark: SparkSession, base: str, docs: DataFrame, delete_ids: DataFrame | None = None) -> list[int]:
    """Replace, insert and delete documents of a bucketed collection as :func:`upsert_documents` does.

    Only buckets with an id of ``docs`` or ``delete_ids`` are read and written; returns their numbers. Both inputs
    are read twice, so pass written tables where they are costly.
    """
    buckets = len(versions.latest(spark, base)[1])
    ids = docs.select("_id") if delete_ids is None else docs.select("_id").union(delete_ids.select("_id"))
    touched = sorted(row[0] for row in ids.select(bucket_of(F.col("_id"), buckets)).distinct().collect())
    if touched:
        _write_buckets(upsert_documents(read_buckets(spark, base, touched), docs, delete_ids), base, buckets, touched)
    return touched


def relabelled(collection: DataFrame, enriched: DataFrame) -> DataFrame:
    """The documents whose category differs from that of their log record in ``enriched``, with that category.

    A document belongs to the record whose position its id spells; all its other fields stay.
    """
    current = enriched.select(position_id(F.col("partition"), F.col("offset")).alias("_id"), F.col("category").alias("_current"))
    changed = collection.join(current, "_id").where(~F.col("category").eqNullSafe(F.col("_current")))
    return changed.select("_id", *(F.col("_current").alias(c) if c == "category" else F.col(c) for c in DOC_FIELDS))


def _listed(path: tuple[str, ...], patterns: Iterable[tuple[str, ...]]) -> bool:
    """Whether a pattern names exactly this path; ``*`` stands for one field name."""
    return any(len(p) == len(path) and all(own in ("*", name) for own, name in zip(p, path)) for p in patterns)


def shape_nested(docs: DataFrame, projection: str = "none", paths: Iterable[str] = (),
                 rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep, drop or rename fields at any depth of nested documents.

    A path such as ``fullDocument.label`` names a field, ``*`` in it stands for exactly one field name, and names
    compare exactly. ``projection`` is "none", "allowlist" (keep only ``paths``, with the objects around them) or
    "blocklist" (drop them); an object stands for all its fields. ``rename`` maps paths, in old names, to new names;
    the first that fits counts, and the field stays in its object. Null objects stay null. Objects left without
    any field are dropped.
    """
    if projection not in ("none", "allowlist", "blocklist"):
        raise ValueError(f"unknown projection type {projection!r}")
    patterns = [tuple(path.split(".")) for path in paths]
    names = {tuple(path.split(".")): name for path, name in (rename or {}).items()}

    def shaped(value: Column, kind: DataType, path: tuple[str, ...], kept: bool) -> Column | None:
        """The field under its new name, or None if nothing of it remains."""
        listed = _listed(path, patterns)
        if listed and projection == "blocklist":
            return None
        kept = kept or listed
        if isinstance(kind, StructType):
            fields = [shaped(value.getField(f.name), f.dataType, (*path, f.name), kept) for f in kind]
            fields = [field for field in fields if field is not None]
            if not fields:
                return None
            value = F.when(value.isNotNull(), F.struct(*fields))
        elif not kept:
            return None
        return value.alias(next((name for pattern, name in names.items() if _listed(path, [pattern])), path[-1]))

    columns = [shaped(docs[f"`{f.name}`"], f.dataType, (f.name,), projection != "allowlist") for f in docs.schema]
    return docs.select(*(column for column in columns if column is not None))
