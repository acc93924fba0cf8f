"""Near-duplicate documents: MinHash with banding, verified links and connected components.

1. Every whole text becomes a set of word shingles; texts with equal sets share one node.
2. Each node gets HASHES universal hash minima. Nodes that agree in a whole band of minima meet in a bucket.
3. Every member of a bucket is compared with one centre, a different one in each band: first by signature, then
   on the full shingle sets. Components of these links swallow large groups of copies in few comparisons.
4. Where documents that met directly or through others are still in different components, blocks of them are
   compared on their full shingle sets, so that no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ledgerline.llm.components import connected_components
from ledgerline.llm.staging import staged
from ledgerline.llm.text import shingle_set
from ledgerline.operators.joins import bounded_broadcast

SHINGLE_WORDS = 5
# Two texts at the threshold of 0.8 miss each other in all bands with a chance below 1 in 10,000 (0.85: 1 in 10^6).
BANDS, ROWS = 48, 8
HASHES = BANDS * ROWS
# Signatures estimate the similarity within 0.02 (one standard error); pairs this far below the threshold are out.
SLACK = 0.12
_STEP = 1024
# Documents in one block of the last comparison, and shingles that it compares at a time.
BLOCK = 1000
_COLUMNS = 4096
_random = np.random.default_rng(20170611)
_FACTORS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """HASHES minima over a non-empty shingle set, each under its own universal hash function."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32) ^ shingles.astype(np.uint32)
    for start in range(0, len(folded), _STEP):
        hashed = _FACTORS[:, None] * folded[None, start : start + _STEP] + _OFFSETS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def _sketches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for text in frame["text"]:
            shingles = shingle_set(text, SHINGLE_WORDS)
            if len(shingles):
                minima = signature(shingles)
                rows = minima.reshape(BANDS, ROWS)
                bands = [xxh3_64_intdigest(row.tobytes(), k) for k, row in enumerate(rows)]
                # One byte of each minimum is enough to estimate the similarity.
                out.append((len(shingles), xxh3_128_digest(shingles.tobytes()), (minima >> np.uint32(3)).astype(np.uint8).tobytes(),
                            np.array(bands, np.uint64).view(np.int64)))
            else:
                out.append((0, None, None, None))
        yield pd.DataFrame(out, columns=["n_shingles", "same", "minima", "bands"]).assign(doc_id=frame["doc_id"])


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"node": frame["doc_id"], "shingles": [shingle_set(text, SHINGLE_WORDS).tobytes() for text in frame["text"]]})


@F.pandas_udf(DoubleType())
def _signature_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    equal = [np.count_nonzero(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8)) for x, y in zip(a, b)]
    return pd.Series((np.array(equal, float) / HASHES - 1 / 256) / (1 - 1 / 256))


@F.pandas_udf(LongType())
def _shared(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)) for x, y in zip(a, b)],
                     dtype="int64")


def _both_sides(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """``pairs`` (u, v) with the value of ``table`` for either node, as ``a`` and ``b``."""
    pairs = bounded_broadcast(pairs)
    first, second = (table.join(pairs, table["node"] == pairs[side]).select("u", "v", F.col(value).alias(name)) for side, name in (("u", "a"), ("v", "b")))
    return first.join(second, ["u", "v"])


def _shingles(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and its full shingle set, for the documents in ``nodes``."""
    wanted = bounded_broadcast(nodes.select(F.col("node").alias("wanted")))
    return docs.join(wanted, docs["doc_id"] == wanted["wanted"], "left_semi").mapInPandas(_sets, "node long, shingles binary")


def _links(pairs: DataFrame, minima: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    likely = staged(_both_sides(pairs, minima, "minima").where(_signature_similarity("a", "b") >= percent / 100 - SLACK).select("u", "v").distinct(), "pairs")
    sets = staged(_shingles(docs, likely.select(F.col("u").alias("node")).union(likely.select("v")).distinct()), "shingles")
    shared, union = F.col("shared"), F.col("total") - F.col("shared")
    sized = _both_sides(likely, sets, "shingles").select(
        "u", "v", _shared("a", "b").alias("shared"), ((F.octet_length("a") + F.octet_length("b")) / 8).cast("long").alias("total"))
    return staged(sized.where(shared * 100 >= union * percent).select("u", "v"), "links")


def _fewest_edges(pairs: DataFrame) -> DataFrame:
    """Edges that connect the same nodes as ``pairs`` (u, v, linked): u and its other partners with the smallest partner.

    No u has more than BANDS partners. The members of a large group share theirs, so nearly one edge a member is left.
    """
    stars = pairs.groupBy("linked", "u").agg(F.array_sort(F.collect_set("v")).alias("partners"))
    others = F.concat(F.array("u"), F.slice("partners", 2, BANDS))
    return stars.select("linked", F.explode(others).alias("u"), F.col("partners")[0].alias("v")).distinct()


def _common(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set of ``first`` shares with each of ``second``."""
    sets = [*first, *second]
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(first), len(second)), np.float32)
    for start in range(0, int(column[-1]) + 1, _COLUMNS):
        low, high = np.searchsorted(column, [start, start + _COLUMNS])
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        total += has[: len(first)] @ has[len(first) :].T
    return total


def _links_of_blocks(percent: int):
    """Pairs of components that a link between two blocks of a family connects."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first, second = (group[group["block"] == group[side].iat[0]] for side in ("one", "other"))
        sets = [[np.frombuffer(x, np.uint64) for x in part["shingles"]] for part in (first, second)]
        shared = _common(*sets)
        sizes = [np.array([len(x) for x in own], np.float32) for own in sets]
        near = shared * 100 >= (sizes[0][:, None] + sizes[1][None, :] - shared) * percent
        near &= first["component"].to_numpy()[:, None] != second["component"].to_numpy()[None, :]
        u, v = np.nonzero(near)
        return pd.DataFrame({"u": first["component"].to_numpy()[u], "v": second["component"].to_numpy()[v]}).drop_duplicates()

    return compare


def _joined_components(families: DataFrame, found: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Components of ``found`` that links within a family join: each as ``part``, with the ``whole`` it belongs to."""
    placed = families.select("node", F.col("component").alias("family")).join(found, "node", "left").select(
        "node", "family", F.coalesce("component", "node").alias("component"))
    mixed = staged(placed.groupBy("family").agg(F.count("*").alias("size"), F.min("component").alias("a"), F.max("component").alias("b")).where(
        "a != b").select("family", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")), "mixed")
    rest = staged(placed.join(bounded_broadcast(mixed), "family").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "unsettled")
    met = _shingles(docs, rest).join(bounded_broadcast(rest), "node").withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sides = met.select("family", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block", "component", "shingles")
    missing = sides.groupBy("family", "one", "other").applyInPandas(_links_of_blocks(percent), "u long, v long")
    return connected_components(missing).select(F.col("node").alias("part"), F.col("component").alias("whole"))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Near-duplicate groups of ``docs`` (``doc_id`` long, ``text``); other columns are ignored.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct shingles of the whole text),
    ``component_id`` (smallest doc_id reachable over links of at least ``percent`` similarity) and ``kept``
    (whether that is the document itself). Texts without words link with nothing. Repeated rows of one
    document are one node. A row without an id has no component and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = staged(docs.mapInPandas(_sketches, "doc_id long, n_shingles long, same binary, minima binary, bands array<long>"), "sketches")
    groups = staged(sketches.where("same is not null and doc_id is not null").groupBy("same").agg(F.min("doc_id").alias("node")), "groups")
    minima = sketches.select(F.col("doc_id").alias("node"), "minima")
    nodes = bounded_broadcast(groups.select("node"))
    members = sketches.join(nodes, sketches["doc_id"] == nodes["node"], "left_semi").select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    # Dealt by band once, for finding the buckets and for joining them.
    members = members.where("band is not null").repartition("band")
    # The member with the least (id xor band) is a bucket's centre: a different one in each band.
    turned: Column = F.col("node").bitwiseXOR(F.col("band"))
    buckets = members.groupBy("band").agg(F.min(turned).alias("least"), F.count("*").alias("size")).where("size > 1").select(
        F.col("band").alias("bucket"), F.col("least").bitwiseXOR(F.col("band")).alias("centre"))
    met = members.join(buckets, F.col("band") == F.col("bucket")).where("node != centre")
    # Each pair once. The centre of one of its buckets is v, so no u has more than BANDS pairs.
    ends = met.groupBy(F.least("node", "centre").alias("low"), F.greatest("node", "centre").alias("high")).agg(F.min("node").alias("u"))
    pairs = staged(ends.select("u", F.when(F.col("u") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("v")), "met")
    links = _links(pairs, minima, docs, percent)
    # Documents that met, directly or through others, and those that links connect.
    edges = _fewest_edges(pairs.withColumn("linked", F.lit(False)).union(links.withColumn("linked", F.lit(True))))
    reached = connected_components(edges, ["linked"])
    families, found = reached.where("not linked").drop("linked"), bounded_broadcast(reached.where("linked").drop("linked"))
    joined = bounded_broadcast(_joined_components(families, found, docs, percent))

    parts = groups.join(found, "node", "left").select("same", F.coalesce("component", "node").alias("own"))
    components = parts.join(joined, parts["own"] == joined["part"], "left").select(F.col("same").alias("set"), F.coalesce("whole", "own").alias("reached"))
    return sketches.join(components, F.col("same") == F.col("set"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("reached", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("reached", "doc_id"), F.lit(True)).alias("kept"))
