"""Merkle manifest of a dataset: one root digest for all records, and a proof for each of them.

Records are the leaves of a binary tree per language; the trees' roots, in order of language, are the leaves of a
last tree. Builders take aligned blocks of leaves and append every node to a log as soon as it is complete, so a
node follows all nodes below it. Where a node lies in such a log follows from the sizes of the subtrees before it,
so the siblings that prove a record are read by address. The last nodes of the blocks are the leaves of the next
layer of blocks, which has 1/256 of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.operators.joins import bounded_broadcast

# A builder's block has 2 ** BLOCK_HEIGHT leaves.
BLOCK_HEIGHT = 8
_BLOCK = "tree string, block long, total long, ids array<string>, received array<string>, log array<string>"
# Signs before each step of a path: sibling to the left, sibling to the right, no sibling.
_LEFT, _RIGHT, _ALONE = "<", ">", "="


def digest(*fields: Column) -> Column:
    """SHA-256 of a record's fields, each as its UTF-8 byte count, a colon and its value, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def _joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def place(level: int, index: int, leaves: int) -> int:
    """Position in the log of the ``index``-th node of a level (leaves: level 0), in a tree of so many leaves.

    Before leaf k, k leaves and the k - popcount(k) inner nodes that they complete have been written.
    """
    last = min((index + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def completed(leaves: list[str], height: int) -> list[str]:
    """Log of all nodes of a tree in the order in which they are complete; a node without a sibling is hashed alone."""
    log: list[str] = []
    for k, leaf in enumerate(leaves):
        log.append(leaf)
        level = 0
        while level < height and (k >> level & 1 or k == len(leaves) - 1):
            index = k >> level
            left = [log[place(level, index - 1, len(leaves))]] if index & 1 else []
            log.append(_joined(*left, log[-1]))
            level += 1
    return log


def path(log: list[str], leaf: int, leaves: int, height: int) -> str:
    """Steps from a leaf to the root: a sign for the side of the sibling, then its digest."""
    steps = []
    for level in range(height):
        index = leaf >> level
        sibling = index ^ 1
        steps.append(_ALONE if sibling << level >= leaves else (_LEFT if index & 1 else _RIGHT) + log[place(level, sibling, leaves)])
    return "".join(steps)


def fold(leaf: str, steps: str) -> str:
    """The root that a leaf and the steps of its path lead to."""
    at = 0
    while at < len(steps):
        sign = steps[at]
        sibling = "" if sign == _ALONE else steps[at + 1 : at + 65]
        leaf = _joined(sibling, leaf) if sign == _LEFT else _joined(leaf, sibling)
        at += 1 + len(sibling)
    return leaf


def _height(total: int) -> int:
    """Height of the blocks of a tree with so many leaves; only a tree of one block may be lower."""
    return min((int(total) - 1).bit_length(), BLOCK_HEIGHT)


def _ranked(leaves: DataFrame, order: list[Column]) -> DataFrame:
    """``leaves`` (tree, id, leaf, received) with their rank in their tree and its ``total`` of leaves."""
    ordered = leaves.repartitionByRange(F.col("tree"), *order).sortWithinPartitions(F.col("tree"), *order)
    table = staged(ordered.withColumn("at", F.monotonically_increasing_id()), "merkle_leaves")
    shard = F.shiftright("at", 33)
    # One row per task and tree: its leaves count on from those of earlier tasks.
    counts = staged(table.groupBy("tree", shard.alias("shard")).agg(F.count("*").alias("n"), F.min("at").alias("first")), "merkle_counts")
    starts = counts.selectExpr(
        "tree as of_tree", "shard", "sum(n) over (partition by tree) as total",
        "coalesce(sum(n) over (partition by tree order by shard rows between unbounded preceding and 1 preceding), 0) - first as shift")
    joined = table.join(bounded_broadcast(starts), F.col("tree").eqNullSafe(F.col("of_tree")) & (shard == F.col("shard")))
    return joined.select("tree", (F.col("at") + F.col("shift")).alias("rank"), "total", "id", "leaf", "received")


def _blocks(ranked: DataFrame) -> DataFrame:
    """The builders' logs, one row per block."""

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            logs = [completed(list(leaves), _height(total)) for leaves, total in zip(frame["leaves"], frame["total"])]
            yield frame.drop(columns="leaves").assign(log=logs)

    members = F.sort_array(F.collect_list(F.struct("rank", "id", "received", "leaf")))
    blocks = ranked.groupBy("tree", F.shiftright("rank", BLOCK_HEIGHT).alias("block"), "total").agg(members.alias("m"))
    return blocks.select("tree", "block", "total", F.col("m.id").alias("ids"), F.col("m.received").alias("received"),
                         F.col("m.leaf").alias("leaves")).mapInPandas(build, _BLOCK)


def _climb(ranked: DataFrame) -> list[DataFrame]:
    """Layers of blocks from the leaves up, until each tree is one block."""
    layers = [staged(_blocks(ranked), "merkle_log")]
    while layers[-1].where("block > 0").limit(1).count():
        above = layers[-1].select("tree", F.col("block").alias("rank"), F.ceil(F.col("total") / (1 << BLOCK_HEIGHT)).alias("total"),
                                  F.col("block").cast("string").alias("id"), F.element_at("log", -1).alias("leaf"),
                                  F.lit(None).cast("string").alias("received"))
        layers.append(staged(_blocks(above), "merkle_log"))
    return layers


def _descend(layers: list[DataFrame], top: DataFrame) -> DataFrame:
    """The path of every leaf; ``top`` (of_tree, of_block, above) has the steps from each tree's root onwards."""

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for tree, total, ids, received, log, above in frame.itertuples(index=False):
                log, n = list(log), len(ids)
                paths = [path(log, k, n, _height(total)) + above for k in range(n)]
                yield pd.DataFrame({"tree": tree, "id": ids, "received": received, "leaf": [log[place(0, k, n)] for k in range(n)], "path": paths})

    for k, layer in enumerate(reversed(layers)):
        known = layer.join(bounded_broadcast(top), F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block")))
        found = known.select("tree", "total", "ids", "received", "log", "above").mapInPandas(
            walk, "tree string, id string, received string, leaf string, path string")
        if k < len(layers) - 1:
            top = staged(found.select(F.col("tree").alias("of_tree"), F.col("id").cast("long").alias("of_block"), F.col("path").alias("above")), "merkle_paths")
    return found


def prove(records: DataFrame) -> DataFrame:
    """The manifest's digests and a proof for every record, checked against the record as received later.

    ``records`` has ``doc_id`` (long), ``lang``, ``leaf`` (the record's digest when the manifest was built) and
    ``received`` (its digest now; see ``digest``). Leaves ascend by doc_id within a language, nulls first; records
    that share an id ascend by leaf, so repeated rows are leaves of their own. Further columns are ignored. An
    empty table gives no rows.

    Returns ``doc_id``, ``lang``, ``leaf``, ``subroot`` (of the language), ``root``, ``path`` (steps to the root: ``<``
    or ``>`` and the digest of a sibling on that side, ``=`` without one), ``folded_root`` (where the received
    record leads) and ``verified``.
    """
    leaves = records.select(F.col("lang").alias("tree"), F.col("doc_id").cast("string").alias("id"), "leaf", "received")
    layers = _climb(_ranked(leaves, [F.col("id").cast("long"), F.col("leaf")]))
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.element_at("log", -1).alias("leaf"),
                                 F.element_at("log", -1).alias("received"))
    trunk = _climb(_ranked(subroots, [F.col("id")]))
    start = trunk[-1].select(F.col("tree").alias("of_tree"), F.col("block").alias("of_block"), F.lit("").alias("above"))
    languages = staged(_descend(trunk, start), "merkle_languages")
    found = _descend(layers, languages.select(F.col("id").alias("of_tree"), F.lit(0).cast("long").alias("of_block"), F.col("path").alias("above")))

    @F.pandas_udf("string")
    def folded(received: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([fold(leaf, steps) for leaf, steps in zip(received, paths)], dtype=object)

    root = trunk[-1].select(F.element_at("log", -1)).first()
    subroots = languages.select(F.col("id").alias("of_tree"), F.col("leaf").alias("subroot"))
    known = found.join(bounded_broadcast(subroots), F.col("tree").eqNullSafe(F.col("of_tree")))
    checked = known.select(F.col("id").cast("long").alias("doc_id"), F.col("tree").alias("lang"), "leaf", "subroot",
                           F.lit(root and root[0]).cast("string").alias("root"), "path", folded("received", "path").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def siblings_digest(steps: Column) -> Column:
    """One digest for the siblings in a path, from the leaf to the root."""
    return F.sha2(F.regexp_replace(steps, f"[{_LEFT}{_ALONE}{_RIGHT}]", ""), 256)
