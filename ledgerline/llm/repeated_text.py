"""Removal of long byte strings that other documents hold as well, by merged Burrows-Wheeler transforms.

A suffix order of the whole corpus never exists in one place. Every string of LENGTH bytes is named by the least hash
among its substrings of GRAM bytes, and neighbouring strings of one name form a chunk of text. Equal strings have equal
names, so only the names travel at first: a chunk whose name no other document has holds nothing that repeats, and its
text stays where it is. The other chunks meet in the bucket of their name. There, the chunks of each shard of documents
get a Burrows-Wheeler transform, and the transforms are merged by refining their interleave two bytes at a time: after
LENGTH / 2 steps, suffixes that share LENGTH bytes form one interval, and no suffix has been sorted again. An interval's
smallest document keeps the string.

Chunks that repeat as a whole are sent and merged once, with the smallest document that has them, so a passage in a
third of all documents weighs no more than a few copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 50
GRAM = 16
# Text bytes of one shard of documents, and of the chunks of one bucket, on average. Every shard sends a block to each
# bucket, so both are large; small corpora are dealt out more finely.
SHARD_BYTES = 16 << 20
# Text bytes that are merged at a time, unless one name has more.
MERGED_BYTES = 4 << 20
# Documents without an id come after all others.
LAST = (1 << 63) - 1
_HASH = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(data: bytes) -> np.ndarray:
    """Hash of the GRAM bytes (two words of eight) from each position on."""
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    out = words[:-8] * _HASH
    out += words[8:]
    out ^= out >> np.uint64(31)
    out *= _HASH
    out ^= out >> np.uint64(29)
    return out


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def cut(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of one document: the hash that names the bucket, the first byte and the end.

    Every string of LENGTH bytes lies in exactly one chunk, and equal strings get equal hashes in any document.
    """
    if len(data) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    least = _window_minima(_gram_hashes(data), LENGTH - GRAM + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.append(first[1:], len(least)) + LENGTH - 1


def merge_transforms(shards: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all suffixes of the joined shards in merged order, and the interval of ``length`` bytes of each.

    Each shard is text whose parts end in a zero byte. Its transform comes from its own sorted suffixes, with two
    bytes as one character. The merge starts with one shard after the other. Each step deals the suffixes out by the
    character before them, which puts those that agree in one more character next to each other, and splits the
    intervals that differ in it. ``length`` is even.
    """
    orders, before, begin = [], [], 0
    for shard in shards:
        text = np.frombuffer(shard, np.uint8)
        around = np.concatenate([text, np.resize(text, length)])
        windows = np.lib.stride_tricks.sliding_window_view(around, length)[: len(text)]
        order = np.argsort(np.ascontiguousarray(windows).view(f"V{length}").ravel().view(f"S{length}"), kind="stable")
        orders.append(order + begin)
        before.append(text[order - 2].astype(np.uint16) << 8 | text[order - 1])
        begin += len(text)
    owner = np.repeat(np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), [len(order) for order in orders])
    transforms, interval = np.concatenate(before), np.zeros(begin, np.int32)
    merged = np.empty(begin, np.uint16)
    for _ in range(length // 2):
        merged[np.argsort(owner, kind="stable")] = transforms
        dealt = np.argsort(merged, kind="stable")
        owner, character, interval = owner.take(dealt), merged.take(dealt), interval.take(dealt)
        new = (character[1:] != character[:-1]) | (interval[1:] != interval[:-1])
        interval[0] = 0
        np.cumsum(new, out=interval[1:])
    positions = np.empty(begin, np.int64)
    positions[np.argsort(owner, kind="stable")] = np.concatenate(orders)
    return positions, interval


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _joined(ranges: pd.DataFrame) -> pd.DataFrame:
    """Ranges (doc, start, end) of equal coverage, with those that touch or overlap joined into one."""
    if ranges.empty:
        return ranges
    ranges = ranges.sort_values(["doc", "start"])
    doc, start, end = (ranges[name].to_numpy(np.int64) for name in ("doc", "start", "end"))
    # On one line, each document's bytes come after those of the one before.
    origin = np.cumsum(np.concatenate([[False], doc[1:] != doc[:-1]])) * (end.max() + 1)
    reached = np.maximum.accumulate(origin + end)
    first = np.flatnonzero(np.concatenate([[True], (origin + start)[1:] > reached[:-1]]))
    return pd.DataFrame({"doc": doc[first], "start": start[first], "end": np.maximum.reduceat(end, first)})


def shards_of(size: int) -> int:
    """How many shards, and as many buckets, a corpus of ``size`` text bytes is dealt out to."""
    return int(min(1 + (size >> 20), 64 + size // SHARD_BYTES))


def _bucket(names: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each name, from its upper half; the lower half tells the names of one bucket apart."""
    return ((names >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _groups(sorted_keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    edges = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]])) if len(sorted_keys) else np.zeros(1, int)
    return list(zip(edges[:-1].tolist(), edges[1:].tolist()))


def _cut_all(docs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Name, first byte, end and row of each chunk of a shard's documents."""
    parts = [cut(data) for data in docs["data"]]
    name, start, end = (np.concatenate(column) for column in zip(*parts)) if parts else cut(b"")
    return name, start, end, np.repeat(np.arange(len(parts)), [len(part[0]) for part in parts])


def _names(buckets: int):
    """Task that sends the names of a shard's chunks to their buckets."""

    def run(docs: pd.DataFrame) -> pd.DataFrame:
        names = np.unique(_cut_all(docs)[0])
        bucket = _bucket(names, buckets)
        order = np.argsort(bucket, kind="stable")
        bucket, low = bucket[order], names[order].astype(np.uint32)
        rows = [(int(bucket[a]), low[a:b].tobytes()) for a, b in _groups(bucket)]
        return pd.DataFrame(rows, columns=["bucket", "names"]).assign(shard=docs["shard"].iat[0])

    return run


def _shared_names(group: pd.DataFrame) -> pd.DataFrame:
    """The names of a bucket that several shards have, for each of these shards."""
    sent = [np.unique(np.frombuffer(names, np.uint32)) for names in group["names"]]
    every = np.sort(np.concatenate(sent))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    rows = [(shard, np.intersect1d(names, shared, assume_unique=True).tobytes()) for shard, names in zip(group["shard"].tolist(), sent)]
    return pd.DataFrame([row for row in rows if row[1]], columns=["shard", "names"]).assign(bucket=group["bucket"].iat[0])


def _pack(doc: np.ndarray, start: np.ndarray, size: np.ndarray, texts: list[bytes]) -> bytes:
    """Chunks as one compressed block; sorted documents as differences take little room."""
    columns = [np.diff(doc, prepend=0), start.astype(np.uint32), size.astype(np.uint32)]
    return zstandard.compress(b"".join([len(doc).to_bytes(8, "little"), *(c.tobytes() for c in columns), *texts]), 3)


def _unpack(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """The chunks of a block: documents, starts, sizes and texts."""
    data = zstandard.decompress(block)
    n = int.from_bytes(data[:8], "little")
    start, size = (np.frombuffer(data, np.uint32, n, 8 + at * n).astype(np.int64) for at in (8, 12))
    ends = np.cumsum(size) + 8 + 16 * n
    return np.cumsum(np.frombuffer(data, np.int64, n, 8)), start, size, [data[a:b] for a, b in zip((ends - size).tolist(), ends.tolist())]


def _keys(texts: list[bytes], size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The name of each chunk, and keys with the chunk of each.

    A string of LENGTH bytes holds the GRAM bytes that named it, and as many more right before or after them. The keys
    are hashes of both, so chunks that share a string share a key.
    """
    ends = np.cumsum(size)
    grams = _gram_hashes(b"".join(texts))
    least = np.minimum.reduceat(np.append(grams, np.uint64(0)), np.stack([ends - size, ends - GRAM + 1], axis=1).ravel())[::2]
    named = np.flatnonzero(grams == np.repeat(least, size)[: len(grams)])
    chunk = np.searchsorted(ends, named, side="right")
    before, after = named >= (ends - size)[chunk] + GRAM, named + 2 * GRAM <= ends[chunk]
    first = np.concatenate([named[before] - GRAM, named[after]])
    return least, grams[first] * _HASH + grams[first + GRAM], np.concatenate([chunk[before], chunk[after]])


def _chunks(buckets: int):
    """Task that sends a shard's chunks with shared names to their buckets, and settles at once what repeats within the shard."""
    from xxhash import xxh3_64_intdigest as hash_of

    def run(docs: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        if docs.empty:
            return pd.DataFrame({"bucket": [], "block": [], "doc": [], "start": [], "end": []})
        name, start, end, at = _cut_all(docs)
        ids, data = docs["doc"].to_numpy(np.int64), docs["data"].tolist()
        bucket, doc = _bucket(name, buckets), ids[at]
        elsewhere = [np.frombuffer(names, np.uint32).astype(np.uint64) | np.uint64(b << 32) for b, names in zip(shared["bucket"].tolist(), shared["names"])]
        met = np.isin(bucket.astype(np.uint64) << np.uint64(32) | name & np.uint64(0xFFFFFFFF), np.concatenate(elsewhere)) if elsewhere else np.zeros(len(name), bool)
        order = np.argsort(name, kind="stable")
        for_name = np.flatnonzero(np.concatenate([[True], name[order][1:] != name[order][:-1]])) if len(name) else order
        if len(name):
            several = np.minimum.reduceat(doc[order], for_name) < np.maximum.reduceat(doc[order], for_name)
            met[order] |= np.repeat(several, np.diff(np.append(for_name, len(name))))
        start, end, at, doc, bucket = start[met], end[met], at[met], doc[met], bucket[met]
        same = np.fromiter((hash_of(data[k][s:e]) for k, s, e in zip(at.tolist(), start.tolist(), end.tolist())), np.uint64, len(at))
        table = pd.DataFrame({"bucket": bucket, "same": same, "doc": doc, "start": start, "size": end - start, "at": at})
        smallest = table.groupby(["same", "size"])["doc"].transform("min")
        covered = table[table["doc"] > smallest]
        done = _joined(covered.assign(end=covered["start"] + covered["size"])[["doc", "start", "end"]])
        own = table[table["doc"] == smallest].sort_values(["bucket", "doc", "start"])
        bucket, doc, start, size = (own[column].to_numpy() for column in ("bucket", "doc", "start", "size"))
        texts = [data[k][s : s + n] for k, s, n in zip(own["at"].tolist(), start.tolist(), size.tolist())]
        rows = [(int(bucket[a]), _pack(doc[a:b], start[a:b], size[a:b], texts[a:b]), 0, 0, 0) for a, b in _groups(bucket)]
        blocks = pd.DataFrame(rows, columns=["bucket", "block", "doc", "start", "end"])
        return pd.concat([blocks, done.assign(bucket=done["doc"] % buckets, block=None)[blocks.columns]], ignore_index=True) if len(done) else blocks

    return run


def _merged(table: pd.DataFrame) -> pd.DataFrame:
    """Ranges within distinct chunks (``text``, ``doc``, ``size``, ``shard``) that also start in a smaller document."""
    # Zero bytes end the chunks; strings that hold one are told apart by their position below.
    shards = [b"".join(text + b"\0" for text in part) for _, part in table.groupby("shard")["text"]]
    sizes = table["size"].to_numpy() + 1
    starts = np.cumsum(sizes) - sizes
    chunk = np.repeat(np.arange(len(table)), sizes)
    positions, interval = merge_transforms(shards)
    offset = positions - starts[chunk[positions]]
    inside = offset <= sizes[chunk[positions]] - 1 - LENGTH
    positions, interval = positions[inside], interval[inside]
    owners = table["doc"].to_numpy()[chunk[positions]]
    least = np.full(int(interval.max(initial=0)) + 1, LAST)
    np.minimum.at(least, interval, owners)
    repeated = np.zeros(len(chunk), bool)
    repeated[positions[owners > least[interval]]] = True
    start, end = _runs(repeated)
    return pd.DataFrame({"text": table["text"].to_numpy()[chunk[start]], "from": start - starts[chunk[start]], "to": end - starts[chunk[start]]})


def _match(group: pd.DataFrame) -> pd.DataFrame:
    """Byte ranges of a bucket's chunks that also start in a smaller document."""
    found = [group.loc[group["block"].isna(), ["doc", "start", "end"]]]
    blocks = [_unpack(block) for block in group["block"].dropna()]
    if blocks:
        doc, start, size = (np.concatenate([block[k] for block in blocks]) for k in range(3))
        shard = np.repeat(np.arange(len(blocks)), [len(block[0]) for block in blocks])
        table = pd.DataFrame({"doc": doc, "start": start, "size": size, "shard": shard, "text": [text for block in blocks for text in block[3]]})
        smallest = table.groupby("text")["doc"].transform("min")
        whole = table[table["doc"] > smallest]
        found.append(pd.DataFrame({"doc": whole["doc"], "start": whole["start"], "end": whole["start"] + whole["size"]}))
        table = table[table["doc"] == smallest]
        once = table[~table["text"].duplicated()]
        # A chunk whose keys no other document has left holds nothing more that repeats.
        name, key, holder = _keys(once["text"].tolist(), once["size"].to_numpy())
        docs_of_key = pd.Series(once["doc"].to_numpy()[holder]).groupby(key)
        open_ = np.unique(holder[(docs_of_key.transform("min") < docs_of_key.transform("max")).to_numpy()])
        open_ = open_[np.argsort(name[open_], kind="stable")]
        once, name = once.iloc[open_], name[open_]
        # Chunks of one name are merged together, and as many names at a time as fit.
        ends = np.cumsum(once["size"].to_numpy())
        first = np.searchsorted(name, name)
        batch = (ends - once["size"].to_numpy())[first] // MERGED_BYTES
        for a, b in _groups(batch):
            spans = _merged(once.iloc[a:b].sort_values("shard", kind="stable"))
            hit = table[["text", "doc", "start"]].merge(spans, on="text")
            found.append(pd.DataFrame({"doc": hit["doc"], "start": hit["start"] + hit["from"], "end": hit["start"] + hit["to"] + LENGTH - 1}))
    return _joined(pd.concat(found, ignore_index=True).astype("int64"))


def _keep(docs: pd.DataFrame, ranges: pd.DataFrame) -> pd.DataFrame:
    """The documents of a shard without the ranges found in them."""
    ranges, out = _joined(ranges), []
    of, starts, ends = (ranges[name].to_numpy(np.int64) for name in ("doc", "start", "end"))
    doc = docs["doc"].to_numpy(np.int64)
    for data, a, b in zip(docs["data"], np.searchsorted(of, doc).tolist(), np.searchsorted(of, doc, side="right").tolist()):
        # Rows of one id may differ in text, so ranges of another row can reach beyond this one.
        spans = [(s, min(e, len(data))) for s, e in zip(starts[a:b].tolist(), ends[a:b].tolist()) if s < len(data)]
        edges = [0, *(edge for span in spans for edge in span), len(data)]
        kept = b"".join(data[s:e] for s, e in zip(edges[::2], edges[1::2]))
        out.append((len(data), [{"start": s, "end": e} for s, e in spans], kept, hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(out, columns=["n_bytes", "removed", "kept", "kept_sha256"]).assign(
        doc_id=docs["doc"].astype("Int64").where(docs["doc_id"].notna().to_numpy()).to_numpy())


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Remove every byte of ``docs`` (``doc_id`` long, ``text``) that lies in a string of LENGTH bytes which also
    starts in a document with a smaller doc_id. All strings are judged on the input, as UTF-8 bytes.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, ``removed`` (array of maximal spans, in bytes),
    ``kept`` (the remaining bytes) and ``kept_sha256``. A null text is empty. An id names one text: its rows may
    repeat, but where they differ in text, each also loses the spans of the others. Documents without an id come
    after all others, in the order of a fingerprint of their text.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    own = own.withColumn("doc", F.coalesce("doc_id", F.lit(LAST) - F.pmod(F.xxhash64("data"), F.lit(1 << 40))))
    shards = shards_of(own.agg(F.coalesce(F.sum(F.octet_length("data")), F.lit(0))).first()[0])
    shard = F.pmod(F.xxhash64("doc"), F.lit(shards)).cast("int")
    # All three steps that read the texts group them alike, so Spark shuffles them once.
    own = own.withColumn("shard", shard).groupBy("shard")
    names = own.applyInPandas(_names(shards), "shard int, bucket int, names binary")
    shared = names.groupBy("bucket").applyInPandas(_shared_names, "shard int, bucket int, names binary")
    chunks = own.cogroup(shared.groupBy("shard")).applyInPandas(_chunks(shards), "bucket int, block binary, doc long, start long, end long")
    ranges = chunks.groupBy("bucket").applyInPandas(_match, "doc long, start long, end long")
    return own.cogroup(ranges.withColumn("shard", shard).groupBy("shard")).applyInPandas(
        _keep, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary, kept_sha256 string")
