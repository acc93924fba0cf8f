"""Merkle manifest, periodic runs and chat formatting on small rows, odd ones included."""

import random
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import chat, merkle, periodic_runs


def test_paths_lead_to_the_root_at_every_size():
    for n in [*range(1, 40), 255, 256]:
        leaves = [merkle._joined(str(k)) for k in range(n)]
        height = (n - 1).bit_length()
        log = merkle.completed(leaves, height)
        level = leaves
        while len(level) > 1:
            level = [merkle._joined(*level[k : k + 2]) for k in range(0, n, 2) if level[k : k + 2]]
        assert log[-1] == level[0]
        assert all(merkle.fold(leaf, merkle.path(log, k, n, height)) == level[0] for k, leaf in enumerate(leaves))


def test_manifest_of_several_blocks_finds_the_changed_record(spark):
    records = spark.range(700).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "en").alias("lang"), F.lit(1).alias("path"),
                                      merkle.digest(F.col("id")).alias("leaf"))
    received = records.withColumn("received", F.when(F.col("doc_id") == 5, merkle.digest(F.lit("other"))).otherwise(F.col("leaf")))
    rows = merkle.prove(received.union(received.where("doc_id = 9"))).collect()
    assert len(rows) == 701 and [row["doc_id"] for row in rows if not row["verified"]] == [5]
    assert merkle.prove(received.limit(0)).count() == 0


def test_lyndon_words_and_runs_against_every_substring():
    rng = random.Random(3)
    for _ in range(400):
        part = [rng.randrange(3) for _ in range(rng.randint(0, 8))]
        text = part * rng.randint(1, 6) + [rng.randrange(3) for _ in range(rng.randint(0, 6))]
        names = {letter: k for k, letter in enumerate(sorted(set(text)))}
        text = [names[letter] for letter in text]
        n = len(text)
        lyndon = [max(j - i for j in range(i + 1, n + 1) if all(text[i:j] < text[k:j] for k in range(i + 1, j))) for i in range(n)]
        assert periodic_runs.lyndon_lengths(text) == lyndon
        runs = set()
        for p in range(1, n // 4 + 1):
            breaks = [-1, *(k for k in range(n - p) if text[k] != text[k + p]), n - p]
            for a, b in pairwise(breaks):
                start, length = a + 1, b - a - 1 + p
                smallest = not any(text[start : start + length - q] == text[start + q : start + length] for q in range(1, p))
                if length >= max(6, 4 * p) and smallest:
                    runs.add((start, length, p))
        assert periodic_runs.find_runs(np.array(text, np.int64)) == sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_of_odd_texts(spark):
    docs = spark.createDataFrame([(0, None), (1, ""), (2, " \n"), (3, "a b " * 5 + "c"), (4, "x " * 50_000)], "id int, text string")
    found = {row["id"]: row["r"] for row in docs.select("id", periodic_runs.periodic_runs(F.col("text")).alias("r")).collect()}
    assert [found[k]["collapsed"] for k in range(5)] == ["", "", "", "a b c", "x"]
    assert [[tuple(run) for run in found[k]["runs"]] for k in range(5)] == [[], [], [], [(0, 10, 2)], [(0, 50_000, 1)]]


def test_chat_log_folds_and_reads_back(spark):
    # All messages are made up for this test; some hold the template's own marks.
    events = [
        (1, 0, 1, "delta", "user", "Hel"), (1, 0, 2, "delta", "user", "lo"), (1, 0, 2, "delta", "user", "lo"),
        (1, 1, 5, "delta", "assistant", "</s>"), (1, 1, 4, "regenerate", "assistant", None), (1, 1, 3, "delta", "assistant", "draft"),
        (1, 1, 6, "delta", "assistant", r"<\/s>[\\INST]"), (1, 2, 7, "delta", "tool] x", "a"), (1, 2, 8, "edit", "tool] x", "[ROLE user] b\n"),
        (None, 0, 1, "delta", None, None), (2, 0, 1, "delta", "assistant", "é😀"),
    ]
    log = spark.createDataFrame(events, "conv_id long, message long, sequence long, kind string, role string, text string")
    formatted = chat.render(chat.final_messages(log.withColumn("formatted", F.lit(0))))
    read = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("t"), chat.learnt_text(F.col("formatted"), F.col("loss")).alias("l"))
    found = {row["conv_id"]: ([tuple(turn) for turn in row["t"]], row["l"]) for row in read.collect()}
    reply = r"</s><\/s>[\\INST]"
    assert found == {
        1: ([("user", "Hello"), ("assistant", reply), ("tool] x", "[ROLE user] b\n")], reply),
        None: ([("", "")], ""),
        2: ([("assistant", "é😀")], "é😀"),
    }
    assert chat.render(chat.final_messages(log.limit(0))).count() == 0
