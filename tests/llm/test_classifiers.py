"""Language, quality and toxicity models on held-out documents and on odd rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language_id, quality, queries, toxicity
from ledgerline.llm.boosting import fit


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_language_of_held_out_documents(spark, tables_dir):
    found = queries.document_languages(spark, tables_dir).toPandas().set_index("doc_id")
    known = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang").toPandas().set_index("doc_id")
    held = found[found["held_out"]]
    assert len(found) == len(known)
    assert (held["lang_pred"] == known["lang"].reindex(held.index)).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame(
        [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "", "de"), (5, "12 34 !?", None), (None, "the", None)],
        "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert model.languages == ["de", "en"]
    rows = docs.select("doc_id", language_id.language(F.col("text"), model).alias("p")).collect()
    assert {row["doc_id"]: row["p"]["lang"] for row in rows} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", None: "en"}
    nothing = language_id.train(docs.limit(0))
    assert docs.select(language_id.language(F.col("text"), nothing)["lang"]).distinct().collect() == [("und",)]


def test_language_score_of_long_text_equals_sum_of_ngrams():
    rng = np.random.default_rng(1)
    model = language_id.LanguageModel(["a", "b"], np.zeros(2), rng.normal(size=(language_id.BUCKETS, 2)).astype(np.float32))
    text = "".join(rng.choice(list("abcdé ß"), language_id._STEP + 5))
    plain = sum(model.log_prob[found].sum(axis=0, dtype=float) for found in language_id.ngram_buckets(language_id._codes(text)))
    assert np.allclose(language_id._log_likelihoods(["ab", text], model)[1], plain)


def test_counted_statistics():
    # Invented lines with symbols and repeats.
    text = "a b c a b c\n#x $y\n\n#x $y\n  \nÉa b c"
    counts = dict(zip(quality.COUNTS, quality.count_text(text)))
    assert counts["n_words"] == 13 and counts["word_chars"] == 18
    assert counts["n_symbols"] == 4 and counts["n_dup_lines"] == 1
    assert counts["n_repeat_words"] == 6
    assert quality.count_text(None) == quality.count_text("") == (0,) * len(quality.COUNTS)


@pytest.mark.parametrize("seed", range(5))
def test_repeated_words_against_brute_force(seed):
    words = [bytes([c]) for c in np.random.default_rng(seed).integers(97, 101, 60)]
    windows = [tuple(words[k : k + 3]) for k in range(58)]
    covered = {k + j for k in range(58) if windows.count(windows[k]) > 1 for j in range(3)}
    assert quality._repeated_words(words) == len(covered)


def test_boosted_trees_learn_and_stay_monotone():
    rng = np.random.default_rng(0)
    rows = rng.uniform(size=(3000, 2))
    target = ((rows[:, 0] < 0.5) ^ (rng.uniform(size=3000) < 0.1)).astype(float)
    forest = fit(rows, target, np.array([-1, 0]))
    assert ((forest.probability(rows) > 0.5) == (rows[:, 0] < 0.5)).mean() > 0.95
    for other in (0.1, 0.9):
        line = forest.probability(np.stack([np.linspace(0, 1, 200), np.full(200, other)], axis=1))
        assert (np.diff(line) <= 1e-12).all()
    assert np.allclose(fit(np.empty((0, 2)), np.empty(0), np.array([0, 0])).probability(rows), 0.5)


def test_quality_of_labelled_documents(spark, tables_dir):
    found = queries.document_quality(spark, tables_dir).toPandas()
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").toPandas()
    both = found[~found["base_failed"]].merge(labels, on="doc_id")
    assert (both["kept"] == (both["quality"] == 1)).mean() > 0.95
    assert not (found["base_failed"] & found["kept"]).any()


def test_bounded_samples_keep_the_balance_of_all_labels(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same words").alias("text"), F.when(F.col("id") % 10 == 0, "de").otherwise("en").alias("lang"))
    labels = docs.select("doc_id", (F.col("lang") == "en").cast("int").alias("quality"))
    good = quality.train(docs, labels, docs_per_class=100).probability(np.zeros((1, len(quality.FEATURES))))
    assert np.allclose(good, 0.9, atol=0.01)
    assert np.allclose(np.exp(language_id.train(docs, docs_per_language=100).log_prior), [0.1, 0.9])


def test_segments_against_brute_force():
    def maximal(weights):
        """Best run of the whole, then the same on both sides of it."""
        runs = [(-sum(weights[a:b]), b - a, a, b) for a in range(len(weights)) for b in range(a + 1, len(weights) + 1)]
        if not runs or min(runs)[0] >= 0:
            return []
        score, _, a, b = min(runs)
        right = [(s + b, e + b, v) for s, e, v in maximal(weights[b:])]
        return [*maximal(weights[:a]), (a, b, -score), *right]

    rng = np.random.default_rng(3)
    for _ in range(200):
        weights = rng.normal(-0.2, 1, rng.integers(0, 14)).round(3)
        assert [x[:2] for x in toxicity.segments(weights)] == [x[:2] for x in maximal(weights.tolist())]


def test_toxicity_ranks_held_out_documents(spark, data_root):
    found = queries.document_toxicity(spark, f"{data_root}/sf0.1").toPandas()
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").toPandas()
    held = found[found["held_out"]].merge(labels, on="doc_id")
    ranks = held["score"].rank()
    toxic = held["toxic"] == 1
    area = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert area > 0.85
    assert held.loc[~toxic, "predicted"].mean() < 0.03
    assert found["score"].between(0, 1).all()


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int"))
    rows = docs.select(toxicity.toxic_passages(F.col("text"), model).alias("t")).select("t.*").toPandas()
    assert rows["score"].nunique() == 1 and rows["score"].between(0, 0.5).all()
    assert rows["passages"].map(len).sum() == 0
    assert isinstance(rows, pd.DataFrame)
