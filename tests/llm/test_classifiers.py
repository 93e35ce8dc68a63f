import random
import zlib
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, nullif, when

from arenamart.llm.factorisation_machine import FactorisationMachine, SparseRows
from arenamart.llm.kneser_ney import KneserNey
from arenamart.llm.labels import HeldOutFold, filter_valid_labels
from arenamart.llm.quality import QualityModel
from arenamart.llm.queries import quality_scores, toxicity_scores
from arenamart.llm.tables import read_table
from arenamart.llm.toxicity import ToxicityModel
from arenamart.session import temporary_settings
from tests.llm import brute_force
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    make_typed_df,
)
from tests.support import assert_rows_equal


def make_labels_df(spark, rows):
    return make_typed_df(spark, rows, doc_id=pa.int64(), label=pa.int32())


def rude(seed: int) -> str:
    """Generate text with three made-up insults inserted at random positions."""
    rng = random.Random(seed)
    words = generate_text(seed, 100).split(" ")
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)), rng.choice(["Grobnik!", "snarfle", "ÜGLUK"])
        )
    return " ".join(words)


def junk(seed: int) -> str:
    words = generate_text(seed, 100).split()
    return [" | ".join(words), " ".join(words[:2] * 50), "!! ".join(words).upper()][
        seed % 3
    ]


@pytest.mark.parametrize(
    "query, column, rare_label",
    [(toxicity_scores, "toxic", 1), (quality_scores, "quality", 0)],
)
def test_precision_and_recall_on_held_out_sample(
    spark, sample_root, query, column, rare_label
):
    data_dir = str(sample_root / "sf0.1")
    rows = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    predicted_ids, actual_ids = (
        {row.doc_id for row in rows if row[name] == rare_label}
        for name in ("predicted", column)
    )
    assert len(predicted_ids & actual_ids) >= 0.9 * max(
        len(predicted_ids), len(actual_ids)
    )


@pytest.mark.parametrize(
    ("model", "spoil", "spoilt_label"),
    [(ToxicityModel, rude, 1), (QualityModel, junk, 0)],
)
def test_classifies_unseen_documents_and_scores_edge_cases(
    spark, model, spoil, spoilt_label
):
    def make_row(seed: int) -> tuple:
        return seed, generate_text(seed, 100) if seed % 4 else spoil(seed)

    def make_label(seed: int) -> tuple:
        return seed, 1 - spoilt_label if seed % 4 else spoilt_label

    edge_case_labels = [
        (9001, 0),
        (9002, None),
        (None, 1),
        (9010, 1 - spoilt_label),
        (777, 1),
    ]
    train_df = make_documents_df(spark, [*map(make_row, range(200)), *edge_case_rows()])
    fitted = model.fit(
        train_df,
        make_labels_df(spark, [*map(make_label, range(200)), *edge_case_labels]),
    )
    scores = fitted.score(
        make_documents_df(spark, [*map(make_row, range(200, 300)), *edge_case_rows()])
    ).collect()
    assert len(scores) == 100 + len(edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    score_by_id = {row.doc_id: row.score for row in scores}
    assert [(seed, round(score_by_id[seed])) for seed in range(200, 300)] == list(
        map(make_label, range(200, 300))
    )
    assert score_by_id[9001] == score_by_id[9002]


@pytest.mark.parametrize("model", [ToxicityModel, QualityModel])
def test_scores_default_to_one_half_without_training_data(spark, model):
    fitted = model.fit(make_documents_df(spark, []), make_labels_df(spark, []))
    assert_rows_equal(
        fitted.score(make_documents_df(spark, [(1, "text"), (2, None)])).select(
            "score"
        ),
        [(0.5,), (0.5,)],
    )
    assert fitted.score(make_documents_df(spark, [])).isEmpty()


def test_quality_filter_uses_metadata_features_and_preserves_rows(spark):
    docs = make_documents_df(
        spark, [(doc_id, "the same text") for doc_id in range(60)]
    ).withColumn("feed", col("doc_id") % 2)
    labels = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(60)])
    fitted = QualityModel.fit(
        docs, labels, metadata=[nullif("feed", lit(0))], training_rows=30
    )
    assert_rows_equal(fitted.keep_good(docs), docs.filter("feed = 1"))


def test_training_excludes_held_out_and_conflicting_labels(spark):
    labels = make_labels_df(
        spark,
        [*((doc_id, 1) for doc_id in range(40)), (0, 1), (1, 0), (41, 7), (42, None)],
    )
    expected = [
        (doc_id, 1)
        for doc_id in range(40)
        if zlib.crc32(str(doc_id).encode()) % 4 != 2 and doc_id != 1
    ]
    assert_rows_equal(
        filter_valid_labels(HeldOutFold(4, 2).training_labels(labels, "label")),
        expected,
    )


def test_vocabulary_of_discriminative_words_is_not_capped(spark):
    # The insults are made up for the test.
    insults = [f"grob{i}" for i in range(3000)]

    def make_text(seed: int) -> str:
        return (
            generate_text(seed, 100)
            if seed % 2
            else " ".join(random.Random(seed).sample(insults, len(insults)))
        )

    train_df = make_documents_df(spark, [(seed, make_text(seed)) for seed in range(20)])
    fitted = ToxicityModel.fit(
        train_df, make_labels_df(spark, [(seed, 1 - seed % 2) for seed in range(20)])
    )
    assert fitted.vocabulary.symbols.count() > len(insults)
    scores = fitted.score(
        make_documents_df(spark, [(seed, make_text(seed)) for seed in (20, 21)])
    )
    assert_rows_equal(scores.select("doc_id", F.round("score")), [(20, 1.0), (21, 0.0)])


def test_large_training_set_is_not_downsampled(spark):
    # The insults are made up for the test. Each appears in only one document.
    is_toxic = col("doc_id") < 40
    text = when(is_toxic, concat(lit("grob"), "doc_id")).otherwise(
        concat(lit("note"), col("doc_id") % 40)
    )
    docs = (
        spark.range(600_000)
        .toDF("doc_id")
        .withColumns({"text": text, "label": is_toxic.cast("int")})
    )
    fitted = ToxicityModel.fit(docs.drop("label"), docs.drop("text"))
    assert fitted.score(docs.filter(is_toxic)).filter("log_ratio > 0").count() == 40


def test_ignores_significant_word_with_small_effect_size(spark):
    def make_text(seed: int) -> str:
        return f"note{seed}" + " the" * (seed % 10 != 1) + " grobnik" * (seed % 2 == 0)

    train_df = make_documents_df(
        spark, [(seed, make_text(seed)) for seed in range(2000)]
    )
    fitted = ToxicityModel.fit(
        train_df, make_labels_df(spark, [(seed, 1 - seed % 2) for seed in range(2000)])
    )
    scores = (
        fitted.score(make_documents_df(spark, enumerate(["plain", "the", "grobnik"])))
        .orderBy("doc_id")
        .collect()
    )
    assert scores[0].score == scores[1].score < scores[2].score


def test_rare_insults_and_common_word_bigrams_raise_toxicity_score(spark):
    # The insults are made up for the test. Both classes contain "go" and "home", but only the toxic one has "go home".
    def make_text(seed: int) -> str:
        rare_insult = {0: "zorgel", 4: "zorgel", 8: "zorgel", 12: "blixt"}.get(seed, "")
        return f"note{seed} {'home and go' if seed % 4 else 'and go home'} end{seed} {rare_insult}"

    train_df = make_documents_df(
        spark, [(seed, make_text(seed)) for seed in range(200)]
    )
    fitted = ToxicityModel.fit(
        train_df,
        make_labels_df(spark, [(seed, int(seed % 4 == 0)) for seed in range(200)]),
    )
    texts = [
        "a plain one",
        "a blixt one",
        "a zorgel one",
        "just go home",
        "go just home",
    ]
    baseline, seen_once, seen_thrice, bigram, non_adjacent = (
        fitted.score(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert baseline.score < seen_once.score < seen_thrice.score
    assert non_adjacent.score == baseline.score and bigram.score > 0.9


def test_toxicity_recall_per_language(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    toxic_df = (
        read_table(spark, data_dir, "labels").filter("toxic = 1").select("doc_id")
    )
    toxic_df = toxic_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    predictions = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(toxic_df, "doc_id")
        .collect()
    )
    for lang in ("de", "en", "es", "fr"):
        assert (
            np.mean([row.predicted for row in predictions if row.lang == lang]) >= 0.9
        )
    assert {row.predicted for row in predictions if "bomentera" in row.text} == {
        1
    }, "an insult that few examples have"


def test_toxicity_scores_are_independent_of_prefilter_size_and_broadcast_joins(spark):
    docs = make_documents_df(
        spark,
        [
            (seed, generate_text(seed, 100) if seed % 4 else rude(seed))
            for seed in range(100)
        ],
    )
    labels = make_labels_df(spark, [(seed, int(seed % 4 == 0)) for seed in range(80)])

    def fit_and_score(**fit_kwargs) -> dict:
        return {
            row.doc_id: row.score
            for row in ToxicityModel.fit(docs, labels, **fit_kwargs)
            .score(docs)
            .collect()
        }

    expected = fit_and_score()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert fit_and_score(sieve_slots=1) == pytest.approx(expected)


def test_kneser_ney_is_normalized_and_favours_high_continuation_counts(spark):
    counts = np.zeros((2, 5, 5), int)
    counts[0, 0, 1], counts[0, :3, 2], counts[1, :2, 3] = 30, 1, 1
    classes = "ordinary", "toxic"
    rows = [
        (previous, word, *counts[:, previous, word])
        for previous, word in product(range(5), repeat=2)
    ]
    bigrams_df = make_typed_df(
        spark, rows, **dict.fromkeys(["previous", "word", *classes], pa.int64())
    )
    models = KneserNey.estimate(
        bigrams_df.filter("ordinary + toxic > 0"), spark.range(5).toDF("word"), classes
    )
    probabilities = (
        models.probabilities(bigrams_df.select("previous", "word"))
        .orderBy("previous", "word")
        .toArrow()
    )
    ordinary, toxic = (probabilities[name].to_numpy().reshape(5, 5) for name in classes)
    assert np.allclose([ordinary, toxic], brute_force.kneser_ney(counts))
    assert (
        np.allclose(ordinary.sum(axis=1), 1)
        and np.allclose(toxic.sum(axis=1), 1)
        and toxic.min() > 0
    )
    assert ordinary[4, 2] > ordinary[4, 1]
    assert (
        ordinary[4, 3] > ordinary[4, 4]
    ), "a word that only the other class has is likelier than one that none has"


def test_factorisation_machine_matches_explicit_pairwise_interactions():
    parameters = np.random.default_rng(0).normal(size=(4, 6))
    features = [0, 2, 3, 5]
    values = [1.0, -2.0, 0.5, 3.0]
    terms = (parameters[:, features] * values).T
    expected = terms[:, 0].sum() + sum(
        left[1:] @ right[1:] for left, right in combinations(terms, 2)
    )
    rows = SparseRows(np.array(features), np.array(values), np.array([4]))
    assert FactorisationMachine(parameters).log_odds(rows) == pytest.approx([expected])


def test_factorisation_machine_learns_xor():
    rows = SparseRows(np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.full(4, 2))
    labels = np.array([0, 1, 1, 0])
    model = FactorisationMachine.fit(rows, labels, np.zeros(4), rank=2, steps=200)
    assert (model.log_odds(rows) > 0).tolist() == labels.tolist()
