import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillworks.llm import queries, toxicity
from rillworks.llm.block_max import BlockMaxIndex
from rillworks.llm.documents import text_or_empty
from rillworks.llm.labels import clean_binary_labels
from rillworks.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.compare import to_multiset
from tests.llm.corpus import collect_by_doc_id, documents, random_prose, random_words
from tests.traffic import measure_shuffle

# Nonsense words used as placeholders for insults.
INSULTS = ["grobnik", "smarkle", "blorft", "snivvet"]


@pytest.mark.parametrize("k", [1, 7, 2000])
def test_block_max_pruning_returns_exact_neighbours(k):
    rng = np.random.default_rng(21)
    vectors = rng.integers(1, 3, (1200, 12)) * (rng.random((1200, 12)) < 0.25)
    vectors = vectors[vectors.any(axis=1)]
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0], block_length=4)
    for query in vectors[:100]:
        cosines = (vectors @ query).round(9)
        expected = [
            row for row in np.argsort(-cosines, kind="stable")[:k] if cosines[row] > 0
        ]
        rows, similarities = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert rows.tolist() == expected and similarities == pytest.approx(
            cosines[expected]
        )


@pytest.mark.parametrize("k", [1, 15, 4000])
def test_common_term_queries_return_exact_neighbours_without_full_postings_scan(
    k, monkeypatch
):
    rng = np.random.default_rng(29)
    vectors = rng.integers(1, 4, (3000, 200)) * (
        rng.random((3000, 200)) < np.linspace(0.9, 0.1, 200) ** 2
    )
    vectors[::100] = vectors[0]
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0])
    scanned_runs = []
    score_runs = index._scored
    monkeypatch.setattr(
        index,
        "_scored",
        lambda runs, factors: scanned_runs.extend(runs) or score_runs(runs, factors),
    )
    query_vectors = [*vectors[:50], np.eye(200)[-1]]
    results = index.nearest_to_each(
        [(np.flatnonzero(query), query[query > 0]) for query in query_vectors], k
    )
    for query, (rows, similarities) in zip(query_vectors, results, strict=True):
        cosines = (vectors @ query).round(9)
        expected = [
            row for row in np.argsort(-cosines, kind="stable")[:k] if cosines[row] > 0
        ]
        assert rows.tolist() == expected and similarities == pytest.approx(
            cosines[expected], abs=2e-9
        )
    assert 0 < len(scanned_runs) < 100


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(22)
    texts = [
        " ".join([random_prose(rng), *rng.sample(INSULTS, 2 * (doc_id % 5 == 0))])
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    return documents(spark, texts), spark.createDataFrame(
        labels, "doc_id long, toxic int"
    )


def test_detects_insults_at_any_position_and_returns_evidence(spark, labelled):
    rng = random.Random(23)
    model = fit_toxicity_model(*labelled)
    docs = documents(
        spark,
        [
            random_prose(rng, 5000) + " GROBNIK!",
            "You smarkles.",
            random_prose(rng),
            "",
            None,
        ],
    )
    result = collect_by_doc_id(score_toxicity(docs, model))
    assert [round(result[doc_id].score) for doc_id in range(5)] == [1, 1, 0, 0, 0]
    assert len(result[0].evidence) == 15 and all(
        neighbour.label == 1 == (neighbour.example_id % 5 == 0)
        for neighbour in result[0].evidence
    )
    assert result[3].evidence == [] and 0 < result[3].score == result[4].score < 0.05
    assert sorted(collect_by_doc_id(drop_toxic(docs, model))) == [2, 3, 4]


def test_text_without_discriminative_terms_falls_back_to_wider_vocabulary(spark):
    rng, texts, labels = random.Random(28), [], []
    for doc_id in range(600):
        # A synthetic insult with a short stem and many suffixes, which also appears in some non-toxic texts.
        is_toxic_use = doc_id % 10 == 1
        is_benign_use = doc_id % 60 == 2
        mild_insults = [
            "krug" + "".join(rng.choices("abcdefghijklmnopqrstuvwxy", k=3))
        ] * (is_toxic_use or is_benign_use)
        texts.append(
            " ".join(
                [random_prose(rng, 1), *mild_insults, *INSULTS[: doc_id % 10 == 0]]
            )
        )
        labels.append((doc_id, int(doc_id % 10 < 2)))
    model = fit_toxicity_model(
        documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    result = collect_by_doc_id(
        score_toxicity(documents(spark, ["Krugzen!", ""]), model)
    )
    assert len(result[0].evidence) == 15 and result[0].score > 0.3 > result[1].score


def test_fit_respects_max_examples_and_max_terms(labelled):
    model = fit_toxicity_model(*labelled, max_examples=150, max_terms=3)
    assert len(model.terms) == 3 and 0 < len(model.labels) < 45


def test_fit_does_not_shuffle_document_text(spark):
    rng = random.Random(30)
    vocabulary = random_words(rng, 200)
    texts = [
        " ".join([*rng.choices(vocabulary, k=2000), *INSULTS[: doc_id % 5 == 0]])
        for doc_id in range(200)
    ]
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    shuffle_metrics = measure_shuffle(
        spark, lambda: fit_toxicity_model(documents(spark, texts), labels)
    )
    assert shuffle_metrics.n_bytes < sum(map(len, texts)) / 10


def test_fit_builds_both_vocabularies_from_one_full_counting_pass(
    labelled, monkeypatch
):
    example_counts = toxicity._example_counts
    input_sizes = []
    monkeypatch.setattr(
        toxicity,
        "_example_counts",
        lambda df, stems: input_sizes.append(df.count()) or example_counts(df, stems),
    )
    model = fit_toxicity_model(*labelled)
    assert input_sizes.count(300) == 1
    assert set(model.terms.to_pylist()) == {
        *INSULTS,
        *(f"{word[:5]}-" for word in INSULTS),
    }
    assert {"gro-", "grob-", "grobn-", "grobni-"} <= set(model.wider.terms.to_pylist())


def test_sample_examples_keeps_min_text_per_id_and_deduplicates_texts(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (4, None),
        (5, ""),
        (6, ""),
        (7, "c"),
        (7, "c"),
    ]
    docs = documents(spark, [*rows, (None, "d"), (8, "e")]).withColumn(
        "text", text_or_empty()
    )
    label_rows = [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 0),
        (6, 0),
        (7, 0),
        (7, 1),
        (None, 1),
        (8, None),
        (9, 1),
    ]
    labels = clean_binary_labels(
        spark.createDataFrame(label_rows, "doc_id long, toxic int"), "toxic"
    )
    expected = [(1, "a", 1), (2, "b", 0), (4, "", 0), (7, "c", 1)]
    assert to_multiset(
        toxicity._sample_examples(docs, labels, 100).drop("hash")
    ) == to_multiset(expected)
    assert toxicity._sample_examples(docs.limit(0), labels, 100).isEmpty()


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    held_out_df = (
        queries.toxicity(spark, data_dir)
        .filter("held_out")
        .join(queries.table(spark, data_dir, "labels"), "doc_id")
    )
    scores, predicted, toxic = np.array(
        held_out_df.select("score", "predicted", "toxic").collect()
    ).T
    assert predicted[toxic == 1].mean() >= 0.85 and predicted[toxic == 0].mean() <= 0.02
    assert scores.mean() == pytest.approx(toxic.mean(), abs=0.02)


@pytest.mark.parametrize(
    "query, column, n_folds, remainder",
    [(queries.toxicity, "toxic", 4, 2), (queries.quality_classifier, "quality", 5, 0)],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, query, column, n_folds, remainder
):
    before = collect_by_doc_id(query(spark, sample_dir))
    held_out_ids = [
        doc_id
        for doc_id in before
        if zlib.crc32(str(doc_id).encode()) % n_folds == remainder
    ]
    assert held_out_ids == [doc_id for doc_id, row in before.items() if row.held_out]
    flipped_label = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col(column)
    ).otherwise(F.col(column))
    queries.table(spark, sample_dir, "labels").withColumn(
        column, flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    after = collect_by_doc_id(query(spark, str(tmp_path)))
    assert [after[doc_id].score for doc_id in before] == pytest.approx(
        [row.score for row in before.values()], abs=1e-6
    )
