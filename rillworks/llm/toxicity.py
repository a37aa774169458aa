"""Score toxicity with exact k-nearest-neighbour search over labelled examples, using TF-IDF cosine similarity.

Abuse is often just a few words in a long text, so with a full vocabulary the nearest neighbours would
only reflect topic. The vectors are therefore restricted to terms associated with toxicity in the
examples. A term is a word or a word prefix (stem), so unseen inflections also match. Texts with none
of these terms fall back to a wider vocabulary, whose votes are calibrated on held-out examples.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.llm import arrays
from rillworks.llm.block_max import BlockMaxIndex
from rillworks.llm.documents import transform_documents, select_texts, text_or_empty
from rillworks.llm.labels import clean_binary_labels
from rillworks.llm.steps import saved
from rillworks.llm.tasks import SLICE_BYTES, make_arrow_udf, map_slices
from rillworks.plans.lineage import observe, release

MAX_EXAMPLES = 50_000
MAX_TERMS = 2_000
NEIGHBOURS = 15
REJECT_AT = 0.3
STEM_LETTERS = (5,)
WIDER_STEM_LETTERS = (3, 4, 5, 6, 7)
# Terms in the primary vocabulary must be at least this many times as frequent in toxic examples as in clean ones.
LEAST_RISK_RATIO = 20
# The log-likelihood gain that a single term reaches by chance with p = 0.0001.
_LEAST_GAIN = 7.57
_WIDER_SLOPES = np.linspace(0, 10, 201)
_VERDICT = "score double, evidence array<struct<example_id: long, similarity: double, label: int>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model: the vocabulary, an index of the examples containing its terms, and the calibration parameters."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    stem_letters: tuple[int, ...]
    slope: float = 0.0
    intercept: float = -np.inf
    wider: "ToxicityModel | None" = None

    def vote(self, rows: np.ndarray, similarities: np.ndarray) -> float:
        """Return the similarity-weighted fraction of toxic neighbours, shrunk towards 0 if they are few and distant."""
        weights = similarities / (1.25 - similarities)
        return float(weights @ self.labels[rows] / (weights.sum() + 1))

    def score(self, vote: float) -> float:
        return float(_sigmoid(self.slope * vote + self.intercept))

    def search(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield (text index, neighbour rows, cosine similarities) for each text containing a vocabulary term."""
        vectors = list(
            _iter_sparse_vectors(
                *tf_idf(texts, self.terms, self.idf, self.stem_letters)
            )
        )
        results = self.index.nearest_to_each(
            [(term_ids, weights) for _, term_ids, weights in vectors], self.neighbours
        )
        for (text_index, _, _), (rows, similarities) in zip(vectors, results):
            yield text_index, rows, similarities

    def judge(self, texts: pa.Array) -> list[tuple]:
        """Return a (score, evidence) prediction for each text."""
        predictions = [(self.score(0), [])] * len(texts)
        for text_index, rows, similarities in self.search(texts):
            evidence = zip(
                self.example_ids[rows].tolist(),
                similarities.tolist(),
                self.labels[rows].tolist(),
            )
            predictions[text_index] = self.score(self.vote(rows, similarities)), list(
                evidence
            )
        if self.wider and (
            unmatched := [
                i for i, (_, evidence) in enumerate(predictions) if not evidence
            ]
        ):
            for text_index, prediction in zip(
                unmatched, self.wider.judge(texts.take(unmatched))
            ):
                predictions[text_index] = prediction
        return predictions


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    *,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit the primary and fallback models on a hash-based sample of at most `max_examples` labelled documents.

    Each vocabulary has at most `max_terms` terms. These two limits bound the size of the model,
    which every task holds in memory. Null labels are skipped and identical texts are deduplicated.
    If there are no toxic examples, every score is 0.
    """
    spark = docs.sparkSession
    examples = _sample_examples(
        select_texts(docs), clean_binary_labels(labels, label_column), max_examples
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    counts = _example_counts(
        examples,
        tuple({*STEM_LETTERS, *WIDER_STEM_LETTERS}) if n_toxic else STEM_LETTERS,
    )
    model, entries = _build_uncalibrated_model(
        examples, counts, max_terms, neighbours, is_wider=False
    )
    if n_toxic:
        model = _calibrate_model(
            model,
            _compute_leave_one_out_votes(spark, model, entries),
            n_examples,
            n_toxic,
        )
        model = replace(
            model, wider=_fit_fallback_model(examples, counts, model, max_terms)
        )
    release(counts)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id, score, evidence` for each row: its toxicity probability and nearest labelled examples.

    The score depends only on the text. A text with no terms from either vocabulary, such as a null
    or empty one, has no evidence and gets the base toxicity rate of examples with no informative
    terms. Ties between equally similar examples are broken by text hash.
    """
    predictions = select_texts(docs).select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_AT
) -> DataFrame:
    """Return the rows of `docs` whose toxicity score is below `threshold`."""
    return transform_documents(
        docs,
        lambda df: df.filter(
            _prediction_column(docs.sparkSession, model)["score"] < threshold
        ),
    )


def tf_idf(
    texts: pa.Array,
    terms: pa.Array,
    idf: np.ndarray,
    stem_letters: tuple[int, ...] = STEM_LETTERS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized `(1 + ln count) * idf` vectors in COO format (rows, term ids, weights), sorted by row."""
    _, rows, term_ids, counts = _count_terms(texts, stem_letters, terms)
    weights = (1 + np.log(counts)) * idf[term_ids]
    return rows, term_ids, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _prediction_column(spark: SparkSession, model: ToxicityModel) -> Column:
    model_broadcast = spark.sparkContext.broadcast(model)
    return make_arrow_udf(
        spark, lambda texts: model_broadcast.value.judge(texts), _VERDICT
    )(text_or_empty())


def _count_terms(
    texts: pa.Array, stem_letters: tuple[int, ...], terms: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Count terms per text and return (terms, rows, term ids, counts). `terms` defaults to all terms in `texts`."""
    word_lists = pc.ascii_split_whitespace(arrays.normalize_text(texts))
    words = word_lists.flatten().dictionary_encode()
    lengths = pc.utf8_length(words.dictionary)
    variants = [pc.if_else(pc.greater(lengths, 0), words.dictionary, None)]
    for stem_length in stem_letters:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.dictionary, 0, stem_length), "-", ""
        )
        variants.append(pc.if_else(pc.greater(lengths, stem_length), stems, None))
    all_terms = pa.concat_arrays(variants)
    terms = all_terms.drop_null().unique() if terms is None else terms
    term_lookup = (
        pc.index_in(all_terms, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(variants), len(words.dictionary))
    )
    term_ids = term_lookup.take(words.indices.to_numpy(), axis=1)
    flat_indices = (
        word_lists.value_parent_indices().to_numpy() * len(terms) + term_ids
    )[term_ids >= 0]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return terms, *np.divmod(flat_indices, len(terms)), counts


def _iter_sparse_vectors(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> Iterator[tuple]:
    starts = np.flatnonzero(arrays.mark_run_starts(rows))
    return zip(rows[starts], np.split(terms, starts[1:]), np.split(weights, starts[1:]))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Materialize a `doc_id, text, label, hash` sample. Ids are sampled first, so only sampled texts are stored."""
    matched = saved(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    uniform = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels = (
        matched.filter(uniform * matched.count() <= 2 * max_examples)
        .orderBy(uniform, "doc_id")
        .limit(max_examples)
    )
    sampled_docs = docs.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    observed_docs, observation = observe(
        sampled_docs, n_bytes=F.zeroifnull(F.sum(F.octet_length("text")))
    )
    sample = saved(observed_docs)
    # Each input partition yields only a few examples, so coalesce to make partial aggregation of terms effective.
    examples = saved(
        sample.drop("label")
        .join(F.broadcast(_deduplicate_examples(sample)), "row_id")
        .select("doc_id", "text", "label", F.xxhash64("text").alias("hash"))
        .coalesce(1 + observation.get["n_bytes"] // SLICE_BYTES)
    )
    release(sample)
    return examples


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate the sample by `doc_id` and then by text, returning `row_id, label`.

    A duplicated id keeps its smallest text. Identical texts keep the lowest id and the majority
    label. Only the texts of duplicated ids are shuffled in full; the rest are shuffled as digests.
    """
    duplicate_ids = F.broadcast(sample.groupBy("doc_id").count().filter("count > 1"))
    resolved_duplicates = (
        sample.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id", "label")
        .agg(F.min(F.struct("text", "row_id")).alias("least"))
        .select("doc_id", "label", "least.*")
    )
    return (
        sample.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(resolved_duplicates)
        .groupBy(F.unhex(F.sha2("text", 256)))
        .agg(
            F.min_by("row_id", "doc_id").alias("row_id"),
            F.round(F.avg("label")).cast("int").alias("label"),
        )
        .select("row_id", "label")
    )


def _build_uncalibrated_model(
    examples: DataFrame,
    counts: DataFrame,
    max_terms: int,
    neighbours: int,
    is_wider: bool,
) -> tuple[ToxicityModel, tuple]:
    """Return an uncalibrated model and its index entries. Stems of unused lengths in `counts` are ignored."""
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    stem_letters = WIDER_STEM_LETTERS if is_wider else STEM_LETTERS
    counts = counts.filter(
        ~F.col("term").endswith("-") | (F.length("term") - 1).isin(*stem_letters)
    )
    vocabulary = _select_informative_terms(
        counts, n_toxic, n_examples - n_toxic, max_terms, is_wider
    ).toArrow()
    terms = vocabulary["term"].combine_chunks()
    idf = 1 + np.log((1 + n_examples) / (1 + vocabulary["n_examples"].to_numpy()))
    # Down-weight terms that may be spurious, as they would otherwise dominate the vectors of toxic examples.
    idf *= np.minimum(1, vocabulary["gain"].to_numpy().clip(1e-6) / _LEAST_GAIN)

    def vectorize(
        doc_ids: pa.Array, texts: pa.Array, labels: pa.Array, hashes: pa.Array
    ) -> Iterator[list]:
        rows, term_ids, weights = tf_idf(texts, terms, idf, stem_letters)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        yield [
            doc_ids,
            labels,
            hashes,
            arrays.to_lists(term_ids, offsets),
            arrays.to_lists(weights, offsets),
        ]

    # Sort by highest-weighted term so that similar examples share blocks, which keeps the block-max bounds tight.
    vectors = (
        map_slices(
            examples,
            vectorize,
            "doc_id long, label int, hash long, terms array<int>, weights array<double>",
        )
        .filter("size(terms) > 0")
        .withColumn("heaviest", F.array_max(F.arrays_zip("weights", "terms"))["terms"])
        .toArrow()
        .sort_by([("heaviest", "ascending"), ("hash", "ascending")])
    )
    columns = [vectors[name].combine_chunks() for name in ("terms", "weights")]
    entries = columns[0].value_parent_indices().to_numpy(), *(
        column.flatten().to_numpy() for column in columns
    )
    ids = vectors["doc_id"].to_numpy()
    labels = vectors["label"].to_numpy()
    return (
        ToxicityModel(
            terms, idf, BlockMaxIndex(*entries), ids, labels, neighbours, stem_letters
        ),
        entries,
    )


def _fit_fallback_model(
    examples: DataFrame, counts: DataFrame, primary: ToxicityModel, max_terms: int
) -> ToxicityModel:
    """Fit the fallback model for texts that contain no terms from `primary`.

    Many of its terms correlate with toxicity by chance, which the training data cannot reveal. The
    slope is therefore tuned on a holdout split: a trial model is built from half the examples and
    evaluated on the held-out examples that would reach the fallback.
    """
    is_train = F.pmod("hash", F.lit(2)) == 0
    train_counts = _example_counts(examples.filter(is_train), WIDER_STEM_LETTERS)
    trial_model, _ = _build_uncalibrated_model(
        examples.filter(is_train),
        train_counts,
        max_terms,
        primary.neighbours,
        is_wider=True,
    )
    release(train_counts)
    model_broadcast = examples.sparkSession.sparkContext.broadcast(trial_model)
    primary_terms = primary.terms

    def compute_votes(texts: pa.Array, labels: pa.Array) -> Iterator[list]:
        unmatched = np.setdiff1d(
            np.arange(len(texts)), _count_terms(texts, STEM_LETTERS, primary_terms)[1]
        )
        if len(unmatched) and (
            results := list(model_broadcast.value.search(texts.take(unmatched)))
        ):
            text_indices, rows, similarities = zip(*results)
            yield [
                list(map(model_broadcast.value.vote, rows, similarities)),
                labels.take(unmatched[list(text_indices)]),
            ]

    holdout_votes = map_slices(
        examples.filter(~is_train).select("text", "label"),
        compute_votes,
        "vote double, label int",
    )
    votes, labels = (column.to_numpy() for column in holdout_votes.toArrow().columns)

    def log_loss(slope: float) -> float:
        return math.fsum(
            np.logaddexp(0, (1 - 2 * labels) * (slope * votes + primary.intercept))
        )

    model, _ = _build_uncalibrated_model(
        examples, counts, max_terms, primary.neighbours, is_wider=True
    )
    return replace(
        model, slope=min(_WIDER_SLOPES, key=log_loss), intercept=primary.intercept
    )


def _example_counts(examples: DataFrame, stem_letters: tuple[int, ...]) -> DataFrame:
    """Return per-class document frequencies (`term, toxic, clean`) for terms in at least two toxic examples."""

    def count_by_label(texts: pa.Array, labels: pa.Array) -> Iterator[list]:
        terms, rows, term_ids, _ = _count_terms(texts, stem_letters)
        is_toxic = labels.to_numpy()[rows] == 1
        yield [
            terms,
            *(
                np.bincount(term_ids[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            ),
        ]

    return saved(
        map_slices(
            examples.select("text", "label"),
            count_by_label,
            "term string, toxic long, clean long",
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic > 1")
    )


def _select_informative_terms(
    counts: DataFrame, n_toxic: int, n_clean: int, max_terms: int, is_wider: bool
) -> DataFrame:
    """Return `term, n_examples, gain` for the top terms associated with toxicity, ranked by information gain.

    Primary terms must be significant after correcting for multiple comparisons. The fallback
    vocabulary (`is_wider`) accepts any term that is more frequent in toxic examples than in clean ones.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    conditional_entropy = _entropy(toxic, clean) + _entropy(
        n_toxic - toxic, n_clean - clean
    )
    gain = _entropy(F.lit(n_toxic), F.lit(n_clean)) - conditional_entropy
    if is_wider:
        candidates = counts.filter(toxic * n_clean > clean * n_toxic)
    else:
        meets_risk_ratio = toxic * n_clean >= LEAST_RISK_RATIO * clean * n_toxic
        candidates = counts.filter(
            meets_risk_ratio & (gain > max(_LEAST_GAIN, math.log1p(counts.count())))
        )
    top_terms = candidates.orderBy(gain.desc(), "term").limit(max_terms)
    return top_terms.select(
        "term", (toxic + clean).alias("n_examples"), gain.alias("gain")
    )


def _entropy(count_a: Column, count_b: Column) -> Column:
    """Return the binary entropy of two class counts, in nats, multiplied by their sum."""
    n_log_n = [
        count * F.log(F.greatest(count, F.lit(1)))
        for count in (count_a + count_b, count_a, count_b)
    ]
    return n_log_n[0] - n_log_n[1] - n_log_n[2]


def _compute_leave_one_out_votes(
    spark: SparkSession, model: ToxicityModel, entries: tuple
) -> np.ndarray:
    """Compute the vote for each indexed example, excluding the example from its own neighbours."""
    model_broadcast = spark.sparkContext.broadcast((model, entries))

    def compute_votes(example_indices: pa.Array) -> Iterator[float]:
        model, (rows, term_ids, weights) = model_broadcast.value
        for example_index in example_indices.to_pylist():
            span = slice(*rows.searchsorted([example_index, example_index + 1]))
            neighbour_rows, similarities = model.index.nearest(
                term_ids[span], weights[span], model.neighbours + 1
            )
            non_self_indices = np.flatnonzero(neighbour_rows != example_index)[
                : model.neighbours
            ]
            yield model.vote(
                neighbour_rows[non_self_indices], similarities[non_self_indices]
            )

    votes = spark.range(len(model.labels)).withColumn(
        "vote", make_arrow_udf(spark, compute_votes, "double")("id")
    )
    return votes.toArrow().sort_by("id")["vote"].to_numpy()


def _calibrate_model(
    model: ToxicityModel, votes: np.ndarray, n_examples: int, n_toxic: int
) -> ToxicityModel:
    """Calibrate votes to probabilities with Platt scaling. Examples with no vocabulary terms have a vote of 0."""
    n_clean = n_examples - n_toxic
    labels = np.append(model.labels, [1, 0])
    weights = np.append(
        np.ones(len(votes)),
        [n_toxic - model.labels.sum(), n_clean - (1 - model.labels).sum()],
    )
    features = np.column_stack([np.append(votes, [0, 0]), np.ones(len(labels))])
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))

    def log_loss(coefficients: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefficients)
            - targets * (features @ coefficients)
        )

    coefficients = np.zeros(2)
    for _ in range(50):
        scores = _sigmoid(features @ coefficients)
        hessian = (
            features.T * weights * scores * (1 - scores)
        ) @ features + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(
            hessian, features.T @ (weights * (scores - targets))
        )
        coefficients = min(
            (coefficients - newton_step / 2**n_halvings for n_halvings in range(8)),
            key=log_loss,
        )
    return replace(model, slope=coefficients[0], intercept=coefficients[1])


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
