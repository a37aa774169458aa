"""Queries that run each corpus operator with its default settings on the tables in a data directory.

The directory contains `documents` (`doc_id, text`), `labels` (`doc_id, quality, toxic`) and `benchmark`
(`item_id, text`). Tokenizer files are read from `$TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillworks.llm import bpe
from rillworks.llm.decontamination import find_contamination
from rillworks.llm.labels import Fold
from rillworks.llm.line_dedup import dedup_lines
from rillworks.llm.near_duplicates import find_near_duplicate_groups
from rillworks.llm.quality_model import classify_quality
from rillworks.llm.quality_rules import BASE_THRESHOLDS, apply_quality_rules
from rillworks.llm.repeated_spans import dedup_spans
from rillworks.llm.secret_scan import BASE_RULES, find_secrets
from rillworks.llm.token_files import read_documents, write_token_files
from rillworks.llm.tokenizer import read_tokenizer_json
from rillworks.llm.toxicity import (
    REJECT_AT,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from rillworks.plans.workspace import new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUALITY_TEST_FOLD = Fold(n_folds=5, remainder=0)
TOXICITY_TEST_FOLD = Fold(n_folds=4, remainder=2)
GOOD_QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with match counts and a digest for the three base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *[F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def round_trip_digests() -> list[Column]:
    """Return token count and digest columns for comparing `bpe.encode` output across runs."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded text."""
    encoded = bpe.encode(
        table(spark, data_dir, "documents"),
        read_tokenizer_json(BYTE_TOKENIZER),
        round_trip=True,
    )
    return encoded.select("doc_id", *round_trip_digests())


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on all labels outside the 20% test fold."""
    train_labels = table(spark, data_dir, "labels").filter(~QUALITY_TEST_FOLD.holds())
    scores = classify_quality(table(spark, data_dir, "documents"), train_labels)
    return scores.select(
        *_prediction_columns(QUALITY_TEST_FOLD, GOOD_QUALITY_THRESHOLD)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group id."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and failed quality rules; `base_failed` means too short or repetitive."""
    base_rule_names = F.lit([threshold.name for threshold in BASE_THRESHOLDS])
    return apply_quality_rules(table(spark, data_dir, "documents")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that duplicate an earlier span in the corpus."""
    return dedup_spans(table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items, if any, each document contains and where they occur."""
    return find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(table(spark, data_dir, "documents"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the 25% test fold."""
    train_labels = table(spark, data_dir, "labels").filter(~TOXICITY_TEST_FOLD.holds())
    return fit_toxicity_model(table(spark, data_dir, "documents"), train_labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list the labelled examples that support the score."""
    scores = score_toxicity(
        table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scores.select(
        *_prediction_columns(TOXICITY_TEST_FOLD, REJECT_AT), "evidence"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Arrow files of token ids, then read back each document's position and checksum."""
    output_dir = new_folder(spark, "tokens")
    docs = table(spark, data_dir, "documents")
    write_token_files(
        docs, read_tokenizer_json(WORD_TOKENIZER), output_dir, end_id=END_OF_DOCUMENT_ID
    )
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


QUERIES = (
    secret_scan,
    quality_rules,
    quality_classifier,
    toxicity,
    simhash_groups,
    substring_dedup,
    line_dedup,
    decontamination,
    bpe_round_trip,
    token_files,
)


def _prediction_columns(fold: Fold, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        fold.holds().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
