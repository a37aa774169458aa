"""Word statistics over text lines (`file_name, line_no, line_text`).

`word_count` and `get_word_positions` tokenize without normalizing: they are case-sensitive and keep
empty tokens. The other operators use `functions.text.words`, which lowercases and drops empty tokens.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillworks.functions.text import split_tokens, words
from rillworks.operators.messages import tokenize
from rillworks.plans.joins import splittable_join
from rillworks.plans.lineage import materialize
from rillworks.plans.pruning import build_bucket_filter, hash_bucket
from rillworks.plans.ranking import top_per_group
from rillworks.plans.sizing import collect_if_small

INDEX_PAGE_BITS = 16
INDEX_BUCKETS = 32
MAX_PUSHDOWN_WORDS = 2_000


def word_count(lines: DataFrame) -> DataFrame:
    """Count each word across all lines, returning `word, occurrences`."""
    tokens = tokenize(lines, F.col("line_text"))
    return tokens.groupBy(F.col("token").alias("word")).agg(
        F.count("*").alias("occurrences")
    )


def get_word_positions(lines: DataFrame) -> DataFrame:
    """Return `file_name, line_no, word_no, word`, where `word_no` is the 1-based position in the line."""
    indexed_words = F.posexplode(split_tokens(F.col("line_text"))).alias(
        "index", "word"
    )
    return lines.select("file_name", "line_no", indexed_words).select(
        "file_name", "line_no", (F.col("index") + 1).alias("word_no"), "word"
    )


def _explode_words() -> Column:
    return F.explode(words(F.col("line_text"))).alias("word")


def _count_words_per_file(lines: DataFrame) -> DataFrame:
    file_words = lines.select("file_name", _explode_words())
    return file_words.groupBy("file_name", "word").agg(
        F.count("*").alias("occurrences")
    )


def get_top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` most frequent words with their rank, file count and cumulative share of all occurrences."""
    counts = _count_words_per_file(lines)
    total = counts.agg(F.sum("occurrences")).scalar()
    order = [F.desc("occurrences"), F.asc("word")]
    top_words = (
        counts.groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"), F.count("*").alias("n_files"))
        .orderBy(*order)
        .limit(k)
    )
    rank_window = Window.orderBy(*order)
    return top_words.select(
        F.row_number().over(rank_window).alias("place"),
        "word",
        "occurrences",
        "n_files",
        (F.sum("occurrences").over(rank_window) / total).alias("covered_share"),
    )


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Count bigrams within lines, returning `word, next_word, occurrences, next_share`.

    `next_share` is the bigram's share of all bigrams that start with `word`.
    """
    sequence = F.col("sequence")
    bigrams = (
        lines.select(words(F.col("line_text")).alias("sequence"))
        .select(
            F.inline(F.arrays_zip(sequence, F.slice(sequence, 2, F.size(sequence))))
        )
        .toDF("word", "next_word")
        .dropna()
        .groupBy("word", "next_word")
        .agg(F.count("*").alias("occurrences"))
    )
    totals = bigrams.groupBy("word").agg(F.sum("occurrences").alias("total"))
    return splittable_join(bigrams, totals, "word").select(
        "word",
        "next_word",
        "occurrences",
        (F.col("occurrences") / F.col("total")).alias("next_share"),
    )


def extract_file_keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return each file's top `k` words by TF-IDF: `occurrences * ln((file count + 1) / document frequency)`."""
    counts = _count_words_per_file(lines)
    n_files = lines.agg(F.count_distinct("file_name")).scalar()
    # Referencing `occurrences` keeps both branches of the join identical, so they reuse one scan and shuffle.
    doc_frequencies = counts.groupBy("word").agg(
        F.count_if(F.col("occurrences") > 0).alias("holders")
    )
    score = F.col("occurrences") * F.log((n_files + 1) / F.col("holders"))
    scored = splittable_join(counts, doc_frequencies, "word").withColumn("score", score)
    keywords = top_per_group(scored, ["file_name"], [F.desc("score"), "word"], k)
    return keywords.select("file_name", "place", "word", "occurrences", "score")


def build_inverted_index(lines: DataFrame) -> DataFrame:
    """Build an inverted index with columns `word, file_name, page, occurrences, line_nos`.

    A page covers 65,536 consecutive lines, which keeps rows small even for a frequent word in a huge
    file. Lines are repartitioned by page before tokenizing to avoid shuffling individual words. Each
    task's rows are aggregated in word order.
    """
    return (
        lines.withColumn("page", F.shiftright("line_no", INDEX_PAGE_BITS))
        .repartition("file_name", "page")
        .select("file_name", "page", "line_no", _explode_words())
        .sortWithinPartitions("word", "file_name", "page")
        .groupBy("word", "file_name", "page")
        .agg(F.sort_array(F.collect_list("line_no")).alias("uses"))
        .withColumns(
            {
                "occurrences": F.size("uses").cast("long"),
                "line_nos": F.array_distinct("uses"),
            }
        )
        .drop("uses")
    )


def index_bucket() -> Column:
    """Return the hash bucket of `word` in a stored index."""
    return hash_bucket("word", INDEX_BUCKETS)


def merge_posting_lists(pages: DataFrame) -> DataFrame:
    """Merge pages into one row per word and file, for consumers that need complete posting lists.

    Only files that extend beyond the first page are re-aggregated.
    """
    long_files = (
        pages.filter("page <> 0")
        .select("file_name", F.lit(True).alias("is_long"))
        .distinct()
    )
    if long_files.isEmpty():
        return pages.drop("page")
    flagged = splittable_join(
        pages.drop("page"), materialize(long_files), "file_name", "left"
    )
    merged = (
        flagged.filter("is_long")
        .groupBy("word", "file_name")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sort_array(F.flatten(F.collect_list("line_nos"))).alias("line_nos"),
        )
    )
    return flagged.filter("is_long IS NULL").drop("is_long").unionByName(merged)


def search_index(pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Return `term, file_name, line_no` for each line containing all words of a search `term`, in any order.

    `pages` must have a `bucket` column with each word's `index_bucket`. A filter on the search words'
    buckets is pushed down to the scan, as is a filter on the words themselves when there are few
    enough for data skipping to help.
    """
    search_words = (
        search_terms.select(
            "term", F.array_distinct(words(F.col("term"))).alias("parts")
        )
        .distinct()
        .select(
            "term", F.size("parts").alias("needed"), F.explode("parts").alias("word")
        )
    )
    pages = pages.filter(build_bucket_filter(search_words, "word", INDEX_BUCKETS))
    if pushdown_words := collect_if_small(
        search_words.select("word").distinct(), MAX_PUSHDOWN_WORDS
    ):
        pages = pages.filter(F.col("word").isin([word for (word,) in pushdown_words]))
    return (
        splittable_join(pages, search_words, "word")
        .select("term", "needed", "file_name", F.explode("line_nos").alias("line_no"))
        .groupBy("term", "needed", "file_name", "line_no")
        .agg(F.count("*").alias("found"))
        .filter("found = needed")
        .select("term", "file_name", "line_no")
    )
