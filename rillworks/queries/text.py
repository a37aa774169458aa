"""Queries on text files (`text_lines`)."""

from pyspark.sql import DataFrame, SparkSession

from rillworks.jobs import text as jobs
from rillworks.operators import terms, words
from rillworks.queries import sql_parts as sql
from rillworks.queries import tables
from rillworks.queries.tables import OutputPaths


def _text_lines_path(data_dir: str) -> str:
    return tables.path(data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each space-separated word, without normalization."""
    return words.word_count(tables.text_lines(spark, data_dir))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest({sql.tokens_sql("line_text")}) AS word FROM text_lines) GROUP BY word
"""


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts as `(word,count)` text files and return each count with its output line."""
    return jobs.WordCount(
        files=_text_lines_path(data_dir), output=OutputPaths(spark).path("counts")
    ).run(spark)


WORD_COUNT_FILES_SQL = f"SELECT *, '(' || word || ',' || occurrences || ')' AS out_line FROM ({WORD_COUNT_SQL})"


def count_matching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines containing each of the terms `dog` and `good`."""
    return jobs.CountMatchingLines(
        files=_text_lines_path(data_dir), echo=tables.log
    ).run(spark)


COUNT_MATCHING_LINES_SQL = """
SELECT term, (SELECT count(*) FROM text_lines WHERE contains(line_text, term)) AS matching_lines
FROM (VALUES ('dog'), ('good')) AS terms(term)
"""


def search_term_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and files containing each term in `search_terms`."""
    return terms.count_lines_per_term(
        tables.text_lines(spark, data_dir), tables.search_terms(spark, data_dir)
    )


SEARCH_TERM_LINE_COUNTS_SQL = """
SELECT term, count(line_text) AS matching_lines, count(DISTINCT file_name) AS matching_files
FROM (SELECT DISTINCT term FROM search_terms WHERE term IS NOT NULL)
LEFT JOIN text_lines ON contains(line_text, term) GROUP BY term
"""


def estimate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of lines containing `good`, with its standard error, from a reproducible 10% sample."""
    return jobs.EstimateShare(files=_text_lines_path(data_dir), echo=tables.log).run(
        spark
    )


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word with its file name, line number and position in the line."""
    return words.get_word_positions(tables.text_lines(spark, data_dir))


TOKENIZE_LINES_SQL = f"""
SELECT file_name, line_no, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT *, {sql.tokens_sql("line_text")} AS words FROM text_lines)
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words with their cumulative share of all word occurrences."""
    return words.get_top_words(tables.text_lines(spark, data_dir))


TOP_WORDS_SQL = f"""
SELECT (row_number() OVER ranking)::INT AS place, *,
       sum(occurrences) OVER ranking / sum(occurrences) OVER () AS covered_share
FROM (SELECT word, count(*) AS occurrences, count(DISTINCT file_name) AS n_files
      FROM {sql.FILE_WORDS} GROUP BY word)
WINDOW ranking AS (ORDER BY occurrences DESC, word) QUALIFY place <= 100
"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams, which form the weighted edges of a word graph."""
    return words.count_bigrams(tables.text_lines(spark, data_dir))


WORD_PAIR_COUNTS_SQL = """
SELECT word, next_word, count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY word) AS next_share
FROM (SELECT unnest(words) AS word, unnest(words[2:]) AS next_word
      FROM (SELECT regexp_extract_all(lower(line_text), '[^ ]+') AS words FROM text_lines))
WHERE next_word IS NOT NULL GROUP BY word, next_word
"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords for each file, ranked by TF-IDF."""
    return words.extract_file_keywords(tables.text_lines(spark, data_dir))


FILE_KEYWORDS_SQL = f"""
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word))::INT AS place,
       word, occurrences, score
FROM (SELECT file_name, word, count(*) AS occurrences,
             count(*) * ln((SELECT count(DISTINCT file_name) + 1 FROM text_lines)
                           / count(*) OVER (PARTITION BY word)) AS score
      FROM {sql.FILE_WORDS} GROUP BY file_name, word)
QUALIFY place <= 5
"""


def _build_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.BuildWordIndex(
        files=_text_lines_path(data_dir), output=OutputPaths(spark).table
    ).run(spark)


def word_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index and return the line numbers for each word and file."""
    return words.merge_posting_lists(_build_word_index(spark, data_dir).drop("bucket"))


WORD_LINE_INDEX_SQL = f"""
SELECT word, file_name, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos
FROM {sql.FILE_WORDS} GROUP BY word, file_name
"""


def indexed_word_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with a whole-word match for every word of a search term, using only the stored index."""
    return words.search_index(
        _build_word_index(spark, data_dir), tables.search_terms(spark, data_dir)
    )


INDEXED_WORD_SEARCH_SQL = """
SELECT term, file_name, line_no
FROM (SELECT DISTINCT term, regexp_extract_all(lower(term), '[^ ]+') AS wanted FROM search_terms)
JOIN (SELECT *, string_split(lower(line_text), ' ') AS words FROM text_lines) ON list_has_all(words, wanted)
WHERE len(wanted) > 0
"""


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts, per file and overall, from stored sketches."""
    return jobs.EstimateVocabularySizes(
        files=_text_lines_path(data_dir), output=OutputPaths(spark).table
    ).run(spark)
