"""Rule-based quality screening: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillworks.llm.documents import select_texts
from rillworks.llm.expressions import let, positions, total
from rillworks.llm.stop_words import STOP_WORDS

WINDOW_WORDS = 8
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Threshold:
    """A text passes if `count`, divided by the count `per` if one is named, lies within the bounds (included).

    A ratio whose divisor is 0 passes, and so does any text with fewer words than `from_words`.
    """

    name: str
    count: str
    per: str | None = None
    least: float = 0
    most: float = float("inf")
    from_words: int = 0

    def fails(self, counts: Column) -> Column:
        value = F.try_divide(
            counts[self.count], counts[self.per] if self.per else F.lit(1)
        )
        return (counts["n_words"] >= self.from_words) & ~value.between(
            self.least, self.most
        )


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", least=20),
    Threshold("repeated_phrases", "n_repeat_words", "n_words", most=0.3),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", "n_words", least=2.5, most=12),
    Threshold("symbols", "n_symbols", "n_words", most=0.25),
    Threshold("capitals", "n_capitals", "word_chars", most=0.3),
    Threshold("few_stop_words", "n_stop_words", "n_words", least=0.08, from_words=50),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Threshold("short_lines", "n_lines", "n_words", most=0.4),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """For every row: `doc_id`, the counts below, `failed_rules` in the table's order, and `kept` if none failed.

    - `n_words`, `word_chars`: runs without ASCII white space, and the code points in them.
    - `n_symbols`, `n_capitals`: the characters `#*$%&|<>`, and A-Z.
    - `n_stop_words`: words that are in `stop_words`, as given or capitalised.
    - `n_lines`, `n_dup_lines`: lines with a word, and those of them that equal an earlier line.
    - `n_repeat_words`: words in any run of eight that occurs twice or more, the first time included.

    A null or empty text has 0 for every count, so it is too short.
    """

    def judged(counts: Column) -> Column:
        names = [
            F.when(threshold.fails(counts), F.lit(threshold.name))
            for threshold in thresholds
        ]
        failed = F.array_compact(F.array(*names).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    return select_texts(docs).select(
        "doc_id",
        F.inline(F.transform(F.array(_counts(F.col("text"), stop_words)), judged)),
    )


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(_SPACES)) != ""
    )

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                _has_duplicate_window_hash(words), _count_words_in_repeats(words)
            ).otherwise(0),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    words = F.regexp_extract_all(text, F.lit(f"[^{_SPACES}]+"), 0)
    return let(words, lambda words: let(lines, lambda lines: counted(words, lines)))


def _has_duplicate_window_hash(words: Column) -> Column:
    """Whether two windows have the same hash. Most texts have none, and hashes cost far less than the windows."""
    hashes = F.transform(words, lambda word: F.crc32(word))
    # Each step doubles the words under a hash, and adds at most ten bits to it.
    for width, multiplier in ((1, 1009), (2, 907), (4, 787)):
        hashes = let(
            hashes, partial(_combine_window_hashes, width=width, multiplier=multiplier)
        )
    n_windows = F.size(words) - WINDOW_WORDS + 1
    return (n_windows > 1) & (
        F.size(F.array_distinct(F.slice(hashes, 1, n_windows))) < n_windows
    )


def _combine_window_hashes(hashes: Column, width: int, multiplier: int) -> Column:
    return F.zip_with(
        hashes,
        F.slice(hashes, width + 1, F.size(hashes)),
        lambda left, right: left * multiplier + right,
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Sorting brings equal windows together, which keeps a very long text from costing its length squared."""

    def window(start: Column) -> Column:
        text = F.concat_ws(" ", *[words[start + step] for step in range(WINDOW_WORDS)])
        return F.struct(text.alias("text"), start.alias("start"))

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(item: Column, rank: Column) -> Column:
            return item["text"].isin(
                F.get(ordered, rank - 1)["text"], F.get(ordered, rank + 1)["text"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        return total(
            positions(F.size(starts)),
            lambda rank: F.least(
                F.get(starts, rank + 1) - starts[rank], F.lit(WINDOW_WORDS)
            ),
        )

    windows = F.transform(positions(F.size(words) - WINDOW_WORDS + 1), window)
    return let(let(F.sort_array(windows), repeated_starts), covered)
