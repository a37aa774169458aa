import random
from collections import Counter

from rillworks.llm import __main__ as command_line
from rillworks.llm import queries
from rillworks.llm.quality_rules import Threshold, apply_quality_rules
from tests.compare import get_executed_plan
from tests.llm.corpus import collect_by_doc_id, documents, random_prose, random_words


def brute_force_quality_metrics(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_match_brute_force(spark, tmp_path):
    rng = random.Random(17)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\n",
        "é😀 ",
        "#<\t",
        " \n",
        "\x0b",
        "c\r\n",
        "x y ",
        "\x1c",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 12)], k=rng.randint(0, 120)))
        for _ in range(300)
    ]
    phrase = random_words(rng, 15)
    texts += [
        " ".join(phrase + random_words(rng, n_words) + phrase) for n_words in (69, 70)
    ]
    texts += [
        None,
        "",
        "w " * 8,
        "w " * 9,
        " ".join(phrase + random_words(rng, 100_000) + phrase),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result = collect_by_doc_id(queries.quality_rules(spark, str(tmp_path)))
    assert [tuple(result[doc_id])[1:7] for doc_id in range(len(texts))] == [
        brute_force_quality_metrics(text or "") for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in result.values())


def test_low_quality_texts_fail_the_corresponding_rule(spark):
    rng = random.Random(18)
    clean_text = random_prose(rng, 12)
    # Deliberately corrupted versions of one synthetic text, keyed by the rule they violate.
    text_by_rule = {
        "too_short": clean_text[:50],
        "repeated_phrases": f"{clean_text} {clean_text}",
        "word_length": clean_text.replace(" ", "", 80) + " x" * 20 + "y" * 400,
        "symbols": clean_text.replace(" ", " | "),
        "capitals": clean_text.upper(),
        "few_stop_words": " ".join(random_words(rng, 80)),
        "repeated_lines": clean_text + "\nRead more" * 4,
        "short_lines": clean_text.replace(" ", "\n"),
    }
    result = collect_by_doc_id(
        apply_quality_rules(documents(spark, [*text_by_rule.values(), clean_text]))
    )
    for doc_id, rule in enumerate(text_by_rule):
        assert rule in result[doc_id].failed_rules and not result[doc_id].kept
    assert result[len(text_by_rule)].kept


def test_custom_rules_compile_to_plan_without_shuffles_or_python_udfs(spark):
    result_df = apply_quality_rules(
        documents(spark, ["a b", "a b c"]), [Threshold("long", "n_words", most=2)]
    )
    assert [row.kept for row in result_df.collect()] == [True, False]
    assert not any(
        node in get_executed_plan(result_df)
        for node in ("Exchange", "EvalPython", "MapInArrow")
    )
    assert apply_quality_rules(documents(spark, [None]), []).first().kept


def test_cli_writes_quality_rule_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    documents(spark, ["too short"]).write.parquet(f"{tmp_path}/documents.parquet")
    command_line.main(
        ["quality_rules", "--data", str(tmp_path), "--output", f"{tmp_path}/out"]
    )
    assert not spark.read.parquet(f"{tmp_path}/out").first().kept
