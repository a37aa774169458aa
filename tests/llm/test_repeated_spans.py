import random

from rillworks.llm.repeated_spans import SpanSize, dedup_spans, split_sentences
from tests.llm.corpus import collect_by_doc_id, documents, random_prose, random_sentence


def brute_force_span_dedup(texts: list[str], min_size: SpanSize) -> list[str]:
    def meets_min_size(window: list[str]) -> bool:
        n_words = sum(len(sentence.split()) for sentence in window)
        return n_words >= min_size.enough_words or (
            len(window) >= min_size.sentences and n_words >= min_size.fewest_words
        )

    seen, results = set(), []
    for text in texts:
        sentences, removed_indices = split_sentences(text), set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                window = sentences[start:end]
                if meets_min_size(window) and not (
                    meets_min_size(window[1:]) and meets_min_size(window[:-1])
                ):
                    span = tuple(
                        word for sentence in window for word in sentence.split()
                    )
                    removed_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        results.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            )
        )
    return results


def test_split_sentences_is_lossless():
    sentences = [
        "\n Pi is 3.14, e.g.so!  ",
        'He said "no." ',
        "A line\n\n",
        "你好。",
        "Why?!\t",
        "End",
    ]
    assert split_sentences("".join(sentences)) == sentences
    assert split_sentences("") == []


def test_dedup_spans_matches_brute_force(spark):
    rng = random.Random(13)
    sentences = [
        random_sentence(rng, n_words) for n_words in (1, 2, 5, 8, 9, 12, 17, 35)
    ]
    texts = [
        "".join(
            sentence + rng.choice([" ", "\n", "  "])
            for sentence in rng.choices(sentences, k=12)
        )
        for _ in range(60)
    ]
    result = collect_by_doc_id(dedup_spans(documents(spark, texts)))
    assert [
        result[doc_id].text for doc_id in range(len(texts))
    ] == brute_force_span_dedup(texts, SpanSize())
    for doc_id, text in enumerate(texts):
        for start, end in reversed(result[doc_id].removed_spans):
            text = text[:start] + text[end:]
        assert text == result[doc_id].text


def test_keeps_only_first_occurrence_of_repeated_passage(spark):
    rng = random.Random(14)
    passage = random_prose(rng, 6) + " "
    short_span = "Yes. No. Maybe so. "
    long_sentence = random_sentence(rng, 40) + " "
    unique = [random_prose(rng) + " " for _ in range(4)]
    texts = [
        unique[0] + passage,
        unique[1] + passage + short_span,
        short_span + unique[2],
        unique[3] + short_span,
        passage,
        long_sentence * 5_000,
    ]
    result = collect_by_doc_id(dedup_spans(documents(spark, texts)))
    assert [result[doc_id].text for doc_id in range(6)] == [
        texts[0],
        unique[1] + short_span,
        texts[2],
        texts[3],
        "",
        long_sentence,
    ]
    assert [result[doc_id].n_removed for doc_id in range(6)] == [0, 6, 0, 0, 6, 4_999]
