import random

from pyspark.sql.functions import lit

from epilake.llm.substrings import SpanRule, remove_repeated_spans, split_sentences
from tests.llm.corpus import documents, random_text, random_words


def reference_deduplicate_substrings(texts: list[str], rule: SpanRule) -> list[str]:
    """Remove repeated spans by brute force, checking every span of consecutive sentences in input order."""
    seen, results = set(), []
    for text in texts:
        offsets, sentences = split_sentences(text)
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                num_chars = sum(map(len, span))
                if num_chars >= rule.long_chars or (
                    len(span) >= rule.sentences and num_chars >= rule.min_chars
                ):
                    removed_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        retained_indices = [
            i for i in range(len(sentences)) if i not in removed_indices
        ]
        results.append(
            "".join(text[offsets[i] : offsets[i + 1]] for i in retained_indices)
        )
    return results


def test_splits_sentences_at_terminal_punctuation_and_newlines():
    text = ' \nOne 3.5 m. "Two?"  Three\r\n\nFour。五！ Six'
    offsets, sentences = split_sentences(text)
    assert sentences == ["One 3.5 m.", '"Two?"', "Three", "Four。", "五！", "Six"]
    assert (offsets[0], offsets[-1]) == (0, len(text))


def test_span_removal_matches_brute_force(spark, as_if_huge):
    rng = random.Random(6)
    sentence_pool = [
        " ".join(random_words(rng, size)) + "." for size in (1, 1, 2, 3, 5, 8, 13, 30)
    ]
    texts = [
        "".join(
            rng.choice(sentence_pool) + rng.choice([" ", "\n", "  "])
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(80)
    ]
    rule = SpanRule(sentences=3, min_chars=50, long_chars=120)
    rows = (
        remove_repeated_spans(documents(spark, list(enumerate(texts))[::-1]), rule)
        .orderBy("doc_id")
        .collect()
    )

    assert (
        [row.text for row in rows]
        == reference_deduplicate_substrings(texts, rule)
        != texts
    )
    for text, row in zip(texts, rows, strict=True):
        removed_offsets = {
            offset
            for span in row.removed_spans
            for offset in range(span.start, span.end)
        }
        assert (
            "".join(
                char
                for offset, char in enumerate(text)
                if offset not in removed_offsets
            )
            == row.text
        )


def test_handles_edge_case_rows(spark):
    rng = random.Random(7)
    passage = random_text(rng, 6)
    unpunctuated = " ".join(random_words(rng, 51))
    long_text = random_text(rng, 20_000)
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, f"Yes. No. Maybe.\n{passage}"),
        (4, f"Yes. No. Maybe.\n{passage}"),
        (5, f"{long_text} {passage}"),
        (6, f"{unpunctuated}\nYes. No. Maybe.\n{unpunctuated}"),
    ]
    result_df = remove_repeated_spans(
        documents(spark, rows).withColumns(
            {"removed_spans": lit(0), "document": lit(9)}
        )
    )
    assert result_df.orderBy("doc_id").select(
        "text", "removed_sentences", "document"
    ).collect() == [
        ("", 6, 9),
        *((text, 0, 9) for _, text in rows[1:6]),
        (f"{long_text} ", 6, 9),
        (f"{unpunctuated}\nYes. No. Maybe.\n", 1, 9),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
