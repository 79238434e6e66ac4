import sys
from itertools import product

import pyarrow as pa
import pytest
import regex

from epilake.llm.arrays import iter_text_slices
from epilake.llm.bpe import WORD_COUNT_BATCH_SIZE, _find_common_words
from epilake.llm.splitting import SPLIT_PATTERN, split_words
from tests.llm.corpus import documents


def assert_split_matches_regex(
    texts: list[bytes], pattern: str = SPLIT_PATTERN
) -> None:
    slices = iter_text_slices(pa.array(texts, pa.binary()), 10_000)
    splitter = regex.compile(pattern)
    actual = [
        words
        for text_slice in slices
        for words in split_words(text_slice, pattern).to_pylist()
    ]
    assert actual == [
        [word.encode() for word in splitter.findall(text.decode(errors="replace"))]
        for text in texts
    ]


def test_split_matches_regex_for_all_short_texts():
    alphabet = "'srel1. \n 　語😀"
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    texts += ["it'sn't we're'vex I'm he'll'd 'tis O'Dell it'S they'LL x'l y'v"]
    assert_split_matches_regex([text.encode() for text in texts])


def test_character_classes_match_regex_for_all_code_points():
    characters = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    assert_split_matches_regex([characters.encode()])


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S{1,2}"])
@pytest.mark.parametrize(
    "texts",
    [
        [],
        [b"", b""],
        [b"it'", b"s ", b"", b"we'r", b"e  ", b"'"],
        # Deliberately malformed UTF-8.
        [
            b"caf\xc3",
            b"\xa9 \xff's",
            b"a\xed\xa0\x80b",
            b"\xc0\xaf",
            b"\xf4\x90\x80\x80",
        ],
        [b"caf\xc3", b"\xa9"],
    ],
)
def test_words_and_characters_do_not_cross_text_boundaries(texts, pattern):
    assert_split_matches_regex(texts, pattern)


def test_word_counts_are_aggregated_across_batches(spark):
    numbers = [f" {number}" for number in range(3 * WORD_COUNT_BATCH_SIZE)]
    texts = [
        "".join(numbers[start : start + 1000]) for start in range(0, len(numbers), 1000)
    ]
    for word, indices in {" near": (0, 200), " far": (0, -1), " once": (700,)}.items():
        for i in indices:
            texts[i] += word
    common_words_df = _find_common_words(
        documents(spark, enumerate(texts)).coalesce(1), SPLIT_PATTERN, 10
    )
    assert sorted(row.word for row in common_words_df.collect()) == [b" far", b" near"]
