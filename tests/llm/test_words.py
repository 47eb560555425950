from hypothesis import given
from hypothesis import strategies as st

from barwright.llm.words import TokenizedTexts
from tests.llm.corpora import shingles_of, reference_split_words

FRAGMENTS = st.sampled_from([*"aAbéÉ \n\x0b\x00\x1c", "a" * 8, "a" * 7])
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=40).map("".join), max_size=6)


def is_same_grouping(left, right) -> bool:
    return len(set(left)) == len(set(right)) == len(set(zip(left, right, strict=True)))


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    assert tokenized.counts.tolist() == [
        len(reference_split_words(text)) for text in texts
    ]
    expected_words = [word for text in texts for word in reference_split_words(text)]
    assert is_same_grouping(expected_words, tokenized.hashes.tolist())


@given(TEXTS)
def test_shingles_are_independent_of_batch_position(texts):
    shingles, _ = TokenizedTexts([text.encode() for text in texts * 2]).shingles(5)
    assert len(set(shingles.tolist())) == len(set().union(*map(shingles_of, texts)))
