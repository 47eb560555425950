import os
import re
import string
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barwright.llm import bpe
from barwright.llm.vocabulary import Vocabulary
from barwright.llm.word_merges import ID_TYPE, PLAIN_LETTERS
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

EDGE_CASE_FRAGMENTS = [
    "a",
    "ab",
    "the ",
    " ",
    "\n",
    " ",
    "'s",
    "'",
    "!",
    "7",
    "é",
    "é",
    "̣",
    "Σ",
    "İ",
]
EDGE_CASE_FRAGMENTS += [
    "中",
    "🙂",
    "\x01",
    "\x1f",
    "ᄀ",
    "ᅡ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
RUNS = st.tuples(
    st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 150, 700])
)
TEXTS = st.lists(RUNS, max_size=25).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codecs(request, spark) -> tuple[Vocabulary, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return Vocabulary(spark, request.param), Tokenizer.from_file(str(path))


@settings(deadline=None, max_examples=150)
@given(text=TEXTS, leaf_chars=st.sampled_from([40, 300, 1000]))
def test_tree_merge_matches_full_text_encoding_at_any_depth(codecs, text, leaf_chars):
    vocabulary, reference_tokenizer = codecs
    leaves = bpe.split_into_leaves(text, leaf_chars)
    assert "".join(leaves) == text and max(map(len, leaves)) <= leaf_chars
    token_ids = (
        np.frombuffer(buffer, ID_TYPE)
        for buffer in vocabulary.encode(pa.array(leaves)).to_pylist()
    )
    root = bpe.merge_leaves(list(map(bpe.EncodedChunk, leaves, token_ids)), vocabulary)
    assert (
        root.ids.tolist()
        == reference_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_plain_letter_and_punctuation_merges_match_reference_tokenizer(codecs):
    vocabulary, reference_tokenizer = codecs
    letters = re.findall(f"[{PLAIN_LETTERS}]", "".join(map(chr, range(0xA000))))
    texts = [f"{letter} a{letter * 2}." for letter in letters]
    texts += [
        f"The{a}{b}{b} {a * 5}s" for a in string.punctuation for b in string.punctuation
    ]
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    packed_ids = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        np.frombuffer(buffer, ID_TYPE).tolist() for buffer in packed_ids
    ] == expected


@pytest.mark.parametrize("in_one_step", [False, True])
def test_encode_and_decode_match_reference_tokenizer(spark, codecs, in_one_step):
    vocabulary, reference_tokenizer = codecs
    long_text = " ".join(generate_words(1, 20_000))
    long_word = "".join(generate_words(2, 3000))
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_FRAGMENTS),
        "a" * 9001,
        long_text,
        *[long_word] * 3,
        long_word[1:],
    ]
    doc_ids = [*range(len(texts) - 4), None, -1, -1, -1]
    docs = documents(spark, texts, doc_ids)
    docs = corpora.with_conflicting_columns(docs, "token_ids", "leaf", "copies")
    encoded = bpe.encode(docs, vocabulary, leaf_chars=2000, round_trip=in_one_step)
    rows = (encoded if in_one_step else bpe.decode(encoded, vocabulary)).collect()

    expected = Counter()
    for doc_id, text in zip(doc_ids, texts, strict=True):
        token_ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(token_ids, skip_special_tokens=False)
        expected[
            doc_id, len(token_ids), np.array(token_ids, "<u4").tobytes(), decoded
        ] += 1
    assert (
        Counter((r.doc_id, r.n_tokens, bytes(r.token_ids), r.decoded) for r in rows)
        == expected
    )


def test_null_and_unknown_ids_decode_to_empty_string(spark, codecs):
    rows = [(None,), (np.array([10**6], ID_TYPE).tobytes(),)]
    decoded = bpe.decode(spark.createDataFrame(rows, "token_ids binary"), codecs[0])
    assert [row.decoded for row in decoded.collect()] == ["", ""]


def test_empty_input_returns_no_rows(spark, codecs):
    assert bpe.decode(bpe.encode(documents(spark, []), codecs[0]), codecs[0]).isEmpty()
