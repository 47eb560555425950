import random

import numpy as np
import pytest

from barwright.llm.language_id import train_language_identifier
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, documents

# Synthetic languages with overlapping syllables.
SYLLABLES = {
    "aa": "ka ko mi na ro su te ya".split(),
    "bb": "ka mi ber und sch ein zu ö".split(),
    "cc": "na ro eau que ç ent te oi".split(),
}


def generate_text(language: str, num_words: int, rng: random.Random) -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(lang, 80, rng), lang)
        for lang in ["aa"] * 400 + ["bb", "cc"] * 40
    ]
    edge_cases = [
        (None, "aa"),
        ("", "dd"),
        ("1234", "dd"),
        ("kako mina", None),
        *[rows[0]] * 200,
    ]
    return spark.createDataFrame(rows + edge_cases, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_identifier(labelled, sample_bytes=90_000)


def test_predicts_language_of_unseen_documents_from_full_text(spark, model):
    rng = random.Random(1)
    labels = list(SYLLABLES) * 30
    texts = [generate_text(lang, 15, rng) for lang in labels]
    texts.append(
        f"{generate_text('aa', 5_000, rng)} {generate_text('bb', 200_000, rng)}".upper()
    )
    docs = corpora.with_conflicting_columns(documents(spark, texts), "score", "lang")
    predictions = collect_by_id(model.predict(docs))
    assert [predictions[n].lang_pred for n in range(len(texts))] == [*labels, "bb"]
    assert not any(row.rejected for row in predictions.values())
    assert corpora.preserves_conflicting_columns(predictions.values())


@pytest.mark.parametrize("words", [1, 2, 10])
def test_scores_are_calibrated_across_text_lengths(model, words):
    rng = random.Random(2)
    labels = np.arange(3000) % 3
    probs = model.probabilities(
        [generate_text(model.languages[n], words, rng).encode() for n in labels]
    )
    accuracy = (probs.argmax(axis=1) == labels).mean()
    assert probs.max(axis=1).mean() == pytest.approx(accuracy, abs=0.05)


def test_texts_without_letters_are_undetermined_and_unseen_scripts_rejected(
    spark, model
):
    texts = [
        None,
        "",
        " \n",
        "12 + 3 = 15 € 🙂",
        "Съешь же ещё этих мягких французских булок",
    ]
    *no_letter_rows, cyrillic_row = model.predict(
        documents(spark, texts, ids=[None] * 5)
    ).collect()
    assert {(row.lang_pred, row.score, row.rejected) for row in no_letter_rows} == {
        ("und", 0, True)
    }
    assert cyrillic_row.rejected and cyrillic_row.lang_pred in SYLLABLES


def test_training_is_invariant_to_partitioning_and_duplicate_rows(labelled, model):
    retrained = train_language_identifier(
        labelled.union(labelled).repartition(3), sample_bytes=90_000
    )
    assert retrained.languages == list(SYLLABLES)
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_handles_empty_input(spark, labelled, model):
    assert model.predict(documents(spark, [])).isEmpty()
    row = (
        train_language_identifier(labelled.limit(0))
        .predict(documents(spark, ["kako"]))
        .first()
    )
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, False)
