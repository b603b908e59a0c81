"""Tests for the language and quality classifiers, using synthetic languages and junk text."""

import random

import numpy as np
import pytest

from larder.llm.language import LanguageModel
from larder.llm.quality import QualityModel
from tests.helpers import collect_rows

SYLLABLES = {
    "xa": "ka ri to mu ne sa la".split(),
    "yo": "sch un ber ei ter sa la".split(),
}
LABELLED = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def generate_text(lang, seed, num_words):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def junk(seed):
    return generate_text("xa", seed, 80).replace(
        " ", random.Random(seed).choice(["!!! ", " | ", "$$$ "])
    )


@pytest.fixture
def languages(frame):
    rows = [
        (n, generate_text(lang, n, 60), lang) for n in range(400) for lang in SYLLABLES
    ]
    edge_cases = [
        (None, None, "xa"),
        (1, "no label", None),
        (2, "123", "zz"),
        *[rows[0]] * 400,
    ]
    return LanguageModel.fit(frame(rows + edge_cases, LABELLED))


def test_predicts_language_or_rejects_text(frame, languages):
    texts = [generate_text("xa", 1000, 50_000), generate_text("yo", 1001, 20).upper()]
    texts += ["sala", "привет мир " * 9]
    rows = collect_rows(
        languages.predict(frame(enumerate([*texts, None, "", "12 — 3!"]))), "doc_id"
    )
    assert [row["rejected"] for row in rows] == [False] * 2 + [True] * 5
    assert [row["lang_pred"] for row in rows[:2]] == ["xa", "yo"]
    assert all(row["lang_pred"] in SYLLABLES for row in rows[2:4])
    assert [(row["lang_pred"], row["score"]) for row in rows[4:]] == [("und", 0)] * 3


def test_long_text_is_classified_without_truncation(frame, languages):
    text = f"{generate_text('xa', 1, 5000)} {generate_text('yo', 2, 20_000)}"
    assert languages.predict(frame([(1, text)])).first().lang_pred == "yo"


def test_learns_language_from_single_long_text(frame):
    rows = [(n, generate_text("xa", n, 60), "xa") for n in range(400)]
    model = LanguageModel.fit(
        frame([*rows, (400, generate_text("yo", 0, 250_000), "yo")], LABELLED)
    )
    holdout_df = frame(enumerate(generate_text(lang, 999, 30) for lang in SYLLABLES))
    assert [
        row["lang_pred"] for row in collect_rows(model.predict(holdout_df), "doc_id")
    ] == ["xa", "yo"]


def test_distinguishes_sixty_languages(frame, monkeypatch):
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    lang_codes = [f"l{n}" for n in range(60)]
    for lang_code in lang_codes:
        monkeypatch.setitem(
            SYLLABLES, lang_code, random.Random(lang_code).sample(syllables, 20)
        )
    rows = [
        (n, generate_text(lang, n, 100), lang) for n, lang in enumerate(lang_codes * 55)
    ]
    model = LanguageModel.fit(frame(rows[300:], LABELLED))
    predictions = collect_rows(model.predict(frame(rows[:300], LABELLED)))
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) >= 0.99
    assert np.mean([row["rejected"] for row in predictions]) <= 0.02


def test_single_word_scores_are_calibrated(frame, languages):
    words = [
        (n, generate_text(lang, n + 5000, 1), lang)
        for n in range(1500)
        for lang in SYLLABLES
    ]
    rows = collect_rows(languages.predict(frame(words, LABELLED)))
    is_correct = np.array([row["lang_pred"] == row["lang"] for row in rows])
    assert np.mean([row["score"] for row in rows]) == pytest.approx(
        is_correct.mean(), abs=0.03
    )
    assert (
        is_correct.mean()
        < 0.97
        < is_correct[[not row["rejected"] for row in rows]].mean()
    )


def test_empty_training_set_rejects_only_texts_without_letters(frame):
    model = LanguageModel.fit(frame([], LABELLED))
    rows = collect_rows(model.predict(frame([(1, "word"), (2, "42")])), "doc_id")
    assert [(row["lang_pred"], row["rejected"]) for row in rows] == [
        ("und", False),
        ("und", True),
    ]
    assert model.predict(frame([])).collect() == []


def test_quality_model_scores_junk_low_and_handles_edge_cases(frame):
    rows = [(n, generate_text("xa", n, 80) if n % 4 else junk(n)) for n in range(400)]
    labels = [(n, int(n % 4 > 0)) for n in range(300)]
    labels += [(None, 1), (1, None), (2, 7), (3, 1), (999, 0)]
    edge_cases = [
        (500, None),
        (501, ""),
        (502, "é"),
        (503, generate_text("xa", 0, 50_000)),
        (503, "twice"),
    ]
    model = QualityModel.fit(
        frame(rows + edge_cases), frame([*labels, (500, 0)], LABELS)
    )
    scores = np.array(
        [
            row["score"]
            for row in collect_rows(model.score(frame(rows + edge_cases)), "doc_id")
        ]
    )
    assert np.mean((scores[300:400] > 0.5) == (np.arange(100) % 4 > 0)) >= 0.97
    assert len(scores) == 405 and scores[400] == scores[401]
    assert 0 <= scores.min() < scores.max() <= 1


@pytest.mark.parametrize(("marks", "share"), [([], 1 / 2), ([1, 1, 1], 4 / 5)])
def test_quality_score_falls_back_to_smoothed_prior_with_too_few_labels(
    frame, marks, share
):
    docs_df = frame(enumerate(["one", "two", "three", None]))
    model = QualityModel.fit(docs_df, frame(enumerate(marks), LABELS))
    scores = [row.score for row in model.score(docs_df).collect()]
    assert scores == pytest.approx([share] * 4, abs=0.001)
    assert model.score(frame([])).collect() == []
