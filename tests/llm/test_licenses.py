import random

from larder.llm.license_templates import TEMPLATES
from larder.llm.licenses import LicenseIndex, scan_licenses
from tests.helpers import physical_plan, collect_rows
from tests.llm.plain import find_literal_licenses, generate_words

MIT_LICENSE_TEXT = next(
    template.text for template in TEMPLATES if template.text.startswith("Permission is")
)


def scan_texts(frame, texts):
    return collect_rows(scan_licenses(frame(enumerate(texts))), "doc_id")


def best_scores_by_label(row):
    sorted_matches = sorted(row["licenses"], key=lambda match: match["score"])
    return {match["label"]: match["score"] for match in sorted_matches}


def test_literal_mentions_match_brute_force(frame):
    rng = random.Random(0)
    words = "under the MIT|License|Apache|license, version 2|CC BY-NC|cc|by|nc|2.0|20|é|mİt|_"
    fragments = [
        word + separator for word in words.split("|") for separator in " \n-_.\xa0"
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts += [None, "", "...", "the mit license", "by nc"]
    texts += [" ".join(generate_words(1, 40_000)) + " cc by nc" * 500]
    for text, row in zip(texts, scan_texts(frame, texts), strict=True):
        literal_matches = sorted(
            (m["start"], m["label"]) for m in row["licenses"] if m["literal"]
        )
        assert (row["n_words"], literal_matches) == find_literal_licenses(text)


def test_detects_each_license_template_inside_code_comment(frame):
    notices = (template.text.upper().replace("\n", "\n * ") for template in TEMPLATES)
    texts = [f"int x;\n/* {notice} */" for notice in notices]
    for template, row in zip(TEMPLATES, scan_texts(frame, texts), strict=True):
        assert best_scores_by_label(row) == {template.label: 1}


def test_fuzzy_match_allows_small_edits_but_requires_key_phrases_and_word_order(frame):
    reworded = MIT_LICENSE_TEXT.replace("any person", "each and every company").replace(
        "merge,", ""
    )
    restricted = MIT_LICENSE_TEXT.replace("free of charge", "for a fee")
    shuffled = (
        " ".join(sorted(MIT_LICENSE_TEXT.split()))
        + " free of charge without restriction"
    )
    rows = scan_texts(
        frame,
        [reworded, MIT_LICENSE_TEXT[len("Permission is ") :], restricted, shuffled],
    )
    assert all(0.75 <= best_scores_by_label(row)["mit"] < 1 for row in rows[:2])
    assert [row["licenses"] for row in rows[2:]] == [[], []]


def test_anchors_are_rare_words():
    anchors = LicenseIndex(TEMPLATES).anchors
    assert {"mit", "sublicense", "unencumbered"} <= anchors.keys()
    assert not anchors.keys() & {"the", "license", "of", "this", "under"}


def test_scan_preserves_rows_and_runs_in_single_jvm_stage(spark, frame):
    assert scan_licenses(frame([(None, "cc by nc")] * 2)).count() == 2
    assert scan_licenses(frame([])).collect() == []
    plan = physical_plan(scan_licenses(spark.range(9).selectExpr("string(id) AS text")))
    assert not any(operator in plan for operator in ("Python", "Exchange", "from_json"))
    assert plan.count("regexp_extract_all") == 1
