"""Tests for secret detection and redaction. All keys and passwords here are synthetic."""

import random
import string

import numpy as np
import pytest

from larder.llm import char_network
from larder.llm.char_network import CharCNN, encode_windows, extract_windows
from larder.llm.secret_scan import SecretScanner, label_findings_with_rules
from larder.sources.tables import read_with_source_schema
from tests.helpers import collect_rows
from tests.llm.plain import find_rule_based_secrets

FINDINGS_SCHEMA = "before string, value string, after string, label int"


def key(seed, alphabet=string.ascii_letters + string.digits, length=32):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def scan_for_secrets(frame, scanner, texts):
    return [
        row["secrets"]
        for row in collect_rows(scanner.scan(frame(enumerate(texts))), "doc_id")
    ]


@pytest.fixture(scope="module")
def scanner(spark, data_dir):
    return SecretScanner.fit(
        label_findings_with_rules(read_with_source_schema(spark, data_dir, "documents"))
    )


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(char_network, "_STEPS", 3)
    codes = encode_windows(
        [extract_windows(key(n, length=70), 20, 50)[0] for n in range(6)]
    )
    labels = np.arange(6) % 2
    rng = np.random.default_rng(0)
    network = CharCNN(codes, labels, rng)
    network.kernel, network.head = network.kernel.astype(float), network.head.astype(
        float
    )

    def compute_loss():
        margins = network.margins(codes)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    for weights, gradient in zip(
        (network.kernel, network.head), network.gradients(codes, labels)
    ):
        base_loss = compute_loss()
        perturbation = 1e-8 * rng.normal(size=weights.shape)
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_rule_based_findings_match_brute_force(frame, scanner):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY'",
        "paſſword",
        "secret",
        " = ",
        '="',
        "AKIA",
        "👩é",
        *": \n.",
    ]
    fragments += ["abcdef0123", "456789", "ABCDEFG", "token=", "apikey: x"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += [
        None,
        "",
        "f" * 15,
        "f" * 16,
        "AKIA" + "A" * 13,
        "word " * 50_000 + "0a" * 20_000,
    ]
    for text, findings in zip(
        texts, scan_for_secrets(frame, scanner, texts), strict=True
    ):
        spans = [(span["kind"], span["start"], span["end"]) for span in findings]
        assert [
            span for span in spans if span[0] != "learned"
        ] == find_rule_based_secrets(text)
        assert all(0 <= span["score"] <= 1 for span in findings)


def test_network_detects_keys_missed_by_rules_and_ignores_long_words(frame, scanner):
    key_texts = [f"use Bearer {key(n)} here" for n in range(200)]
    key_texts += [f"x {'the' * 90}{key(0, length=60)}"]
    clean_texts = [
        f"the {word} of it"
        for word in ("internationalisation", "Counterrevolutionaries")
    ]
    findings = scan_for_secrets(frame, scanner, key_texts + clean_texts)
    assert np.mean([bool(spans) for spans in findings[:200]]) >= 0.98
    assert findings[200] and findings[201:] == [[], []]


def test_redaction_preserves_secret_name(frame, scanner):
    line = f"password={key(3, '0123456789abcdef')} here"
    assert scanner.redact(frame([(1, line)])).first().text == "password=[SECRET] here"


def test_fit_learns_context_from_labels_and_sets_threshold_by_target_recall(frame):
    def make_finding(n):
        is_secret = n % 2 == 1
        before = "signing key " if is_secret and n % 20 > 1 else "image digest "
        return before, key(n), None, int(is_secret)

    edge_cases = [(None, None, None, 1), ("", "x", "", None)]
    findings_df = frame([*map(make_finding, range(2000)), *edge_cases], FINDINGS_SCHEMA)
    holdout_texts = [
        before + value for before, value, _, _ in map(make_finding, range(2000, 3000))
    ]
    detection_rates = {}
    for recall in 0.8, 0.97:
        fitted = SecretScanner.fit(findings_df, recall, random_keys=False)
        flagged = np.array(
            [bool(spans) for spans in scan_for_secrets(frame, fitted, holdout_texts)]
        )
        detection_rates[recall] = flagged[1::2].mean(), flagged[::2].mean()
    assert (
        detection_rates[0.8] == pytest.approx((0.9, 0), abs=0.03)
        and detection_rates[0.97][0] >= 0.95
    )


def test_fit_uses_all_findings_regardless_of_duplicates_and_partitioning(frame, caplog):
    rows = [
        (("image digest ", "signing key ")[n % 2], key(n), "", n % 2)
        for n in range(12_000)
    ]
    findings_df = frame(rows, FINDINGS_SCHEMA)
    fitted = SecretScanner.fit(findings_df, random_keys=False)
    assert '"examples": 12000' in caplog.text
    refitted = SecretScanner.fit(
        findings_df.union(findings_df).repartition(5), random_keys=False
    )
    assert np.array_equal(refitted.network.weights(), fitted.network.weights())
    assert (refitted.slope, refitted.threshold) == (fitted.slope, fitted.threshold)
    holdout_texts = [f"signing key {key(20_000)}", f"image digest {key(20_001)}"]
    assert list(map(bool, scan_for_secrets(frame, fitted, holdout_texts))) == [
        True,
        False,
    ]


def test_training_uses_every_window(monkeypatch):
    seen_windows = set()
    original_gradients = CharCNN.gradients

    def spy_gradients(network, codes, labels):
        seen_windows.update(map(bytes, codes))
        return original_gradients(network, codes, labels)

    monkeypatch.setattr(char_network, "_STEPS", 3)
    monkeypatch.setattr(CharCNN, "gradients", spy_gradients)
    windows = [extract_windows(key(n), 0, 32)[0] for n in range(500)]
    CharCNN(
        encode_windows(windows),
        (np.arange(500) < 20).astype(int),
        np.random.default_rng(0),
    )
    assert seen_windows == set(windows)


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(frame):
    secret = key(1, "0123456789abcdef")
    texts = [
        f'é token = "{secret}XY" and {secret}',
        f"{secret}!",
        "clean  text\n",
        None,
    ]
    rules_only_scanner = SecretScanner.fit(label_findings_with_rules(frame([])))
    redacted_df = rules_only_scanner.redact(frame(enumerate(texts)))
    assert (
        rules_only_scanner.network is None and redacted_df.columns == frame([]).columns
    )
    expected = ['é token = "[SECRET]" and [SECRET]', "[SECRET]!", *texts[2:]]
    assert [row["text"] for row in collect_rows(redacted_df, "doc_id")] == expected
    assert rules_only_scanner.scan(frame([])).collect() == []
