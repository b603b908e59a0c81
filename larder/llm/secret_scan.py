"""Secret detection in text, using regex rules for known formats and a character CNN for the rest."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    regexp_count,
    when,
    xxhash64,
)

from larder.llm import batches
from larder.llm.char_network import (
    CONTEXT_CHARS,
    CharCNN,
    encode_windows,
    extract_windows,
)
from larder.llm.learning import ROW_OVERHEAD_BYTES, fit_sigmoid, sigmoid
from larder.llm.staging import materialize
from larder.session import report

PART_BYTES = 1 << 19
TARGET_RECALL = 0.99
REDACTION_PLACEHOLDER = "[SECRET]"
LEARNED_KIND = "learned"


class SecretRule(NamedTuple):
    """A regex rule whose last capture group is a candidate if at least ``shortest`` characters long."""

    kind: str
    pattern: str
    shortest: int


# Candidates from the first three rules are always secrets; the network classifies those from the last.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]+)", 18),
    SecretRule("hex", r"([0-9a-f]{16,})", 16),
    SecretRule(LEARNED_KIND, r"([A-Za-z0-9+/_-]{16,}={0,2})", 16),
)

# Character sets used by machine-generated keys.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)
# Weights are summed as fixed-point integers, so their mean doesn't depend on task order.
_WEIGHT_SCALE = 2**24
_MARGIN_SCALE = 2**8
_PATTERNS = [re.compile(rule.pattern, re.ASCII) for rule in RULES]
_SPANS_SCHEMA = "secrets array<struct<kind string, start long, end long, score double, match_start long>>"


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    match_start: int


class _Examples(NamedTuple):
    """Encoded windows, plus each example's window count, label and validation flag."""

    codes: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray
    is_held: np.ndarray


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets. Uses only the regex rules if there is no network."""

    network: CharCNN | None = None
    slope: float = 1.0
    intercept: float = 0.0
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        recall: float = TARGET_RECALL,
        random_keys: bool = True,
        part_bytes: int = PART_BYTES,
        seed: int = 0,
    ) -> SecretScanner:
        """Train a scanner on the distinct rows of ``before``, ``value``, ``after`` and ``label``.

        Each label's findings are hash-partitioned into about ``part_bytes`` per partition for
        training. With ``random_keys``, each context is also paired with a random key, to cover
        formats missing from the findings. A quarter of the examples is held out to calibrate the
        scores and to lower the threshold from 0.5 until it reaches the target ``recall``.
        Findings without a value or a label of 0 or 1 are ignored. If fewer than four examples of
        either label remain, the scanner has no network.
        """
        context_columns = {
            name: coalesce(name, lit("")) for name in ("before", "after")
        }
        df = findings.select("before", "value", "after", col("label").cast("int"))
        df = materialize(
            df.withColumns(context_columns)
            .filter("value != '' AND label IN (0, 1)")
            .distinct()
        )
        row_bytes = (
            octet_length(concat("before", "value", "after")) + ROW_OVERHEAD_BYTES
        )
        label_stats = df.groupBy("label").agg(F.count("*"), F.sum(row_bytes)).collect()
        label_counts = Counter({label: count for label, count, _ in label_stats})
        if random_keys:
            label_counts[1] += label_counts.total()
        if min(label_counts[0], label_counts[1]) < 4:
            return cls()

        parts_by_label = {
            label: math.ceil(num_bytes / part_bytes)
            for label, _, num_bytes in label_stats
        }
        num_parts = get(
            lit([parts_by_label.get(0, 1), parts_by_label.get(1, 1)]), col("label")
        )
        partitioned_df = df.withColumns(
            {"draw": xxhash64(*df.columns), "parts": num_parts}
        )
        partitioned_df = partitioned_df.withColumn("part", pmod("draw", "parts"))
        build_examples = partial(_build_examples, random_keys=random_keys, seed=seed)
        network = _train_averaged_network(
            partitioned_df, max(parts_by_label.values()), build_examples, seed
        )
        margins, labels, bin_counts = _validation_margin_histogram(
            partitioned_df, build_examples, network
        )
        slope, intercept = fit_sigmoid(margins, labels, bin_counts)

        scores = sigmoid(slope * margins + intercept)
        positive_counts = bin_counts * labels
        order = scores.argsort()
        needed_for_recall = positive_counts[order].cumsum() > int(
            (1 - recall) * positive_counts.sum()
        )
        threshold = float(scores[order][needed_for_recall].min(initial=0.5))
        report("secret_scanner", examples=label_counts.total(), threshold=threshold)
        return cls(network, slope, intercept, threshold)

    def scan(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``secrets`` column with each secret's ``kind``, ``start``, ``end`` and ``score``.

        Offsets are in code points, end exclusive. Spans are sorted by start, then in ``RULES`` order.
        ``match_start`` is the start of the full regex match, e.g. the name in an assignment.
        Matches of the same kind never overlap, and a learned span is dropped if another rule
        matches exactly the same span. Null text has no secrets. Rows are scanned independently,
        and an existing ``secrets`` column is replaced.
        """
        return batches.with_text_columns(
            docs, text, _SPANS_SCHEMA, lambda texts: [self._secrets(texts)]
        )

    def redact(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace secrets with ``REDACTION_PLACEHOLDER``, merging overlapping or adjacent spans.

        Nulls and texts without secrets are unchanged.
        """
        temp_column = batches.unique_column_name(docs, "redacted")
        redacted_df = batches.with_text_columns(
            docs, text, f"{temp_column} string", self._redacted
        )
        return redacted_df.withColumn(text, coalesce(temp_column, text)).drop(
            temp_column
        )

    def _secrets(self, texts: pa.Array) -> list[list[tuple[str, int, int, float, int]]]:
        candidates = [
            (row, text, c)
            for row, text, row_candidates in _find_candidates(texts)
            for c in row_candidates
        ]
        scores = np.array([float(c.kind != LEARNED_KIND) for _, _, c in candidates])
        if self.network and candidates:
            codes, window_counts = _encode_candidates(
                [(text, c.start, c.end) for _, text, c in candidates]
            )
            margins = _max_margin_per_candidate(
                self.network.margins(codes), window_counts
            )
            scores = sigmoid(self.slope * margins + self.intercept)
        secrets = [[] for _ in range(len(texts))]
        for (row, _, candidate), score in zip(candidates, scores.tolist(), strict=True):
            if candidate.kind != LEARNED_KIND or score >= self.threshold:
                secrets[row].append(
                    (
                        candidate.kind,
                        candidate.start,
                        candidate.end,
                        score,
                        candidate.match_start,
                    )
                )
        return secrets

    def _redacted(self, texts: pa.Array) -> list[list[str | None]]:
        redacted = [None] * len(texts)
        for row, secrets in enumerate(self._secrets(texts)):
            if secrets:
                text, segments, cursor = texts[row].as_py(), [], 0
                for _, start, end, *_ in secrets:
                    if start > cursor or not segments:
                        segments.append(text[cursor:start])
                    cursor = max(cursor, end)
                redacted[row] = REDACTION_PLACEHOLDER.join([*segments, text[cursor:]])
        return [redacted]


def label_findings_with_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Generate heuristically labelled findings for training when no manual labels exist.

    Fixed-rule matches are labelled 1 unless they are all digits. Other candidates are labelled 0
    if they consist of words and at most one number. The ambiguous remainder is dropped and left
    for the network to classify.
    """

    def extract_findings(texts: pa.Array) -> list[list]:
        findings = [[] for _ in range(len(texts))]
        for row, content, candidates in _find_candidates(texts):
            for kind, start, end, _ in candidates:
                before = content[max(start - CONTEXT_CHARS, 0) : start]
                after = content[end : end + CONTEXT_CHARS]
                findings[row].append((kind, before, content[start:end], after))
        return [findings]

    schema = (
        "findings array<struct<kind string, before string, value string, after string>>"
    )
    findings_df = batches.with_text_columns(
        docs.select(text), text, schema, extract_findings
    )
    value = col("value")
    num_tokens = regexp_count(value, lit("[A-Z]?[a-z]+|[A-Z]+|[0-9]+"))
    is_wordlike = (regexp_count(value, lit("[0-9]+")) <= 1) & (
        num_tokens * 5 <= length(value)
    )
    rule_label = when(value.rlike("[^0-9]"), 1)
    label = when(col("kind") != LEARNED_KIND, rule_label).when(is_wordlike, 0)
    return (
        findings_df.select(inline("findings"))
        .withColumn("label", label)
        .filter("label IS NOT NULL")
    )


def _build_examples(part: pa.Table, random_keys: bool, seed: int) -> _Examples:
    """Build examples from one partition of one label, deterministically for any task or row order."""
    rng = np.random.default_rng(
        [seed, part["label"][0].as_py(), part["part"][0].as_py()]
    )
    sorted_part = part.sort_by("draw").select(["before", "value", "after", "label"])
    examples = list(zip(*sorted_part.to_pydict().values()))
    if random_keys:
        examples += [
            (before, _generate_random_key(rng), after, 1)
            for before, _, after, _ in examples
        ]
    labels = np.array([label for *_, label in examples], np.int64)
    spans = [
        (before + value + after, len(before), len(before + value))
        for before, value, after, _ in examples
    ]
    is_validation = np.where(labels, labels.cumsum(), (1 - labels).cumsum()) % 4 == 0
    return _Examples(*_encode_candidates(spans), labels, is_validation)


def _train_averaged_network(
    partitioned_df: DataFrame,
    num_shards: int,
    build_examples: Callable[[pa.Table], _Examples],
    seed: int,
) -> CharCNN:
    """Train one network per shard and average their weights.

    Each shard has one partition of each label, so the minority label's partitions are reused across
    shards. Averaging requires aligned filters, so every network is initialized from the one trained
    on the first shard.
    """

    def train_and_average(
        df: DataFrame, num_tasks: int, initial_weights: np.ndarray | None
    ) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            label_parts = (shard.filter(pc.field("label") == label) for label in (0, 1))
            example_fields = zip(
                *map(build_examples, filter(len, label_parts)), strict=True
            )
            codes, window_counts, labels, is_validation = map(
                np.concatenate, example_fields
            )
            is_train = np.repeat(~is_validation, window_counts)
            rng = np.random.default_rng([seed, shard["shard"][0].as_py()])
            train_args = (
                codes[is_train],
                np.repeat(labels, window_counts)[is_train],
                rng,
            )
            if initial_weights is None:
                network = CharCNN(*train_args)
            else:
                network = CharCNN.from_weights(initial_weights)
                network.learn(*train_args)
            quantized_weights = np.rint(network.weights() * _WEIGHT_SCALE).astype(
                np.int64
            )
            return pa.table(
                {"place": np.arange(len(quantized_weights)), "units": quantized_weights}
            )

        by_shard = df.repartitionById(num_tasks, "shard").groupBy("shard")
        weights_df = by_shard.applyInArrow(train_shard, "place long, units long")
        means_df = weights_df.groupBy("place").agg(
            (F.sum("units") / F.count("*")).alias("units")
        )
        return means_df.toArrow().sort_by("place")["units"].to_numpy() / _WEIGHT_SCALE

    shard_ids = expr(f"explode(sequence(int(part), {num_shards - 1}, parts))")
    sharded_df = partitioned_df.withColumn("shard", shard_ids)
    first_shard = partitioned_df.agg(F.min("part")).first()[0]
    weights = train_and_average(sharded_df.filter(col("shard") == first_shard), 1, None)
    return CharCNN.from_weights(
        train_and_average(sharded_df, num_shards, weights)
        if num_shards > 1
        else weights
    )


def _validation_margin_histogram(
    partitioned_df: DataFrame,
    build_examples: Callable[[pa.Table], _Examples],
    network: CharCNN,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a histogram of the validation examples as margins (rounded down), labels and counts."""

    def score_partition(part: pa.Table) -> pa.Table:
        codes, sizes, labels, is_validation = build_examples(part)
        margins = _max_margin_per_candidate(
            network.margins(codes[np.repeat(is_validation, sizes)]),
            sizes[is_validation],
        )
        margin_bins = np.floor(margins * _MARGIN_SCALE).astype(np.int64)
        return pa.table({"units": margin_bins, "label": labels[is_validation]})

    scored_df = partitioned_df.groupBy("label", "part").applyInArrow(
        score_partition, "units long, label long"
    )
    histogram = scored_df.groupBy(*scored_df.columns).count().toArrow()
    sorted_histogram = histogram.sort_by(
        [(name, "ascending") for name in scored_df.columns]
    )
    margin_bins, labels, counts = (
        column.to_numpy() for column in sorted_histogram.columns
    )
    return margin_bins / _MARGIN_SCALE, labels, counts


def _find_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield the row index, text and sorted candidates of each text that matches a rule's pattern."""
    # Prefilter with Arrow's regex engine: it is much faster than ``re``, but gives no match offsets.
    match_mask = np.column_stack(
        [pc.match_substring_regex(texts, rule.pattern) for rule in RULES]
    )
    for row in np.flatnonzero(match_mask.any(axis=1)).tolist():
        text = texts[row].as_py()
        candidates = []
        seen_spans = set()
        for rule, pattern, has_match in zip(
            RULES, _PATTERNS, match_mask[row], strict=True
        ):
            for match in pattern.finditer(text) if has_match else []:
                start, end = match.span(pattern.groups)
                is_duplicate = rule.kind == LEARNED_KIND and (start, end) in seen_spans
                if end - start >= rule.shortest and not is_duplicate:
                    candidates.append(Candidate(rule.kind, start, end, match.start()))
                    seen_spans.add((start, end))
        yield row, text, sorted(candidates, key=lambda c: c.start)


def _encode_candidates(
    spans: list[tuple[str, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded windows of all spans and the number of windows per span."""
    windows_per_span = [extract_windows(*span) for span in spans]
    codes = encode_windows(
        [window for windows in windows_per_span for window in windows]
    )
    return codes, np.array([len(windows) for windows in windows_per_span])


def _max_margin_per_candidate(
    margins: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    return np.maximum.reduceat(margins, batches.sizes_to_offsets(window_counts)[:-1])


def _generate_random_key(rng: np.random.Generator) -> str:
    alphabet = _KEY_ALPHABETS[rng.integers(len(_KEY_ALPHABETS))]
    return "".join(
        alphabet[i] for i in rng.integers(len(alphabet), size=rng.integers(20, 65))
    )
