"""Brute-force reference implementations of the operators, and synthetic text for testing them."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_words(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def build_component_lookup(edges):
    """Return a union-find lookup from an ID to the smallest ID in its connected component."""
    parent = {}

    def find_root(node):
        while parent.get(node, node) != node:
            parent[node] = parent.get(parent[node], parent[node])
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return find_root


def shingle_components(rows, shingle_size):
    """Cluster documents by exact Jaccard similarity, comparing all pairs that share a shingle.

    Return a Counter of (ID, shingle count, component, is kept) rows.
    """
    shingle_sets = []
    inverted_index = defaultdict(list)
    edges = []
    for index, (doc_id, text) in enumerate(rows):
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingle_sets.append(
            {" ".join(words[start : start + shingle_size]) for start in starts}
        )
        if doc_id is None:
            continue
        for other, overlap in Counter(
            i for shingle in shingle_sets[-1] for i in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 80 * (
                len(shingle_sets[-1]) + len(shingle_sets[other]) - overlap
            ):
                edges.append((doc_id, rows[other][0]))
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(index)
    find_root = build_component_lookup(edges)
    sizes = (
        (doc_id, len(shingles))
        for (doc_id, _), shingles in zip(rows, shingle_sets, strict=True)
    )
    return Counter(
        (doc_id, size, find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, size in sizes
    )


def remove_repeated_spans(rows, window_size):
    """Return a Counter of (ID, word count, removed word count, remaining text) rows."""

    def iter_ngrams(words):
        return (
            " ".join(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        )

    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in iter_ngrams(split_words(text)):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    results = Counter()
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(iter_ngrams(words)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + window_size))
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), remaining_text] += 1
    return results


def get_valid_vectors(rows):
    """Return the row indices, IDs and zero-padded matrix of finite, nonzero vectors with an ID."""
    valid_indices = [
        i
        for i, (vec_id, vector) in enumerate(rows)
        if vec_id is not None and vector and None not in vector
        if np.isfinite(vector).all() and any(vector)
    ]
    matrix = np.zeros(
        (len(valid_indices), max((len(rows[i][1]) for i in valid_indices), default=1))
    )
    for matrix_row, i in enumerate(valid_indices):
        matrix[matrix_row, : len(rows[i][1])] = rows[i][1]
    return (
        valid_indices,
        np.array([rows[i][0] for i in valid_indices], np.int64),
        matrix,
    )


def find_cosine_edges(rows, threshold=0.9):
    valid_indices, ids, matrix = get_valid_vectors(rows)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = matrix @ matrix.T >= threshold
    np.fill_diagonal(adjacency, False)
    return valid_indices, ids, adjacency


def vector_components(rows, threshold=0.9):
    """Return a Counter of (ID, degree, component, is kept) rows for the cosine similarity graph."""
    valid_indices, ids, adjacency = find_cosine_edges(rows, threshold)
    find_root = build_component_lookup(ids[np.argwhere(adjacency)].tolist())
    degrees = dict(zip(valid_indices, adjacency.sum(axis=1).tolist()))
    return Counter(
        (vec_id, degrees.get(i, 0), find_root(vec_id), find_root(vec_id) == vec_id)
        for i, (vec_id, _) in enumerate(rows)
    )


def nearest(rows, query_ids, k=10):
    """Map each query ID to its ``k`` nearest neighbors, as (Euclidean distance, ID) pairs."""
    _, ids, matrix = get_valid_vectors(rows)
    neighbors = {}
    for query_id in set(query_ids) & set(ids.tolist()):
        distances = np.linalg.norm(matrix - matrix[ids == query_id][0], axis=1)
        neighbors[query_id] = sorted(
            (d, vec_id)
            for d, vec_id in zip(distances, ids.tolist())
            if vec_id != query_id
        )[:k]
    return neighbors


def find_literal_licenses(text):
    """Return the word count and the (start, label) of each exact license phrase match."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = {
        "mit": ["under", "the", "mit", "license"],
        "apache-2": ["apache", "license", "version", "2"],
        "cc-by-nc": ["cc", "by", "nc"],
    }
    return len(words), [
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases.items()
        if words[start : start + len(phrase)] == phrase
    ]


def find_rule_based_secrets(text, whole_matches=False):
    """Return (kind, start, end) for each secret value, or its full match if ``whole_matches``."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.ASCII | re.IGNORECASE), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def as_counter(df):
    return Counter(map(tuple, df.collect()))
