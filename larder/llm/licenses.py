"""License notice detection in pure Spark SQL, using a positional index of rare words.

A template's anchors are its words with the highest inverse document frequency (IDF) across the
templates. Just enough are chosen that a text containing none cannot reach the template's minimum
score. Each anchor found in a text gives a candidate start position, and the template's other words
are looked up at their offsets from it. A match must also contain the template's key phrases. The
index is a literal in the query plan, so a scan needs no shuffle and documents are independent.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    flatten,
    forall,
    from_json,
    greatest,
    lit,
    map_keys,
    regexp_extract_all,
    shiftright,
    size,
    struct,
    transform,
    translate,
    when,
)

from larder.llm.batches import unique_column_name
from larder.llm.license_templates import TEMPLATES, LicenseTemplate

# Java matches this several times faster than the equivalent negated character class.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]++"

# Common English words, which get the minimum IDF even if few templates contain them.
_STOP_WORDS = (
    """a all an and any are as at be by can for from in into is it may must not of on
    or that the this to under was with you your""".split()
)

# An alignment is packed into a long: template index in the high 32 bits, and start position plus
# this bias in the low 32 bits.
_START_SHIFT = 1 << 20
_ENTRIES_SCHEMA = """array<struct<label string, literal boolean, slack int, total long, needed long,
    key_phrases array<string>, postings array<struct<word string, offset int, weight long>>>>"""


class LicenseIndex:
    """Positional index over license templates.

    ``entries`` holds each template's postings; ``anchors`` maps a word to candidate alignments.
    """

    def __init__(self, templates: Sequence[LicenseTemplate]):
        tokenized = [_words(template.text) for template in templates]
        doc_freq = Counter(word for words in tokenized for word in set(words))
        doc_freq |= Counter(dict.fromkeys(_STOP_WORDS, len(tokenized)))
        inverse_freq = {
            word: (len(tokenized) + 1) / count for word, count in doc_freq.items()
        }
        idf = {
            word: math.ceil(100 * math.log(inverse_freq[word])) for word in inverse_freq
        }

        self.entries, self.anchors = [], defaultdict(list)
        for template_id, (template, words) in enumerate(
            zip(templates, tokenized, strict=True)
        ):
            total_weight = sum(idf[word] for word in words)
            min_weight = math.ceil(template.least_score * total_weight)
            remaining_weight = total_weight
            for anchor in sorted(
                set(words), key=lambda word: (-idf[word], -len(word), word)
            ):
                if remaining_weight < min_weight:
                    break
                offsets = [
                    offset for offset, word in enumerate(words) if word == anchor
                ]
                self.anchors[anchor] += [
                    (template_id << 32) + _START_SHIFT - n for n in offsets
                ]
                remaining_weight -= idf[anchor] * len(offsets)
            self.entries.append(
                {
                    "label": template.label,
                    "literal": template.literal,
                    "slack": 0 if template.literal else len(words) // 8,
                    "total": total_weight,
                    "needed": min_weight,
                    "key_phrases": [
                        f" {' '.join(_words(phrase))} "
                        for phrase in template.key_phrases
                    ],
                    "postings": [
                        {"word": word, "offset": offset, "weight": idf[word]}
                        for offset, word in enumerate(words)
                    ],
                }
            )

    def alignments(self, words: Column) -> Column:
        """Return the distinct candidate alignments (template, start) for the anchors in ``words``."""
        postings = _typed_literal(self.anchors, "map<string, array<long>>")

        def lookup_alignments(word: Column, position: Column) -> Column:
            starts = transform(postings[word], lambda alignment: alignment + position)
            return when(word.isin(*self.anchors), starts)

        candidates = array_distinct(
            flatten(array_compact(transform(words, lookup_alignments)))
        )
        return when(arrays_overlap(words, map_keys(postings)), candidates).otherwise(
            array()
        )

    def match(self, words: Column, alignment: Column) -> Column:
        """Return an alignment's ``label``, ``literal``, ``start`` and ``score``, or null if no match.

        To tolerate small edits, a word may be up to the template's slack from its expected position.
        """
        entry = _typed_literal(self.entries, _ENTRIES_SCHEMA)[
            shiftright(alignment, 32).cast("int")
        ]
        start = (alignment % (1 << 32) - _START_SHIFT).cast("int")
        slack = entry["slack"]

        def slice_with_slack(position: Column, length: Column) -> Column:
            lower_bound = greatest(position - slack, lit(0))
            return F.slice(
                words,
                lower_bound + 1,
                greatest(position + length + slack - lower_bound, lit(0)),
            )

        def add_if_found(weight: Column, posting: Column) -> Column:
            nearby_words = slice_with_slack(start + posting["offset"], lit(1))
            is_found = array_contains(nearby_words, posting["word"])
            return weight + when(is_found, posting["weight"]).otherwise(0)

        def verify_match(weight: Column) -> Column:
            span_words = slice_with_slack(start, size(entry["postings"]))
            span_text = concat_ws(" ", lit(""), span_words, lit(""))
            has_phrases = forall(
                entry["key_phrases"], lambda phrase: span_text.contains(phrase)
            )
            result = struct(
                entry["label"].alias("label"),
                entry["literal"].alias("literal"),
                greatest(start, lit(0)).cast("long").alias("start"),
                (weight / entry["total"]).alias("score"),
            )
            return when((weight >= entry["needed"]) & has_phrases, result)

        return aggregate(
            entry["postings"], lit(0).cast("long"), add_if_found, verify_match
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, which holds each match's label, literal flag, start and score.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The start
    is a zero-based word index, and the score is the fraction of the template's weight that matched.
    An edited notice may match at several adjacent starts. A null text has no words. Rows are
    processed independently, and existing columns with these two names are overwritten.
    """
    index = LicenseIndex(templates)
    words_col = unique_column_name(docs, "words")
    non_null_text = coalesce(text, lit(""))
    lower_case = translate(
        non_null_text, string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized_df = docs.withColumn(
        words_col, regexp_extract_all(lower_case, lit(WORD_PATTERN), 0)
    )
    words = col(words_col)
    matches = transform(
        index.alignments(words), lambda alignment: index.match(words, alignment)
    )
    output_columns = {
        "n_words": size(words).cast("long"),
        "licenses": array_compact(matches),
    }
    return tokenized_df.withColumns(output_columns).drop(words_col)


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
