import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.bpe import Tokenizer
from tests.helpers import collect_rows

EDGE_CASE_TEXTS = [
    "",
    " \n\xa0 ",
    "It's 2024 — WE'LL see'em!!'s ''d",
    "ΟΔΟΣ ΣΟΦΟΣ İstanbul ǅ ẞ ﬁ",
    "é ́x 한국어 한 日本語 ١٢٣ ½ 👩‍👩‍👧 \0\x1c\x85​",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|≯ <|end",
    *("a" * length for length in (63, 64, 65, 3001)),
    "".join(random.Random(0).choices("theingr", k=20_000)),
    "word " * 50_000,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def assert_tokenizers_agree(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    ids = tokenizer.to_ids(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    decoded = reference.decode_batch(expected, skip_special_tokens=False)
    assert tokenizer.to_texts(ids).to_pylist() == decoded


def test_edge_case_texts_match_reference_tokenizer(both):
    assert_tokenizers_agree(both, EDGE_CASE_TEXTS)


@settings(database=None, deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x52F)) | st.text("ae'st !1\n"), max_size=5
    )
)
def test_arbitrary_texts_match_reference_tokenizer(both, texts):
    assert_tokenizers_agree(both, texts)


def test_encodes_and_decodes_each_dataframe_row(both, frame):
    (tokenizer, reference), texts = both, [None, *EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[2]]
    docs_df = frame((None, text) for text in texts)
    for result_df in tokenizer.decode(tokenizer.encode(docs_df)), tokenizer.round_trip(
        docs_df
    ):
        rows = collect_rows(result_df)
        assert len(rows) == len(texts)
        for row in rows:
            expected = reference.encode(row["text"] or "", add_special_tokens=False)
            assert row["token_ids"] == expected.ids
            assert row["decoded"] == reference.decode(
                row["token_ids"], skip_special_tokens=False
            )
    assert tokenizer.decode(tokenizer.encode(frame([]))).collect() == []


def test_null_and_unknown_ids_are_skipped(both):
    tokenizer, reference = both
    decoded = tokenizer.to_texts(
        pa.array([None, [320, None, -1, 10**6, 321]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == ["", reference.decode([320, 321])]


def test_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="unsupported normalizer"):
        Tokenizer(str(tmp_path / "other.json"))
