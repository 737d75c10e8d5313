from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from pitwall.llm.tokenizing import Vocabulary, _WordEncoder

FRAGMENTS = [
    *" \n\t\r.,!?;:'-#)|×\x00\x1c\x85\u00a0\u0301\u2003\u3000",
    *"the It 's 'll 12 é ß Σ İ 日本 🏁 <|endoftext|> <|startoftext|>".split(),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()
)


@cache
def loaded(name: str) -> tuple[Vocabulary, Tokenizer]:
    vocabulary = Vocabulary.load(name, end_id=7)
    return vocabulary, Tokenizer.from_str(vocabulary.definition)


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    return [ids.tolist() for ids in vocabulary.encode(pa.array(texts, pa.string()))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    vocabulary, tokenizer = loaded(name)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encode_texts(vocabulary, texts) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_small_cache_and_oversized_words_do_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("pitwall.llm.tokenizing._CACHE_SLOTS", 32)
    vocabulary, tokenizer = loaded(name)
    encoder = _WordEncoder(vocabulary.definition, vocabulary.dtype)
    assert encoder._splits_at_words
    text = " ".join(
        char * n + suffix for char in "a7" for suffix in "bc" for n in range(16, 28)
    )
    for _ in range(2):
        assert (
            encoder.encode(pa.array([text])).values.tolist()
            == tokenizer.encode(text).ids
        )


def test_encoding_supports_cross_word_merges_and_large_token_ids():
    ids = {"f": 0, " ": 1, "t": 2, "f ": 70_000}
    vocabulary = Vocabulary(
        Tokenizer(models.BPE(ids, [("f", " ")])).to_str(), 70_001, end_id=3
    )
    assert encode_texts(vocabulary, ["tf t"]) == [[2, 70_000, 2, 3]]
