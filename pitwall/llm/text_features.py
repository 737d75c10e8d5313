"""Language-agnostic text style features for a quality model."""

import string

import numpy as np
from pyspark.sql import DataFrame

from pitwall.llm.batches import (
    Batches,
    Ragged,
    hash_ngrams,
    hash_words,
    map_batches,
    slice_batches,
)
from pitwall.llm.corpus import texts

# Byte categories whose relative frequencies in a text are used as features.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'()-",
    "markup": b"<>[]{}=/\\_`",
    "bars": b"|",
    "symbols": b"#$%&*+@^~",
    "control": bytes([*range(9), *range(14, 32), 127]),
    "beyond_ascii": bytes(range(128, 256)),
}
_WORD_FEATURES = (
    "shortness",
    "log_word_length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_triples",
)
FEATURE_NAMES = (*_BYTE_KINDS, *_WORD_FEATURES)
_BYTE_KIND_MASKS = np.array(
    [[byte in category for category in _BYTE_KINDS.values()] for byte in range(256)]
)


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return each document's key and its ``features``, all finite, in ``FEATURE_NAMES`` order."""
    return map_batches(
        texts(docs),
        _featurize_batches,
        "doc_id long, text_hash long, features array<float>",
    )


def _featurize_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        text_bytes, words = Ragged.of_bytes(batch["text"], np.uint8), hash_words(
            batch["text"]
        )
        histograms = np.array([np.bincount(text, minlength=256) for text in text_bytes])
        n_bytes = text_bytes.lengths.clip(min=1)
        n_words = words.lengths.clip(min=1)
        features = np.column_stack(
            [
                # The square root spreads out small ratios, which carry most of the signal.
                np.sqrt(histograms @ _BYTE_KIND_MASKS / n_bytes[:, None]),
                # Capture the ratios' sampling noise without making length a proxy for quality.
                1 / np.sqrt(n_words),
                np.log(n_bytes / n_words),
                list(map(_repetition_ratios, words, hash_ngrams(words, 3))),
            ]
        ).astype(np.float32)
        vectors = Ragged(
            features.ravel(), np.arange(len(features) + 1) * len(FEATURE_NAMES)
        )
        yield batch.drop_columns("text").append_column("features", vectors.to_list())


def _repetition_ratios(
    words: np.ndarray, triples: np.ndarray
) -> tuple[float, float, float, float]:
    """Return the distinct-word, top-word repeat, adjacent-repeat and distinct-trigram ratios."""
    if len(triples) == 0:
        return 1.0, 0.0, 0.0, 1.0
    _, counts = np.unique(words, return_counts=True)
    return (
        len(counts) / len(words),
        (counts.max() - 1) / len(words),
        np.count_nonzero(words[1:] == words[:-1]) / len(words),
        (np.count_nonzero(np.diff(np.sort(triples))) + 1) / len(triples),
    )
