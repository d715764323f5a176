"""Writing style features. All range from 0 to 1 and are independent of language and topic."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from replycast.llm.ragged import RaggedArray
from replycast.llm.texts import split_words

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&<>@^~=+",
    "separators": "|/\\_",
    "brackets": '()[]{}"',
}
WORD_FEATURES = (
    "short_words",
    "long_words",
    "letterless_words",
    "shouted_words",
    "words_ending_in_symbol",
)
REPETITION_FEATURES = ("doubled_words", "repeated_trigrams", "repeated_lines")
FEATURES = (*BYTE_CLASSES, *WORD_FEATURES, *REPETITION_FEATURES, "brevity")
# Smoothing terms added to the denominators so that one unusual word does not skew the ratios of a short text.
PRIOR_BYTES = 40
PRIOR_WORDS = 6


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    vocabulary, words = split_words(texts)
    word_counts = np.column_stack(
        [*_count_word_categories(vocabulary, words), *_count_word_repetitions(words)]
    )
    word_ratios = word_counts / (words.lengths + PRIOR_WORDS)[:, None]
    return np.column_stack(
        [
            _compute_byte_class_ratios(texts),
            word_ratios,
            _compute_duplicate_line_ratios(texts),
            (words.lengths + 1) ** -0.5,
        ]
    )


def _compute_byte_class_ratios(texts: pa.Array) -> np.ndarray:
    utf8 = RaggedArray.from_binary(texts)
    membership = np.zeros((256, len(BYTE_CLASSES)))
    for column, characters in enumerate(BYTE_CLASSES.values()):
        membership[list(characters.encode()), column] = 1
    counts = np.array([np.bincount(text, minlength=256) @ membership for text in utf8])
    return counts / (utf8.lengths + PRIOR_BYTES)[:, None]


def _count_word_categories(
    vocabulary: pa.Array, words: RaggedArray
) -> list[np.ndarray]:
    lengths = pc.utf8_length(vocabulary)
    category_masks = [
        pc.less_equal(lengths, 3),
        pc.greater(lengths, 20),
        pc.match_substring_regex(vocabulary, r"^\PL+$"),
        pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(lengths, 1)),
        pc.match_substring_regex(vocabulary, r"[#*$%&|<>@^~=+!]$"),
    ]
    return [
        words.with_values(mask.to_numpy(False).take(words.values)).sums()
        for mask in category_masks
    ]


def _count_word_repetitions(words: RaggedArray) -> list[np.ndarray]:
    text_indices = words.owners()
    word_ids = words.values.astype(np.int64)
    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigrams = (word_ids[:-2] << 42) + (word_ids[1:-1] << 21) + word_ids[2:]
    n_dup_trigrams = _count_duplicates_per_text(
        text_indices[2:][in_same_text], trigrams[in_same_text], len(words)
    )
    return [
        np.bincount(text_indices[1:][repeats_previous], minlength=len(words)),
        n_dup_trigrams,
    ]


def _compute_duplicate_line_ratios(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    non_empty = pc.binary_length(lines.flatten()).to_numpy() > 0
    text_indices = lines.value_parent_indices().to_numpy()[non_empty]
    n_dup_lines = _count_duplicates_per_text(
        text_indices,
        lines.flatten().dictionary_encode().indices.to_numpy()[non_empty],
        len(texts),
    )
    return n_dup_lines / (np.bincount(text_indices, minlength=len(texts)) + 1)


def _count_duplicates_per_text(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count duplicate values within each text, excluding first occurrences."""
    sorted_rows = map(
        np.sort,
        RaggedArray(values, np.searchsorted(text_indices, np.arange(n_texts + 1))),
    )
    return np.array([np.count_nonzero(row[1:] == row[:-1]) for row in sorted_rows])
