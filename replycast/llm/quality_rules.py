"""Quality rules in native DataFrame expressions: repetition counts and distances from per-language distributions.

Each document has two histograms: one of character classes and one of a language's most common words. It is rejected
when either is too far, by Jensen-Shannon distance, from every language's reference distribution.
"""

import json
import math
import string
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replycast.functions.numbers import coalesce_zero, divide_or_zero, sum_columns
from replycast.llm.texts import (
    WORD_PATTERN,
    semi_join_documents,
    coalesce_empty,
    text_hash,
)
from replycast.operators.ordered import top_n_per_group
from replycast.sources.storage import stored
from replycast.sources.tables import collect_at_most

WHITESPACE = r" \t\n\x0B\f\r"
# Three more classes are implicit: spaces, non-uppercase letters, and all other characters.
CHAR_CLASSES = {
    "breaks": WHITESPACE,
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}。、，",
    "exclamations": "!?",
    "symbols": "#*$%&|<>",
}
N_CLASSES = len(CHAR_CLASSES) + 3
# Java regex matches an explicit ASCII list many times faster than ranges or categories, so that pattern runs first.
PLAIN_TEXT_PATTERNS = (f"[{string.ascii_lowercase} ]+", r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+")
N_COMMON_WORDS = 20
MIN_DOCUMENTS = 5
MAX_LANGUAGES = 1000
REFERENCE_SCHEMA = "array<struct<lang string, characters array<double>, words array<string>, shares array<double>>>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Rejection thresholds. The distance checks require at least ``min_characters`` and ``min_words`` respectively.

    Short texts deviate through sampling noise, so the divergence expected from it is added to the squared threshold.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    character_distance: float = 0.18
    word_distance: float = 0.3
    min_characters: int = 200


@dataclass(frozen=True)
class LanguageReference:
    """A language's character class distribution, its common ``words``, and their relative frequencies (``shares``)."""

    lang: str
    characters: Sequence[float]
    words: Sequence[str]
    shares: Sequence[float]


def fit_language_references(
    documents_df: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` that has enough texts meeting the minimum length.

    Common words are ranked by document frequency and character class frequencies are medians, so references are robust
    to outliers. A null or missing ``lang`` is treated as a separate language.
    """
    return _compute_metrics_and_references(documents_df, None, thresholds)[1]


def evaluate_quality_rules(
    documents_df: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, count metrics, ``base_failed``, ``kept``, minimum distances and ``text_hash``.

    References are fitted on the input unless provided. ``base_failed`` means too few words, or too many in repeated
    word trigrams; a null or empty text has all counts 0 and fails this check. A distance is null, and never causes
    rejection, when the text is below its minimum length or there are no references. ``word_distance`` is also null when
    the row's ``lang`` has no reference. Texts are not truncated and rows are not deduplicated.
    """
    metrics_df, references = _compute_metrics_and_references(
        documents_df, references, thresholds
    )
    references_col = _typed_literal(
        [asdict(reference) for reference in references], REFERENCE_SCHEMA
    )

    def compute_character_distance(reference: Column) -> Column:
        return jensen_shannon_distance(F.col("characters"), reference["characters"])

    def compute_word_distance(observed: Column, expected: Column) -> Column:
        return jensen_shannon_distance(
            _append_other_bin(observed), _append_other_bin(expected)
        )

    has_min_chars = F.col("n_chars") >= thresholds.min_characters
    has_min_terms = F.col("n_terms") >= thresholds.min_words
    word_distances = F.zip_with(
        F.transform(references_col["words"], _compute_word_frequencies),
        references_col["shares"],
        compute_word_distance,
    )
    metrics_df = _with_columns_evaluated_once(
        metrics_df,
        character_distance=F.when(
            has_min_chars,
            F.array_min(F.transform(references_col, compute_character_distance)),
        ),
        word_distance=F.when(
            has_min_terms & F.array_contains(references_col["lang"], F.col("lang")),
            F.array_min(word_distances),
        ),
    )
    is_char_outlier = _exceeds_distance_threshold(
        "character_distance", thresholds.character_distance, N_CLASSES
    )
    is_word_outlier = _exceeds_distance_threshold(
        "word_distance", thresholds.word_distance, N_COMMON_WORDS + 1
    )
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    flag_cols = [
        base_failed.alias("base_failed"),
        (~(base_failed | is_char_outlier | is_word_outlier)).alias("kept"),
    ]
    return metrics_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        *flag_cols,
        "character_distance",
        "word_distance",
        "text_hash",
    )


def drop_rule_failures(
    documents_df: DataFrame,
    references: Sequence[LanguageReference] | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality_rules``, with all their columns."""
    return semi_join_documents(
        documents_df,
        evaluate_quality_rules(documents_df, references, thresholds).filter("kept"),
        once=False,
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two arrays of probabilities."""

    def compute_kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        _array_sum(
            F.zip_with(
                left, right, lambda p, q: compute_kl_term(p, q) + compute_kl_term(q, p)
            )
        )
        / 2
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _compute_metrics_and_references(
    documents_df: DataFrame,
    references: Sequence[LanguageReference] | None,
    thresholds: QualityThresholds,
) -> tuple[DataFrame, Sequence[LanguageReference]]:
    """Return per-row counts and histograms along with the references, which are fitted from them unless provided."""
    texts_df = documents_df.select(
        "doc_id",
        _get_language_column(documents_df),
        coalesce_empty("text").alias("text"),
    )
    texts_df = texts_df.withColumn("text_hash", text_hash())
    words = (
        _find_common_words(texts_df, thresholds)
        if references is None
        else {ref.lang: ref.words for ref in references}
    )
    metrics_df = _with_text_counts(
        _with_histograms(texts_df, sorted(set().union(*words.values())))
    )
    if references is None:
        metrics_df = stored(metrics_df)
        references = _build_language_references(
            metrics_df.filter(F.col("n_terms") >= thresholds.min_words), words
        )
    return metrics_df, references


def _find_common_words(
    texts_df: DataFrame, thresholds: QualityThresholds
) -> dict[str, list[str]]:
    eligible_df = _with_columns_evaluated_once(texts_df, terms=_extract_terms()).filter(
        F.size("terms") >= thresholds.min_words
    )
    terms_df = eligible_df.select(
        "lang", F.explode(F.array_distinct("terms")).alias("term")
    )
    frequent_terms_df = (
        terms_df.groupBy("lang", "term").count().filter(F.col("count") >= MIN_DOCUMENTS)
    )
    top_terms_df = top_n_per_group(
        frequent_terms_df, ["lang"], [F.desc("count"), "term"], N_COMMON_WORDS
    )
    terms_by_lang_df = top_terms_df.groupBy("lang").agg(
        F.sort_array(F.collect_list("term"))
    )
    return dict(collect_at_most(terms_by_lang_df, MAX_LANGUAGES, "languages"))


def _build_language_references(
    metrics_df: DataFrame, words: dict[str, list[str]]
) -> list[LanguageReference]:
    lang_words = F.try_element_at(
        _typed_literal(words, "map<string, array<string>>"), F.col("lang")
    )
    frequencies_df = metrics_df.filter(lang_words.isNotNull()).select(
        "lang", "characters", _compute_word_frequencies(lang_words).alias("shares")
    )
    lang_stats_df = frequencies_df.groupBy("lang").agg(
        # Round to limit the number of distinct values the exact median holds in memory.
        F.array(
            *[
                F.median(F.floor(F.get("characters", i) * 1000 + 0.5))
                for i in range(N_CLASSES)
            ]
        ),
        F.array_compact(
            F.array(
                *[F.round(F.avg(F.get("shares", i)), 6) for i in range(N_COMMON_WORDS)]
            )
        ),
    )
    return [
        LanguageReference(
            lang,
            [median / (sum(char_medians) or 1) for median in char_medians],
            words[lang],
            word_frequencies,
        )
        for lang, char_medians, word_frequencies in sorted(lang_stats_df.collect())
    ]


def _exceeds_distance_threshold(
    distance_col: str, threshold: float, n_bins: int
) -> Column:
    expected_divergence = F.try_divide(
        F.lit((n_bins - 1) / (8 * math.log(2))), "n_words"
    )
    return F.coalesce(
        F.col(distance_col) ** 2 > threshold**2 + expected_divergence, F.lit(False)
    )


def _with_text_counts(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its word and repetition counts."""
    words, lines = F.col("words"), F.col("lines")
    split_df = _with_columns_evaluated_once(
        df, lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    split_df = split_df.withColumn(
        "n_dup_lines", F.size(lines) - F.size(F.array_distinct(lines))
    ).drop("lines")
    split_df = _with_columns_evaluated_once(
        split_df, words=_split_non_empty(F.col("text"), WHITESPACE)
    ).drop("text")
    counts_df = _with_repeated_word_count(
        _with_columns_evaluated_once(
            split_df, n_words=F.size(words), word_chars=F.length(F.concat_ws("", words))
        )
    )
    return counts_df.withColumns(
        {name: F.col(name).cast("long") for name in ("doc_id", *METRIC_COLUMNS)}
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Replace ``words`` with ``n_repeat_words``, the number of words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent. All are first sorted as longs, with the hash in the high 32 bits and the start
    index in the low 32. Only the few candidates that share a hash with a neighbour are then sorted and compared as text.
    """
    words, trigrams, codes, candidates = map(
        F.col, ("words", "windows", "codes", "suspects")
    )
    shifted_words = [
        F.slice(words, start, F.greatest(F.size(words) - 2, F.lit(0)))
        for start in (1, 2, 3)
    ]

    def pair_if_same_hash(code: Column, next_code: Column) -> Column:
        return F.when(
            F.shiftright(code.bitwiseXOR(next_code), 32) == 0, F.array(code, next_code)
        )

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(trigrams[start].alias("key"), start.alias("start"))

    def get_repeated_positions(trigram: Column, next_trigram: Column) -> Column:
        positions = [
            F.sequence(entry["start"], entry["start"] + 2)
            for entry in (trigram, next_trigram)
        ]
        return F.when(trigram["key"] == next_trigram["key"], F.concat(*positions))

    encoded_trigrams = F.transform(
        trigrams, lambda key, start: F.shiftleft(F.xxhash64(key), 32).bitwiseOR(start)
    )
    df = _with_columns_evaluated_once(
        df, windows=F.arrays_zip(*shifted_words).cast("array<string>")
    ).drop("words")
    df = _with_columns_evaluated_once(df, codes=F.sort_array(encoded_trigrams))
    df = _with_columns_evaluated_once(
        df,
        suspects=F.sort_array(
            F.transform(
                _flat_map_adjacent_pairs(codes, pair_if_same_hash), decode_trigram
            )
        ),
    )
    df = _with_columns_evaluated_once(
        df,
        n_repeat_words=F.size(
            _flat_map_adjacent_pairs(candidates, get_repeated_positions)
        ),
    )
    return df.drop("windows", "codes", "suspects")


def _flat_map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each value and its successor, then flatten and deduplicate the non-null result arrays."""
    next_values = F.slice(values, 2, F.size(values))
    return F.array_distinct(
        F.flatten(F.array_compact(F.zip_with(values, next_values, func)))
    )


def _with_histograms(texts_df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add ``n_chars``, ``n_symbols``, the ``characters`` distribution, ``n_terms`` and the vocabulary's ``term_counts``."""
    common_terms = F.col("common")
    run_starts = F.col("starts")
    n_chars = F.col("n_chars")
    n_marks = F.length("marks")
    df = _with_columns_evaluated_once(
        texts_df,
        n_chars=F.length("text"),
        n_blanks=F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "))),
        marks=reduce(
            lambda text, pattern: F.regexp_replace(text, pattern, ""),
            PLAIN_TEXT_PATTERNS,
            F.col("text"),
        ),
    )
    class_count_exprs = {
        f"n_{name}": _count_matching_chars(char_class, "marks")
        for name, char_class in CHAR_CLASSES.items()
    }
    class_count_cols = list(map(F.col, class_count_exprs))
    counts = [
        F.col("n_blanks"),
        n_chars - F.col("n_blanks") - n_marks,
        *class_count_cols,
        n_marks - sum_columns(class_count_cols),
    ]
    df = _with_columns_evaluated_once(
        _with_columns_evaluated_once(df, **class_count_exprs),
        characters=F.array(*[divide_or_zero(n, n_chars) for n in counts]),
    )

    vocabulary_terms = F.filter("terms", lambda term: term.isin(vocabulary))
    run_start_or_null = F.transform(
        common_terms,
        lambda term, i: F.when(~term.eqNullSafe(F.get(common_terms, i - 1)), i),
    )
    run_lengths = F.transform(
        run_starts,
        lambda start, i: F.coalesce(F.get(run_starts, i + 1), F.size(common_terms))
        - start,
    )
    df = _with_columns_evaluated_once(
        _with_columns_evaluated_once(df, terms=_extract_terms()),
        n_terms=F.size("terms"),
        common=F.sort_array(vocabulary_terms),
    )
    df = _with_columns_evaluated_once(df, starts=F.array_compact(run_start_or_null))
    df = _with_columns_evaluated_once(
        df,
        term_counts=F.map_from_arrays(
            F.transform(run_starts, lambda start: common_terms[start]), run_lengths
        ),
    )
    return df.select(
        *texts_df.columns,
        "n_chars",
        "n_symbols",
        "characters",
        "n_terms",
        "term_counts",
    )


def _extract_terms() -> Column:
    """Lowercase ``text`` and split it on whitespace, full stops and commas."""
    return _split_non_empty(F.lower("text"), f"{WHITESPACE}.,")


def _split_non_empty(text: Column, separators: str) -> Column:
    return F.array_remove(F.split(text, f"[{separators}]+"), "")


def _compute_word_frequencies(words: Column) -> Column:
    return F.transform(
        words,
        lambda word: divide_or_zero(
            coalesce_zero(F.try_element_at("term_counts", word)), "n_terms"
        ),
    )


def _append_other_bin(frequencies: Column) -> Column:
    return F.array_append(
        frequencies, F.greatest(1 - _array_sum(frequencies), F.lit(0.0))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _count_matching_chars(char_class: str, text_col: str) -> Column:
    return F.length(F.regexp_replace(text_col, f"[^{char_class}]+", ""))


def _get_language_column(documents_df: DataFrame) -> Column:
    return (
        coalesce_empty(F.col("lang").cast("string"))
        if "lang" in documents_df.columns
        else F.lit("")
    ).alias("lang")


def _typed_literal(value: list | dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    The optimiser may inline a regular column's expression into a filter or a lambda, where it would run once per array
    element. Generator expressions are never inlined.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )
