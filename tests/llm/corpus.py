"""Small test corpora. All texts, including the low-quality and corrupted ones, are synthetic."""

import random
import re
import string

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replycast.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "It's  two  spaces, isn't it?\n\nYes.\nNo. \n Maybe.\r\nWe'll see...",
    "  leading and trailing  ",
    "Ünïcödé ÉTÉ, été. été İstanbul ΟΔΟΣ. straße × ÷. 3×.",
    "no break  and em 　wide\u0085next\x1fseparator ́mark.\ńmark",
    "日本語のテキスト。中文，한국어 😀👩‍👩‍👧 \U0010ffff",
    "<|endoftext|> inside<|startoftext|>, <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    "\x00nul\x00 � ﻿ ▁ own▁▁marks  x",
    "12345 3.14 1,000 v2.0 #*$%&|<> ---- ....",
    "a" * 301 + " " * 70 + "ab" * 200,
]
LONG_TEXT = " ".join(f"Word{n * n % 9973}{'.' * (n % 7 == 0)}" for n in range(30_000))

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_key",
        "text_hash",
        "ids",
        "result",
        "length",
        "place",
        "position",
        "chunk",
        "block",
        "node",
    ),
    *(
        "words",
        "score",
        "kept",
        "quality",
        "features",
        "n_words",
        "n_tokens",
        "held_out",
        "count",
    ),
)
FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on with as by be this are at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
}


def documents(
    spark: SparkSession, texts, doc_ids=None, partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions. Ids default to 0, 1, ..."""
    rows = zip(doc_ids or range(len(texts)), texts, strict=True)
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_rows() -> tuple[list, list]:
    """Return texts and ids covering edge-case texts, a long text, a duplicate row, a reused id, and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "twice the same",
        "twice the same",
        "one text",
        "another text",
        "no id",
        None,
    ]
    return texts, [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, 60, 60, None, None]


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate synthetic sentences in which about a third of the words are function words."""
    rng = random.Random(seed)
    function_words = FUNCTION_WORDS[lang]
    syllables = "ka lo mi ren sta vo lin der mu pe tra ni gol fe sha".split()
    words = [
        (
            rng.choices(
                function_words, [1 / rank for rank in range(1, len(function_words) + 1)]
            )[0]
            if rng.random() < 1 / 3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def make_corrupted_texts(seed: int) -> dict[str, str]:
    """Return four deliberately corrupted variants of a synthetic text, keyed by corruption type."""
    words = prose(5000 + seed, 160).split()
    return {
        "symbols": " ".join(
            f"{word}{'#$%&'[n % 4] * 2}" for n, word in enumerate(words)
        ),
        "shouting": " ".join(f"{word.upper()}!" for word in words),
        "keywords": " | ".join(word for word in words if len(word) > 5),
        "stutter": " ".join(word for word in words[:8] for _ in range(20)),
    }


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sort_rows(rows) -> list[tuple]:
    """Sort rows with a null-safe key so they can be compared as multisets."""
    return sorted(map(tuple, rows), key=repr)
