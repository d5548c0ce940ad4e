"""Small test corpora. All texts are synthetic, generated from random syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each synthetic language to its function words and the syllables used to build other words.
LANGUAGES = {
    "north": (
        "the of and to in is".split(),
        "th er on an st ing ed wh ly nd ble sh".split(),
    ),
    "south": (
        "de la el que los por".split(),
        "ción ña rr ue ez do qui ja ós mi bo ga".split(),
    ),
    "east": (
        "и в не на что как".split(),
        "ст ов ен ра ко ли жи ще ум да по ый".split(),
    ),
}

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key _key found terms rank row count size seed start tokens private hash path label features "
    "candidates matches gaps original masked c f pieces merge a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "🌿 é\xa0ß İ x 漢字",
    "x" * 70_000,
]

_CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, count: int, language: str = "north"
) -> list[str]:
    function_words, syllables = LANGUAGES[language]
    return [
        (
            rng.choice(function_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, count: int, language: str = "north") -> str:
    words = generate_words(rng, count, language)
    sentences = (" ".join(words[start : start + 9]) for start in range(0, count, 9))
    return "".join(
        f"{sentence.capitalize()}." + rng.choice("  \n") for sentence in sentences
    ).strip()


def junk(rng: random.Random, count: int) -> str:
    words = generate_words(rng, count)
    return rng.choice(
        [
            " ".join(word + rng.choice("#*$%&") * 3 for word in words),
            " | ".join(word for word in words if len(word) > 3),
            " ".join(f"{word.upper()}!!" for word in words),
        ]
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text`` and optionally ``lang`` and ``source``."""
    table = pa.Table.from_pylist(
        [dict(zip(_CORPUS_SCHEMA.names, row)) for row in rows], _CORPUS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def assert_conflicting_columns_preserved(rows: Sequence) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
