"""Small test corpora. All text, including the deliberately corrupted variants, is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Row = tuple[int | None, str | None]

SYLLABLES_BY_LANGUAGE = {
    "en": "th er on an re he in ed nd ha at en es".split(),
    "de": "sch ung keit ber lich ein ge ö ü zu tz pf".split(),
    "ru": "ов ст но ен то на ко ра пр ли".split(),
}
FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und in den von zu das mit ist".split(),
    "ru": "и в не на что".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key part size score predicted guess lang_pred spans cut n_words n_removed words lines shard "
    "slot kept content node start row position ids others quality rank"
).split()


def generate_prose(seed: int, num_words: int, lang: str = "en") -> str:
    rng, words = random.Random(f"{seed} {lang}"), []
    for _ in range(num_words):
        pseudoword = "".join(
            rng.choices(SYLLABLES_BY_LANGUAGE[lang], k=rng.randint(2, 4))
        )
        word = rng.choice(FUNCTION_WORDS[lang]) if rng.random() < 0.3 else pseudoword
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 8, 2])[0])
    return "".join(words).strip()


def generate_junk(seed: int, num_words: int) -> str:
    words = generate_prose(seed, num_words).split()
    variants = (
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word.upper() + "!!" for word in words),
    )
    return variants[seed % len(variants)]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Return nulls, blanks, very long texts, unusual characters, and duplicate ids and rows."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f"),
        (-4, "x"),
        (-5, "12 34 !!"),
        (-6, generate_prose(-6, 30_000)),
        (-7, "y" * 5_000),
        (-8, "la " * 400),
        (
            -9,
            " Ünï\u00a0 çode\u2003 ΟΔΟΣ İ e\u0301 \u0301 😀 漢字\u0085 a\x00b\x1cc  it's  ",
        ),
        (-10, "before <|endoftext|> after\n\n <|endoftext|><|startoftext|>  end \n"),
        (None, generate_prose(-11, 70)),
        (None, generate_prose(-12, 70)),
        (None, None),
        (-13, generate_prose(-13, 70)),
        (-13, generate_prose(-13, 70)),
        (-13, generate_prose(-14, 70)),
        (2**63 - 1, generate_prose(-15, 70)),
    ]


def make_corpus_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose name collisions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    docs = spark.createDataFrame(pa.table(columns)).coalesce(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
