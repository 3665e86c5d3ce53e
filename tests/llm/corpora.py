"""Small test corpora. All text here is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from lendlake.llm.corpus import SCHEMAS
from tests.support import arrow_table, sample_dir

DOCUMENTS_SCHEMA = "doc_id long, text string"
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        " \t\n\x0b\x0c\r ",
        "a",
        "a b",
        "A  b\nC",
        "a a a",
        "a a a a",
        "x\n\nx\nx \nx",
        "\x00 \x00\x00",
    ],
    "It's we've I'LL 'd don't  \n\n  x 12345 3.14 ...!!! <|endoftext|> a<|startoftext|>b",
    "Ünï İstanbul ΟΔΥΣΣΕΥΣ ß 漢字 😀😀 𝔘𝔫𝔦 é ́x ﬁ ▁ a▁b ▁▁",
    "no break   x\u0085y    z　\x1c\x1f w \n  ",
    " " * 300 + "x" + "\n" * 40,
    "z" * 5000,
    "ab " * 2000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWERCASE_MAP))


def prose(rng: random.Random, length: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def random_texts(seed: int, count: int) -> list[str]:
    """Generate short random texts from the characters that tokenizers most often disagree on."""
    rng = random.Random(seed)
    alphabet = [
        *"aetshT'.,!1 \n\t\r",
        " ",
        " ",
        "é",
        " ",
        " ",
        "\x1c",
        "\x85",
        "😀",
        "𝔘",
        "▁",
        "ll",
        "́",
    ]
    return ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(count)]


def sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def sample_texts(scale: str = "sf0.001") -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in sample_rows("documents", scale)}


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in {
        **SCHEMAS,
        "embeddings": "vec_id long, embedding array<float>",
    }.items():
        pq.write_table(
            arrow_table(StructType.fromDDL(schema), tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
