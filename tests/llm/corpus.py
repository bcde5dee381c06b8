"""Small test corpora. All texts defined here, including the malformed ones, are synthetic."""

import os
import random
import re
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reviewlake.schemas import BIGINT, INT, STRING, make_schema
from tests.support import make_arrow_table, data_dir, table

DOCUMENTS = make_schema(
    doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
)
LABELS = make_schema(doc_id=BIGINT, quality=INT)
PAGES = make_schema(page_id=BIGINT, url=STRING, html=STRING)

SYLLABLES = {
    "north": "ka ki tu sk ny hä".split(),
    "south": "lo mé ra zi bo que".split(),
}


def prose(seed: int, words: int = 80, language: str = "north") -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 8 + [", ", ".\n"]) for word in random_words
    )


EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\n\v\f\r",
        "a",
        "a",
        "One two",
        "1234 !?",
        "\0",
        "no\xa0break\u2003or\x1cother\x85space",
    ),
    *(
        "İSTANBUL ÄÖÜ ẞ ΟΔΟΣ",
        "e\u0301 \u0301 日本語 \U0001f60d\U0001f60d",
        "it's <|endoftext|>  they'll \r\n\n x  ",
    ),
    *("a b " * 40, "z" * 3000, prose(0, 30_000)),
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def load_sample_table(name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir("sf0.01"), f"{name}.parquet"))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_corpus(output_dir: Path, documents=(), labels=(), pages=()) -> str:
    output_dir.mkdir(exist_ok=True)
    tables = {
        "documents": (documents, DOCUMENTS),
        "labels": (labels, LABELS),
        "pages": (pages, PAGES),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)
