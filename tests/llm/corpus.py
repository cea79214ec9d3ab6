"""Small synthetic corpora for tests."""

import os
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def generate_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["an", "the", "ri", "o", "mel", "ku", "st", "é", "ing", "da"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "ÀÉ İ ẞ K \U0001f600 é \x00 a b   c \u0085d",
    "漢字だけの文章には空白がありません",
    "ends in spaces  ",
    "x  <|endoftext|>\n <|endoftext|>it's  'll\n\n\n   12,345.6 ",
    "again " * 3000,
    generate_prose(1, 30_000),
]


def documents(spark: SparkSession, texts: dict | list, **columns: list) -> DataFrame:
    """Create a DataFrame from a dict or list of (doc_id, text) pairs, with optional extra columns."""
    pairs = list(texts.items() if isinstance(texts, dict) else texts)
    ids = [pair[0] for pair in pairs]
    values = [pair[1] for pair in pairs]
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(values, pa.string()),
            **columns,
        }
    )
    return spark.createDataFrame(table)


def encode_texts(
    texts: list[str | None], path: str = TOKENIZER_PATH
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append the EOS token ID (2)."""
    tokenizer = Tokenizer.from_file(path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        node in get_physical_plan(df) for node in ("EvalPython", "InArrow", "InPandas")
    )
