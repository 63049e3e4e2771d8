"""Sample corpora and helpers for tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterflow.llm.tokenizing import get_tokenizer_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "It's 12.5, isn't it?  Yes.\tNo.\r\n\r\n  Indented,twice...   ",
    "before <|endoftext|> after  <|endoftext|><|startoftext|> <s></s><unk> <0x41>",
    "tilde~\nand ~ \n~\n~",
    "Ünïcödé ΣΊΣΥΦΟΣ İstanbul e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}e ﬁ",
    "no\N{NO-BREAK SPACE} break\N{IDEOGRAPHIC SPACE} wide\N{LINE SEPARATOR} \x85 \x1c x",
    "中文没有空格。日本語 한국어 🧪🧪 👩‍🔬 \U0010ffff",
    "\x00nul\x00 \x00\x00 ▁marked ▁▁ a▁ b �",
    "twenty-two-bytes-long-a twenty-two-bytes-long-ab twenty-two-bytes-long-abc",
    " " * 700 + "x" + "\n" * 300,
    "ab" * 3000 + " " + "z" * 1001 + " " + "7" * 600,
    " ".join(f"word{i % 977}" for i in range(20_000)),
]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    rows = list(rows)
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns, each set to its own name, that collide with an operator's columns."""
    return df.withColumns({name: F.lit(name) for name in names})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_sentence(seed: int, n_words: int = 80) -> str:
    """Generate a sentence of random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return (
        " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n_words))
        + "."
    )


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
