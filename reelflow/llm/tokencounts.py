"""Token counts of whole texts, as a tokenizer's own library gives them."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from reelflow.llm.common import text_of

PIECE_CHARS = 1 << 16
BATCH_BYTES = 1 << 19

#: A space or line break between two letters or digits.  A byte-level tokenizer always starts a
#: new token there, and no special token holds one, so counts on both sides add up.
SAFE = re.compile(r"(?<=[^\W_])[ \n](?=[^\W_])")


def pieces(text: str, limit: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of about ``limit`` characters, cut at safe boundaries only."""
    start = 0
    while len(text) - start > limit and (cut := SAFE.search(text, start + limit)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(texts: list[str], definition: str) -> list[int]:
    """Tokens of each text, without any that the tokenizer would add around it."""
    tokenizer, counts = _tokenizer(definition), [0] * len(texts)
    owners, batch, size = [], [], 0

    def encode() -> None:
        for owner, encoding in zip(owners, tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
            counts[owner] += len(encoding)

    for owner, text in enumerate(texts):
        for piece in pieces(text):
            owners.append(owner)
            batch.append(piece)
            size += len(piece.encode())
            if size >= BATCH_BYTES:
                encode()
                owners, batch, size = [], [], 0
    encode()
    return counts


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``tokenizer_file`` is a byte-level BPE definition of the ``tokenizers`` library; the driver
    reads it and sends it along, so executors need no copy.  A null text counts as empty: 0 bytes,
    0 tokens.  Repeated rows are counted alike.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf(LongType())
    def lengths(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens(texts.to_pylist(), definition), pa.int64())

    counted = documents.select("doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"),
                               lengths(text_of()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
