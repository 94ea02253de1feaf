"""Token counts of documents.

A tokenizer first splits a text into pre-tokens (roughly words) and then each
of those into pieces.  Most pre-tokens come again and again, so the pieces of
each distinct one are counted once per task and joined to the document's
pre-token frequencies; ids are never made.  Distinct pre-tokens of a corpus
outgrow any broadcast, and per-document frequencies are as large as the corpus,
so this join stays inside the tasks that read the documents.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlytics.llm.frames import read_text_table

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 1024
#: How byte-level tokenizers split a text before they look for pieces.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 500_000


def token_counter(tokenizer_json: str) -> Callable[[str], int]:
    """A function that counts a text's tokens as the tokenizer gives them,
    without tokens added at its ends.

    Takes byte-level BPE without a normalizer.  A text that contains a token
    added to the vocabulary as a whole is encoded in one go.
    """
    import regex
    from tokenizers import Tokenizer

    steps = json.loads(tokenizer_json)
    first = steps["pre_tokenizer"]
    if steps["normalizer"] or first["type"] != "ByteLevel" or first["add_prefix_space"]:
        raise ValueError("only byte-level tokenizers without normalizer and prefix space are supported")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = [token["content"] for token in steps["added_tokens"]]
    split = regex.compile(PRE_TOKEN).findall
    pieces: dict[str, int] = {}

    def count(text: str) -> int:
        if any(token in text for token in added):
            return len(tokenizer.encode(text, add_special_tokens=False))
        frequencies = Counter(split(text))
        if len(pieces) > REMEMBERED:
            pieces.clear()
        new = [token for token in frequencies if token not in pieces]
        encoded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
        pieces.update(zip(new, map(len, encoded)))
        return sum(n * pieces[token] for token, n in frequencies.items())

    return count


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Tokens of ``text`` under the tokenizers file at ``tokenizer_path``; 0 for null."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        count = token_counter(tokenizer_json)
        for texts in batches:
            yield pd.Series([count(text) if text else 0 for text in texts], dtype="int64")

    return counted(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Size of each document: doc_id, n_bytes, n_tokens, over_limit.

    Reads doc_id and text.  A null text counts as empty and has no tokens;
    repeated rows are counted each; an empty table gives no rows.
    """
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents with the vocabulary in $TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_text_table(spark, data_dir, "documents"), path)
