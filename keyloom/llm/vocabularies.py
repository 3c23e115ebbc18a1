"""Locate the vocabulary files of public tokenizers and load them on executors."""

import base64
import functools
import os

import sentencepiece
import tiktoken
from pyspark.sql import SparkSession

from keyloom.errors import KeyloomError
from keyloom.storage.filesystem import join_path, read_bytes

# Pre-tokenization pattern for byte-level BPE vocabularies in the tiktoken rank format.
RANK_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(
    spark: SparkSession, filename: str, folder: str | None = None
) -> bytes:
    """Read a tokenizer file (a few megabytes) into memory, so that executors do not need a local copy.

    ``folder`` is a path or URI that Spark can read. It defaults to the local folder set in ``TOKENIZER_DIR``.
    """
    if folder is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise KeyloomError(
                f"name the folder that holds {filename}, or set TOKENIZER_DIR"
            )
        folder = f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return read_bytes(spark, join_path(folder, filename))


@functools.lru_cache(maxsize=1)
def piece_model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    """Load a SentencePiece model, cached per process."""
    return sentencepiece.SentencePieceProcessor(model_proto=content)


@functools.lru_cache(maxsize=1)
def rank_encoding(content: bytes) -> tiktoken.Encoding:
    """Load a byte-level BPE vocabulary with one Base64 token and its rank per line, cached per process."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=RANK_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
