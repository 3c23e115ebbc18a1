"""Distributed byte-pair encoding (BPE) and decoding that matches the output of the ``tokenizers`` library.

Merges never cross a word boundary, so each distinct word in the corpus only needs to be encoded once:

1. Each task splits its texts into dictionary-encoded blocks. A block holds a list of its distinct words and, for each
   page (a chunk of documents), the index into that list (``slot``) of every word occurrence.
2. The words of all blocks are deduplicated and encoded to build the word lookup table.
3. The lookup table is joined to the block dictionaries, and each slot is replaced with its token ids.

Only the dictionaries are shuffled, so a word costs one row per block regardless of its frequency. The per-occurrence
indices are materialized once and never shuffled.
"""

import functools
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyloom.errors import UnsupportedFormatError
from keyloom.functions.sql import quote_all
from keyloom.inspection import task_count
from keyloom.llm import arrays
from keyloom.llm.scratch import store, materialize_bucketed
from keyloom.llm.tasks import (
    map_batches,
    map_values,
    release_memory,
    repartition_small_input,
    text_chunks,
    sanitize_text,
)
from keyloom.llm.vocabularies import read_vocabulary
from keyloom.llm.words import Words
from keyloom.session import get_parallelism
from keyloom.storage.colocated import MAX_BUCKETS

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_PAGE_BYTES = 1024**2
_PAGE_SCHEMA = "block bigint, words array<string>, doc_ids array<bigint>, n_words array<int>, slots binary"
_TOKEN_GROUP_SCHEMA = "block bigint, slots array<int>, n_ids array<int>, ids array<int>"

_BYTES = np.arange(256)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_IS_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?"))
# Detects tokenizers whose tokens span our word boundaries: they encode this text differently per word than as a whole.
_PROBE_TEXT = "It's  one of the\ttests, isn't it?\n\n  Yes... 3.14 e.g. naïve  café! \r\nIn the end. "


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokenizer, defined in the JSON format of the ``tokenizers`` library. Truncation and padding are ignored."""

    definition: str

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        name: str = DEFAULT_TOKENIZER,
        folder: str | None = None,
    ) -> "BytePairCodec":
        """Load a tokenizer definition and validate that it can be applied word by word."""
        codec = cls(read_vocabulary(spark, name, folder).decode())
        config = json.loads(codec.definition)
        if config["model"]["type"] != "BPE" or config["model"].get("dropout"):
            raise UnsupportedFormatError(f"{name} is not a deterministic BPE model")
        if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
            raise UnsupportedFormatError(
                f"the {config['decoder']['type']} decoder of {name} is not supported"
            )
        probe = pa.array([_PROBE_TEXT])
        words = split_words(probe, codec.keeps_space)
        if (
            codec.encode_words(words.distinct).take(words.codes).flatten()
            != codec.encode_words(probe).values
        ):
            raise UnsupportedFormatError(f"the pieces of {name} reach across words")
        return codec

    def __reduce__(self) -> tuple:
        """Pickle only the definition, so each task parses its own tokenizer and releases it afterwards."""
        return BytePairCodec, (self.definition,)

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @property
    def keeps_space(self) -> bool:
        """Whether whitespace is encoded rather than treated only as a word delimiter."""
        return bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)

    @property
    def separator(self) -> bytes:
        """The separator inserted between tokens when decoding."""
        return b"" if self.tokenizer.decoder else b" "

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word independently and return its token ids."""
        encode = functools.partial(self.tokenizer.encode, add_special_tokens=False)
        return pa.array(
            (encode(word).ids for word in words.to_pylist()), pa.list_(pa.int32())
        )

    def pieces(self) -> pa.Table:
        """Return a lookup table from token id to decoded bytes."""
        vocabulary = self.tokenizer.get_vocab()
        to_bytes = _piece_to_bytes if self.tokenizer.decoder else str.encode
        return pa.table(
            {
                "id": pa.array(vocabulary.values(), pa.int32()),
                "piece": map(to_bytes, vocabulary),
            }
        )


def encode(
    documents: DataFrame, codec: BytePairCodec, *, block_bytes: int = 32 * 1024**2
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicate rows and rows with a null ``doc_id``.

    Null or empty text yields no ids. Special tokens are not added, but any that appear in the text map to their ids.
    Larger blocks shuffle fewer words. Each task needs about five times ``block_bytes`` of memory.
    """
    spark = documents.sparkSession
    texts = repartition_small_input(
        documents.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    )
    split_blocks = functools.partial(
        _split_into_blocks, keep_space=codec.keeps_space, block_bytes=block_bytes
    )
    n_buckets = min(max(task_count(texts), get_parallelism(spark)), MAX_BUCKETS)
    pages = materialize_bucketed(
        map_batches(texts, split_blocks, _PAGE_SCHEMA), "block", n_buckets
    )

    block_words = pages.select("block", F.posexplode("words").alias("slot", "word"))
    word_table = materialize_bucketed(
        build_word_table(block_words, codec, n_buckets), "word", n_buckets
    )
    joined = block_words.join(word_table.hint("shuffle_hash"), "word").select(
        "block", "slot", "ids"
    )
    token_groups = store(
        map_batches(joined, _group_tokens_by_block, _TOKEN_GROUP_SCHEMA)
    )
    blocks = pages.drop("words").groupBy("block").cogroup(token_groups.groupBy("block"))
    return blocks.applyInArrow(_assemble_token_ids, "doc_id bigint, ids array<int>")


def build_word_table(
    words: DataFrame, codec: BytePairCodec, n_partitions: int
) -> DataFrame:
    """Return each distinct ``word`` with its token ``ids``, partitioned by word."""
    ids = map_values(
        words.sparkSession, codec.encode_words, "array<int>", F.col("word")
    )
    return (
        words.select("word")
        .repartition(n_partitions, "word")
        .distinct()
        .withColumn("ids", ids)
    )


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    Each row's distinct ids are broadcast-joined to the vocabulary to avoid a shuffle. Null and unknown ids are
    skipped, a null or empty array decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    spark = df.sparkSession
    other_cols = quote_all(
        name for name in df.columns if name.lower() not in ("ids", "text")
    )
    # arrays_zip attaches the source row to its first distinct id only, so a non-null head also marks the row's start.
    head = F.struct(
        "ids", *(F.col(name).alias(f"c{i}") for i, name in enumerate(other_cols))
    )
    distinct_ids = F.array_distinct(F.coalesce("ids", F.array()))
    exploded = df.select(
        F.inline(F.arrays_zip(F.array(head), distinct_ids)).alias("head", "id")
    )
    pieces = exploded.join(
        F.broadcast(spark.createDataFrame(codec.pieces())), "id", "left"
    )
    texts = map_batches(
        pieces,
        functools.partial(_decode_rows, separator=codec.separator),
        pieces.drop("id").schema,
    )
    passthrough_exprs = (f"head.c{i} AS {name}" for i, name in enumerate(other_cols))
    return texts.selectExpr(
        *passthrough_exprs, "make_valid_utf8(CAST(piece AS STRING)) AS text"
    )


def split_words(texts: pa.Array, keep_space: bool) -> Words:
    """Split texts on ASCII whitespace and between a letter and the sentence punctuation that follows it.

    With ``keep_space``, whitespace is attached to the next word, and only starts a new word after a visible ASCII
    character, because the tokenizer might treat any other character as whitespace too.
    """
    content, offsets = arrays.text_bytes(texts)
    is_space = _IS_SPACE[content]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & _IS_VISIBLE[content[:-1]]) if keep_space else is_space[:-1]
    )
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION[content[1:]])
    is_boundary[before_punctuation[_IS_LETTER[content[before_punctuation]]] + 1] = True
    is_boundary[offsets] = True
    if not keep_space:
        offsets = offsets - np.searchsorted(np.flatnonzero(is_space), offsets)
        content = content[~is_space]
        is_boundary = np.append(is_boundary[:-1][~is_space], True)
    boundaries = np.flatnonzero(is_boundary)
    return Words.from_lists(
        arrays.to_lists(
            arrays.to_texts(content, boundaries), np.searchsorted(boundaries, offsets)
        )
    )


@functools.cache
def _symbol_to_byte_map() -> dict[str, int]:
    """Map byte-level symbols to bytes. Printable Latin-1 bytes keep their code point; the rest count up from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _piece_to_bytes(piece: str) -> bytes:
    symbol_to_byte = _symbol_to_byte_map()
    return (
        bytes(map(symbol_to_byte.get, piece))
        if set(piece) <= symbol_to_byte.keys()
        else piece.encode()
    )


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], keep_space: bool, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << 32
    pages = []
    buffered_bytes = 0
    for batch in batches:
        for chunk in text_chunks(batch["text"], min(_PAGE_BYTES, block_bytes)):
            page = batch[chunk]
            # Copy the doc ids, since a view would keep the whole batch in memory.
            pages.append(
                (
                    pa.concat_arrays([page["doc_id"]]),
                    split_words(page["text"], keep_space),
                )
            )
            buffered_bytes += page.nbytes
            if buffered_bytes >= block_bytes:
                yield from _build_block_rows(block_id, pages)
                block_id = block_id + 1
                pages = []
                buffered_bytes = 0
    if pages:
        yield from _build_block_rows(block_id, pages)


def _build_block_rows(
    block_id: int, pages: list[tuple[pa.Array, Words]]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per page. The first holds the block's dictionary, sorted so that words and slots compress well."""
    merged = pa.concat_arrays(
        [words.distinct for _, words in pages]
    ).dictionary_encode()
    counts = np.concatenate(
        [np.bincount(words.codes, minlength=len(words.distinct)) for _, words in pages]
    )
    word_counts = pa.table(
        {"uses": np.bincount(merged.indices, counts), "word": merged.dictionary}
    )
    order = pc.sort_indices(
        word_counts, [("uses", "descending"), ("word", "ascending")]
    ).to_numpy()
    slots = np.argsort(order)[merged.indices]
    vocabulary = merged.dictionary.take(order)
    for doc_ids, words in pages:
        page_slots, slots = np.split(slots, [len(words.distinct)])
        list_columns = {
            "words": vocabulary,
            "doc_ids": doc_ids,
            "n_words": words.counts.astype(np.int32),
        }
        row = {
            name: arrays.to_lists(values, [0, len(values)])
            for name, values in list_columns.items()
        }
        yield pa.record_batch(
            {
                "block": [block_id],
                **row,
                "slots": [_compress_ints(words.each(page_slots))],
            }
        )
        vocabulary = pa.array([], pa.string())


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. The high bytes are mostly zero, so grouping them improves compression."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(data: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.tobytes(),
        "<u4",
    )


def _group_tokens_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collapse consecutive rows of the same block into one row, which takes half the space of one row per slot."""
    for batch in batches:
        starts = np.flatnonzero(arrays.run_start_mask(np.asarray(batch["block"])))
        offsets = np.append(starts, len(batch))
        ids, id_offsets = arrays.from_lists(batch["ids"])
        token_groups = {
            "block": batch["block"].take(starts),
            "slots": arrays.to_lists(batch["slot"], offsets),
            "n_ids": arrays.to_lists(np.diff(id_offsets).astype(np.int32), offsets),
            "ids": arrays.to_lists(ids, id_offsets[offsets]),
        }
        yield pa.record_batch(token_groups)


def _assemble_token_ids(pages: pa.Table, bundles: pa.Table) -> pa.Table:
    word_slots, n_ids, ids = (
        arrays.from_lists(bundles[name])[0] for name in ("slots", "n_ids", "ids")
    )
    slot_order, results = np.argsort(word_slots), []
    starts = arrays.lengths_to_offsets(n_ids)[slot_order]
    lengths = n_ids[slot_order]
    for doc_ids, n_words, compressed_slots in zip(
        pages["doc_ids"], pages["n_words"], pages["slots"]
    ):
        slots = _decompress_ints(compressed_slots.as_py())
        doc_offsets = arrays.lengths_to_offsets(lengths[slots])[
            arrays.lengths_to_offsets(n_words.values.to_numpy())
        ]
        doc_token_ids = arrays.to_lists(
            ids[arrays.concat_ranges(starts[slots], lengths[slots])], doc_offsets
        )
        results.append(pa.table({"doc_id": doc_ids.values, "ids": doc_token_ids}))
    release_memory()
    return pa.concat_tables(results)


def _decode_rows(
    batches: Iterable[pa.RecordBatch], separator: bytes
) -> Iterator[pa.RecordBatch]:
    """Decode each source row using the pieces between its ``head`` and the next, buffering rows that span batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        row_starts = np.flatnonzero(batch["head"].is_valid())
        if len(row_starts):
            yield from _decode_buffered_batches(
                [*buffered, batch[: row_starts[-1]]], separator
            )
            buffered, batch = [], batch[row_starts[-1] :]
        buffered.append(batch)
    yield from _decode_buffered_batches(buffered, separator)


def _decode_buffered_batches(
    batches: list[pa.RecordBatch], separator: bytes
) -> Iterator[pa.RecordBatch]:
    if any(map(len, batches)):
        combined = pa.concat_batches(batches)
        heads = combined["head"].drop_null()
        ids = heads.field(0)
        pieces = combined["piece"].take(pc.index_in(ids.flatten(), combined["id"]))
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if pieces.null_count:
            offsets = arrays.lengths_to_offsets(np.asarray(pieces.is_valid()))[offsets]
            pieces = pieces.drop_null()
        texts = pc.binary_join(
            arrays.to_lists(pieces, offsets), pa.scalar(separator, pieces.type)
        )
        yield pa.record_batch({"head": heads, "piece": texts})
