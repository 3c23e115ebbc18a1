"""Small corpora for testing the text operators. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ren tu sha vel or ith an bre du".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  Leading and trailing \n",
    "nul\0byte and no break space\u0085next\x1cline end",
    "café Café İstanbul ΟΔΟΣ ǅ ß 😀👩‍👩‍👧 日本語のテキスト ١٢٣ ½",
    "a <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> it's 'LL .'s x,'t",
    "x" * 5000,
    "la " * 300,
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = "block shard row it key band tile load side component matches score predicted kept ids head piece n".split()


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def generate_prose(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate sentences of random pseudo-words."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        length = min(rng.randint(4, 14), n_words)
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(f"{sentence.capitalize()}.{rng.choice('   ' + chr(10))}")
        n_words -= length
    return "".join(sentences).rstrip()


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply random word-level insertions, deletions and substitutions, and join the words with spaces."""
    rng = random.Random(seed)
    words = split_words(text)
    for edit_no in range(n_edits):
        pos = rng.randrange(len(words))
        operation = rng.choice(["insert", "delete", "replace"])
        words[pos : pos + (operation != "insert")] = (
            [] if operation == "delete" else [f"new{seed}x{edit_no}"]
        )
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]] = ()
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns that collide with operator column names."""
    return make_df(spark, "doc_id bigint, text string", rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )
