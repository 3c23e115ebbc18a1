"""Predefined queries that run the text operators on a folder of Parquet tables. Each takes ``(spark, sf_dir)``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import bpe
from keyloom.llm.decontamination import mark_contamination
from keyloom.llm.language_id import fit_language_model
from keyloom.llm.near_dedup import group_near_duplicates
from keyloom.llm.pii import replace_pii
from keyloom.llm.quality_ranker import QualityRanker, fit_ranker_from_labels
from keyloom.llm.quality_rules import apply_quality_rules
from keyloom.llm.substring_dedup import remove_duplicate_substrings
from keyloom.queries.inputs import read_table

PII_KEY_SETTING = "spark.keyloom.pii.secret"
# This key is public, so it is only suitable for demos. Set PII_KEY_SETTING for real data.
_DEMO_PII_KEY = "keyloom trial key"


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a hash of the remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), window_words=20
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r]\s*| \s+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
        unnest([array_to_string(words[start : start + 19], ' ') FOR start IN range(1, len(words) - 18)]) AS passage
    FROM texts),
judged AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_later
    FROM placed),
covered AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and hashes of the token ids and decoded text."""
    codec = bpe.BytePairCodec.load(spark)
    encoded = bpe.encode(read_table(spark, sf_dir, "documents"), codec).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
        }
    )
    decoded = bpe.decode(encoded, codec)
    return decoded.select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and list the matching items and their positions."""
    marked = mark_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    n_matches = F.size("matches")
    return marked.select(
        "doc_id",
        (n_matches > 0).alias("contaminated"),
        n_matches.alias("n_matches"),
        "matches",
    )


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents (five-word shingles, Jaccard similarity >= 0.75) and flag the ones to keep."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents"))


NEAR_DEDUP_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+')
        AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[n : n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
members AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS one FROM sizes UNION SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n"""


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base counts and tokenizer metrics, and whether it passes the rules and metric bounds."""
    checked = apply_quality_rules(read_table(spark, sf_dir, "documents"))
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return checked.select(
        *leading_columns,
        *(name for name in checked.columns if name not in leading_columns),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of each document. A quarter of the documents is held out for evaluation."""
    documents = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of each document. A third of the labels is held out for evaluation."""
    scored = train_quality_ranker(spark, sf_dir).score(
        read_table(spark, sf_dir, "documents")
    )
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def pii_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogates, and list the kinds that were replaced."""
    replaced = replace_pii(read_table(spark, sf_dir, "documents"), get_pii_key(spark))
    return replaced.selectExpr(
        "doc_id",
        "text",
        "size(replacements) AS n_replaced",
        "replacements.kind AS kinds",
    )


def get_pii_key(spark: SparkSession) -> bytes:
    """Return the key used to generate surrogates."""
    return spark.conf.get(PII_KEY_SETTING, _DEMO_PII_KEY).encode()


def train_quality_ranker(spark: SparkSession, sf_dir: str) -> QualityRanker:
    """Train a ranker on the labels, excluding the held-out third."""
    labels = read_table(spark, sf_dir, "labels").filter(~_in_fold(1, of=3))
    return fit_ranker_from_labels(read_table(spark, sf_dir, "documents"), labels)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
