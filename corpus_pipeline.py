"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, pseudonymize and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. All stages but the last preserve their input columns. Each stage's output is materialized before the next
starts, so losing an executor never recomputes an earlier stage. Null and empty texts are scored like any other and,
if they pass, produce no tokens. An empty input table produces an empty output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import bpe
from keyloom.llm.decontamination import decontaminate
from keyloom.llm.near_dedup import drop_near_duplicates
from keyloom.llm.pii import pseudonymize_text
from keyloom.llm.queries import get_pii_key, train_quality_ranker
from keyloom.llm.scratch import store
from keyloom.queries.inputs import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a ranker trained on the labelled documents."""
    return train_quality_ranker(spark, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogate values, and recompute ``n_chars`` if present."""
    pseudonymized_df = pseudonymize_text(docs, get_pii_key(spark))
    return (
        pseudonymized_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else pseudonymized_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with BPE and return ``doc_id``, ``token_ids``, ``n_tokens`` and the round-tripped ``decoded`` text."""
    codec = bpe.BytePairCodec.load(spark)
    encoded_df = bpe.encode(docs, codec).withColumns(
        {"token_ids": F.col("ids"), "n_tokens": F.size("ids").cast("bigint")}
    )
    return bpe.decode(encoded_df, codec).withColumnRenamed("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("pii", replace_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in cleaning_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
