"""Replace PII and secrets with realistic surrogates, using only built-in Spark expressions.

Each entity maps to the same surrogate across the corpus, regardless of formatting. A table of distinct entities ensures
that surrogates are unique and never match a real value in the corpus; collisions are retried. Nearly all entities keep
their first candidate, which each task can compute locally, so only the retried ones are joined to the documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.errors import KeyloomError
from keyloom.llm.expressions import interleave, let
from keyloom.llm.pii_patterns import GIVEN_NAME, find_mentions
from keyloom.llm.scratch import store, materialize_and_count
from keyloom.llm.surrogates import SurrogateGenerator, match_format
from keyloom.llm.tasks import (
    repartition_small_input,
    temp_column_name,
    with_struct_fields,
)
from keyloom.operators.skew import lookup_join

_ENTITY_KEY = ["kind", "entity"]
_MAX_ATTEMPTS = 64


def replace_pii(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``replacements``: the ``kind`` and ``surrogate`` of each mention, in order.

    Surrogates preserve the original format, script and case, and the gender of names. Null text stays null with no
    replacements, and each row is rewritten based only on its text. Keep ``key`` secret. Note that it appears in Spark
    query plans, and that the detected entities remain in the shared folder until the application ends.
    """
    df, rewritten, temp_columns = _prepare_rewrite(documents, SurrogateGenerator(key))
    return with_struct_fields(df, rewritten).drop(*temp_columns)


def pseudonymize_text(documents: DataFrame, key: bytes) -> DataFrame:
    """Rewrite ``text`` as ``replace_pii`` does, without adding columns."""
    df, rewritten, temp_columns = _prepare_rewrite(documents, SurrogateGenerator(key))
    return df.withColumn("text", rewritten["text"]).drop(*temp_columns)


def assign_surrogates(entities: DataFrame, generator: SurrogateGenerator) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``entity``, recording the successful ``attempt``."""
    pending, n_pending = materialize_and_count(entities.select(*_ENTITY_KEY).distinct())
    reserved = pending.selectExpr("kind", "entity AS surrogate")
    assigned = pending.selectExpr(
        *_ENTITY_KEY, "entity AS surrogate", "0 AS attempt"
    ).limit(0)
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", generator.draw(F.col("kind"), F.col("entity"), F.lit(attempt))
        )
        # Reserved values get a null entity in the union, which marks the surrogate as unavailable.
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("kind", "surrogate")
        available = by_surrogate.agg(
            F.min("entity").alias("entity"), F.expr("every(entity IS NOT NULL) AS free")
        ).filter("free")
        accepted, n_accepted = materialize_and_count(
            available.select(*_ENTITY_KEY, "surrogate", F.lit(attempt).alias("attempt"))
        )
        assigned = assigned.union(accepted)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        if n_accepted == n_pending:
            return assigned
        pending, n_pending = materialize_and_count(
            pending.join(accepted, _ENTITY_KEY, "anti")
        )
    raise KeyloomError(
        f"{n_pending} entities found no free surrogate; their kind has too few possible values"
    )


def _prepare_rewrite(
    documents: DataFrame, generator: SurrogateGenerator
) -> tuple[DataFrame, Column, list[str]]:
    """Return the documents with any temporary columns, the rewrite struct expression, and the temporary column names."""
    documents = repartition_small_input(documents)
    text = F.make_valid_utf8("text")
    detected = documents.select(
        F.xxhash64("text").alias("text_hash"), F.inline(find_mentions(text)["mentions"])
    )
    mentions = store(
        detected.filter(F.col("kind") != GIVEN_NAME).select("text_hash", *_ENTITY_KEY)
    )
    retried, n_retried = materialize_and_count(
        assign_surrogates(mentions, generator).filter("attempt > 0")
    )
    if not n_retried:
        return (
            documents,
            _replace_mentions(text, generator, F.lit(None).cast("map<string, int>")),
            [],
        )

    text_hash_col = temp_column_name()
    attempts_col = temp_column_name()
    entries = F.collect_set(F.struct(F.concat_ws(" ", *_ENTITY_KEY), "attempt"))
    by_text = lookup_join(mentions, retried, _ENTITY_KEY).groupBy(
        F.col("text_hash").alias(text_hash_col)
    )
    attempts_by_text = store(
        by_text.agg(F.map_from_entries(entries).alias(attempts_col))
    )
    joined = lookup_join(
        documents.withColumn(text_hash_col, F.xxhash64("text")),
        attempts_by_text,
        text_hash_col,
        "left",
    )
    return (
        joined,
        _replace_mentions(text, generator, F.col(attempts_col)),
        [text_hash_col, attempts_col],
    )


def _replace_mentions(
    text: Column, generator: SurrogateGenerator, attempts: Column
) -> Column:
    def replace_mention(mention: Column) -> Column:
        attempt = F.coalesce(
            attempts[F.concat_ws(" ", mention.kind, mention.entity)], F.lit(0)
        )
        raw_surrogate = generator.draw(mention.kind, mention.entity, attempt)
        surrogate = let(raw_surrogate, lambda value: match_format(mention, value))
        return mention.withField(
            "value", F.when(mention.kind.isNull(), mention.value).otherwise(surrogate)
        )

    def to_replacement(mention: Column) -> Column:
        return F.struct(mention.kind.alias("kind"), mention.value.alias("surrogate"))

    def build_result(gaps: Column, mentions: Column) -> Column:
        new_text = interleave(
            gaps,
            F.transform(
                mentions, lambda mention: F.concat(mention.lead, mention.value)
            ),
        )
        replacements = F.transform(
            F.filter(mentions, lambda mention: mention.kind.isNotNull()), to_replacement
        )
        return F.struct(
            new_text.alias("text"),
            F.coalesce(replacements, F.array()).alias("replacements"),
        )

    def rewrite(parsed: Column) -> Column:
        return let(
            F.transform(parsed.mentions, replace_mention),
            lambda replaced: build_result(parsed.gaps, replaced),
        )

    return let(find_mentions(text), rewrite)
