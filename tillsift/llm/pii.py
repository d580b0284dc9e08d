"""Pseudonymize PII and credentials with realistic surrogates, consistently across a corpus."""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.llm.batches import apply_sliced, pack_columns, text_of, unpack_columns
from tillsift.llm.entities import find_mentions
from tillsift.llm.surrogates import surrogate, match_original_format
from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import checkpoint_eagerly, stage

ENTITY_KEYS = ["kind", "value"]


def replace_personal_data(
    documents: DataFrame, key: bytes, text_column: str = "text"
) -> DataFrame:
    """Replace PII and add `surrogates`, the (kind, start, stop) of each replacement in the new text.

    Replaces names, email and IP addresses, credentials, and phone, card, account and social
    security numbers. All mentions of an entity get the same surrogate, regardless of document or
    formatting. Surrogates are unique per entity and never match a real entity in the corpus.

    Texts with no detected PII, including null and empty texts, are unchanged. No rows are added or
    dropped, duplicate rows get identical results, and no id column is required. Protect both the
    `key` and the checkpoint directory: anyone with the key can test guesses of the original values,
    and those values are also written to checkpoints.
    """
    text = text_of(F.col("row")[text_column])
    df = pack_columns(documents, digest=F.xxhash64(text_column))
    entities = apply_sliced(
        _extract_entities, "array<struct<kind: string, value: string>>", text
    )
    mentions = checkpoint_eagerly(df.select("digest", F.inline(entities)))

    # Tasks can recompute first-attempt surrogates locally, so only retries are joined to the texts.
    assigned = assign_surrogates(mentions.select(*ENTITY_KEYS), key)
    retried = lookup_join(
        mentions, stage(assigned.where("attempt > 0")), ENTITY_KEYS
    ).groupBy("digest")
    overrides = stage(
        retried.agg(F.collect_set(F.struct(*ENTITY_KEYS, "surrogate")).alias("revised"))
    )

    schema = (
        "text string, surrogates array<struct<kind: string, start: int, stop: int>>"
    )
    rewritten = apply_sliced(partial(_rewrite_texts, key), schema, text, "revised")
    df = lookup_join(df, overrides, ["digest"], "left").withColumn("new", rewritten)
    new_text = F.coalesce("new.text", F.col("row")[text_column]).alias(text_column)
    return unpack_columns(df, F.struct(new_text, "new.surrogates"))


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (kind, value) a unique `surrogate` and record its `attempt` number.

    Candidates are generated in rounds, doubling the number per entity each round. A candidate is
    rejected if it matches a real value or is already assigned. Collisions between candidates are
    resolved by lowest attempt number, then by entity in code point order.
    """

    def generate_candidates(*columns: pa.Array) -> list[str]:
        values, kinds, attempts = (column.to_pylist() for column in columns)
        return list(map(partial(surrogate, key), kinds, values, attempts))

    pending = stage(entities.distinct())
    reserved = pending.frame.selectExpr("value AS surrogate")
    results, start_attempt = [], 0
    while True:
        attempts = F.explode(F.sequence(F.lit(start_attempt), F.lit(2 * start_attempt)))
        candidates = pending.frame.withColumn("attempt", attempts).select(
            apply_sliced(
                generate_candidates, "string", "value", "kind", "attempt"
            ).alias("surrogate"),
            F.struct("attempt", *ENTITY_KEYS).alias("claim"),
        )
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("surrogate")
        is_free = F.bool_and(F.isnotnull("claim")).alias("is_free")
        accepted = by_surrogate.agg(F.min("claim").alias("claim"), is_free).where(
            "is_free"
        )
        earliest = F.min(F.struct("attempt", "surrogate")).alias("won")
        assigned = (
            accepted.select("claim.*", "surrogate").groupBy(*ENTITY_KEYS).agg(earliest)
        )
        assigned = stage(assigned.select(*ENTITY_KEYS, "won.*"))

        results.append(assigned.frame)
        pending = stage(
            pending.frame.join(assigned.join_side, ENTITY_KEYS, "left_anti")
        )
        if not pending.n_rows:
            return reduce(DataFrame.union, results)
        reserved = reserved.union(assigned.frame.select("surrogate"))
        start_attempt = 2 * start_attempt + 1


def _extract_entities(texts: pa.Array) -> list[list[tuple[str, str]]]:
    return [
        sorted({(m.kind, m.value) for m in mentions})
        for mentions in find_mentions(texts)
    ]


def _rewrite_texts(key: bytes, texts: pa.Array, revisions: pa.Array) -> list[tuple]:
    """Return each row's rewritten text and surrogate spans. The text is None if unchanged."""
    results = []
    for text, overrides, mentions in zip(texts, revisions, find_mentions(texts)):
        if not mentions:
            results.append((None, []))
            continue
        surrogates = {
            (row["kind"], row["value"]): row["surrogate"]
            for row in overrides.as_py() or ()
        }
        text = text.as_py()
        parts = []
        spans = []
        read_pos = 0
        write_pos = 0
        for start, stop, kind, value in mentions:
            if (kind, value) not in surrogates:
                surrogates[kind, value] = surrogate(key, kind, value)
            replacement = match_original_format(
                text[start:stop], kind, surrogates[kind, value]
            )
            parts += [text[read_pos:start], replacement]
            write_pos += start - read_pos + len(replacement)
            spans.append((kind, write_pos - len(replacement), write_pos))
            read_pos = stop
        results.append(("".join([*parts, text[read_pos:]]), spans))
    return results
