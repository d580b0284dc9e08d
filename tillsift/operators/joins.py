"""Joins that handle heavy data skew, such as one key holding a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsift.limits import HOT_KEY_ROWS
from tillsift.operators.staging import Sized, stage

# Only the most frequent keys are salted; any other key holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.01
MAX_SALTS = 4_096


def lookup_join(
    facts: DataFrame,
    lookup: Sized,
    keys: Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed facts to a lookup table of known size, using null-safe equality.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. The lookup table is broadcast if it is
    small enough. Otherwise both sides are shuffled, and hot keys are salted to spread their rows
    over many tasks. Pass `key_source` to detect hot keys from a cheaper source of the facts' keys.
    """
    if lookup.fits_broadcast:
        return null_safe_join(facts, F.broadcast(lookup.frame), keys, how)
    hot_keys = _find_hot_keys(facts if key_source is None else key_source, keys)
    if hot_keys.n_rows == 0:
        return null_safe_join(facts, lookup.frame, keys, how)
    salted, replicated = _salt_hot_keys(facts, lookup.frame, hot_keys, keys, "_salt")
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join_many(facts: DataFrame, lookup: Sized, keys: Sequence[str]) -> DataFrame:
    """Perform an inner `lookup_join` where the lookup table's keys may also be skewed."""
    if lookup.fits_broadcast:
        return lookup_join(facts, lookup, keys)
    salted, replicated = _salt_hot_keys(
        lookup.frame, facts, _find_hot_keys(lookup.frame, keys), keys, "_share"
    )
    return lookup_join(replicated, lookup.bounding(salted), [*keys, "_share"]).drop(
        "_share"
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> Sized:
    """Find the hot keys by sampling, along with the number of salts each one needs.

    The sample affects only the execution plan, never the join result.
    """
    rows_per_task = HOT_KEY_ROWS.of(facts.sparkSession)
    sampled = facts.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    counts = sampled.groupBy(*keys).agg((F.count("*") / SAMPLE_FRACTION).alias("_rows"))
    hot_keys = (
        counts.where(F.col("_rows") > rows_per_task)
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
    )
    n_salts = F.least(F.ceil(F.col("_rows") / rows_per_task), F.lit(MAX_SALTS)).cast(
        "int"
    )
    return stage(hot_keys.select(*keys, n_salts.alias("_salts")))


def _salt_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    hot_keys: Sized,
    keys: Sequence[str],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot-key rows in `skewed` and replicate the matching rows in `other` for every salt.

    The salt is derived from the source partition id, so it also spreads identical rows and is
    stable across task retries.
    """

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined = null_safe_join(rows, F.broadcast(hot_keys.frame), keys, "left")
        return joined.withColumn(salt_column, salt).drop("_salts")

    n_salts = F.coalesce("_salts", F.lit(1))
    return (
        with_salt(skewed, F.pmod(F.spark_partition_id(), n_salts)),
        with_salt(other, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )


def with_group_aggregates(
    rows: Sized, keys: Sequence[str], **aggregates: Column
) -> Sized:
    """Add group aggregates to each row, using a window if the data fits one task, else a join."""
    if rows.fits_one_task:
        window = Window.partitionBy(*keys)
        window_aggs = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        return rows.bounding(rows.frame.withColumns(window_aggs))
    aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.bounding(
        lookup_join(rows.frame, stage(rows.frame.groupBy(*keys).agg(*aggs)), keys)
    )


def expand_by_position(
    rows: DataFrame,
    other: DataFrame,
    position_column: str,
    max_position: Column,
    n_results: int,
) -> DataFrame:
    """Join each row to the rows of `other` whose position is between 1 and its `max_position`.

    Intended for aggregated rows whose result is inherently a dense grid, such as a crosstab with
    its empty cells. The join emits exactly the output rows, with parallelism scaled to their count.
    """
    rows = rows.where(max_position >= 1)
    n_partitions = n_results // HOT_KEY_ROWS.of(rows.sparkSession) + 1
    if n_partitions > 1:
        rows = rows.repartition(min(n_partitions, MAX_SALTS))
    exploded = rows.withColumn(
        position_column, F.explode(F.sequence(F.lit(1), max_position))
    )
    return exploded.join(other, position_column).drop(position_column)
