"""Parse CSV records whose quoted fields contain line breaks, in parallel across file splits.

Whether a line continues a record depends on all preceding lines, which is why Spark's multiline
reader uses one task per file. Here each line is modeled as a state transition with a result for
both start states: outside or inside a quoted field. Transitions are composed within each split,
then across a file's splits. Only lines with quotes and lines of multiline records are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillsift.functions.csv_text import continues_on_next_line, without_return
from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import checkpoint_eagerly, stage

# A quote not closed within this many lines is treated as unterminated, and its file is rejected.
MAX_RECORD_LINES = 1_000_000

_SPLIT_KEYS = ["file", "split"]


def with_line_positions(lines: DataFrame) -> DataFrame:
    """Select each line's `value` from a text scan, with its file, split and position in the task."""
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        "value",
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per record, with its `file`, starting `line_no` and text as `value`.

    A line with an unterminated quote is returned as a single-line record.
    """
    positioned = checkpoint_eagerly(
        with_line_positions(spark.read.text(path, lineSep="\n"))
    )
    line_offset = F.sum(F.count("*")).over(_split_order_window()) - F.max("position")
    lines = lookup_join(
        positioned,
        stage(positioned.groupBy(*_SPLIT_KEYS).agg(line_offset.alias("shift"))),
        _SPLIT_KEYS,
    )
    lines = lines.selectExpr(*_SPLIT_KEYS, "position + shift AS line_no", "value")

    spans = _find_multiline_records(lines).where(
        F.col("last") - F.col("first") < MAX_RECORD_LINES
    )
    line_to_record = stage(
        spans.selectExpr("file", "first", "explode(sequence(first, last)) AS line_no")
    )
    sorted_values = F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"]
    multiline_groups = lookup_join(lines, line_to_record, ["file", "line_no"]).groupBy(
        "file", "first"
    )
    single_line_records = lookup_join(
        lines, line_to_record, ["file", "line_no"], "left_anti"
    ).drop("split")
    records = single_line_records.union(
        multiline_groups.agg(F.array_join(sorted_values, "\n"))
    )
    return checkpoint_eagerly(
        records.withColumn("value", without_return(F.col("value")))
    )


def _split_order_window() -> WindowSpec:
    return Window.partitionBy("file").orderBy("split")


def _find_multiline_records(lines: DataFrame) -> DataFrame:
    """Return the `first` and `last` line of each multiline record; `last` is null if unterminated."""
    value = F.col("value")
    line_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line_no")
    transitions = lines.where(value.contains('"')).select(
        *_SPLIT_KEYS,
        "line_no",
        continues_on_next_line(value).alias("from_outside"),
        continues_on_next_line(F.concat(F.lit('"'), value)).alias("from_inside"),
    )
    transitions = stage(
        _accumulate_state_transitions(
            transitions.where("from_outside OR NOT from_inside"), line_window
        )
    ).frame
    end_states = [
        F.max_by(name, "line_no").alias(name)
        for name in ("from_outside", "from_inside")
    ]
    split_transitions = _accumulate_state_transitions(
        transitions.groupBy(*_SPLIT_KEYS).agg(*end_states), _split_order_window()
    )
    begins_inside = (
        F.lag("from_outside", 1, False)
        .over(_split_order_window())
        .alias("begins_inside")
    )
    states = lookup_join(
        transitions,
        stage(split_transitions.select(*_SPLIT_KEYS, begins_inside)),
        _SPLIT_KEYS,
    )

    ends_inside = F.expr("if(begins_inside, from_inside, from_outside)")
    previous_state = F.coalesce(F.lag(ends_inside).over(line_window), "begins_inside")
    boundaries = states.withColumns(
        {"opens": ends_inside, "before": previous_state}
    ).where("opens != before")
    next_split_boundary = (
        F.lead(F.min("line_no")).over(_split_order_window()).alias("later_border")
    )
    boundaries = lookup_join(
        boundaries,
        stage(boundaries.groupBy(*_SPLIT_KEYS).agg(next_split_boundary)),
        _SPLIT_KEYS,
    )
    paired = boundaries.withColumn(
        "last", F.coalesce(F.lead("line_no").over(line_window), "later_border")
    )
    return paired.where("opens").selectExpr("file", "line_no AS first", "last")


def _accumulate_state_transitions(
    transitions: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace each row's transition with the composition of all transitions through that row.

    A transition sets the state to a constant, preserves it or toggles it. The cumulative state is
    therefore the last constant set, toggled once for each toggling row since.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_flipped = (
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(running_window) % 2
        == 1
    )
    last_fixed_state = F.last(
        F.expr("if(from_outside = from_inside, from_outside != is_flipped, NULL)"), True
    )
    annotated = transitions.withColumn("is_flipped", is_flipped).withColumn(
        "fixed", last_fixed_state.over(running_window)
    )
    composed = {
        "from_outside": F.expr("coalesce(fixed, false) != is_flipped"),
        "from_inside": F.expr("coalesce(fixed, true) != is_flipped"),
    }
    return annotated.withColumns(composed).drop("is_flipped", "fixed")
