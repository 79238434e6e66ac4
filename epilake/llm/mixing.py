"""Mix sources to target weights using capped water-filling, then full epochs plus a seeded partial epoch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from epilake.functions.arithmetic import is_finite, coalesce_zero
from epilake.llm.frames import join_lookup, add_row_index, temp_column_name
from epilake.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SEED = 0

# Each pass of the search for a source's cutoff resolves RADIX_BITS of the hash's SAMPLING_HASH_BITS bits.
SAMPLING_HASH_BITS = 56
RADIX_BITS = 8


def word_count(text: Column) -> Column:
    return coalesce_zero(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


def measure_documents(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Materialize each row's planning inputs: `doc_id`, `source`, `size` in words and seeded sampling hash (`draw`)."""
    return materialize(
        documents.select(
            "doc_id",
            "source",
            word_count(col("text")).alias("size"),
            _sampling_hash(seed).alias("draw"),
        )
    )


def assign_cyclic_weights(
    doc_stats: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = add_row_index(
        doc_stats.select("source").distinct(), col("source").asc_nulls_last()
    )
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return sources.select(
        "source",
        weights[(col("position") % len(weight_cycle)).cast("int")].alias("weight"),
    )


def plan_mix(
    doc_stats: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Plan a mix with a budget of `share` times the total word count, returning one materialized row per source.

    The budget is allocated by `weight`, with each source capped at `max_epochs` times its `source_size`. Any excess is
    iteratively redistributed to the others by weight, giving each source's `target`. If all sources hit the cap, the
    mix is smaller than requested. Each source is repeated for `epochs` full epochs, plus a partial epoch up to the
    sampling hash `cutoff` that comes closest to the target, to within half a document.

    A null source is treated like any other. Sources with no positive, finite weight or no words get no allocation,
    and duplicate weights resolve to the maximum. Rows with the same id and text have the same sampling hash, so
    they get the same number of copies and count as one document for the error bound above.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "The share must not be negative, and a source must be usable at least once"
        )

    valid_weights = weights.filter(is_finite(col("weight")) & (col("weight") > 0))
    combined = doc_stats.select("source", "size").unionByName(
        valid_weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = materialize(
        combined.groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            coalesce_zero(F.max("weight")).cast("double").alias("weight"),
        )
        .filter(col("source_size").isNotNull())
    )
    capacity = col("source_size") * max_epochs
    targets = sources.withColumn(
        "target",
        least(col("weight") * _solve_water_filling(sources, capacity, share), capacity),
    )
    targets = targets.withColumn(
        "epochs", coalesce_zero(floor(try_divide("target", "source_size"))).cast("int")
    )

    remainders = targets.select(
        "source", (col("target") - col("epochs") * col("source_size")).alias("rest")
    )
    return materialize(
        join_lookup(
            targets,
            _select_hash_cutoffs(doc_stats, remainders),
            {"source": col("source")},
        )
    )


def allocate_copies(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's plan, adding its number of `copies` and their total word count (`taken`)."""
    with_plan = join_lookup(doc_stats, plan, {"source": col("source")})
    copies = _copy_count(col("draw"), struct("epochs", "cutoff"))
    return with_plan.withColumns({"copies": copies, "taken": copies * col("size")})


def apply_mix(documents: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Emit each document, unchanged, as often as the plan specifies. Use the same `seed` as in `measure_documents`."""
    rule_col = temp_column_name("rule")
    copy_col = temp_column_name("copy")
    rules = plan.select("source", struct("epochs", "cutoff").alias(rule_col))
    with_plan = join_lookup(documents, rules, {"source": col("source")})
    repeats = array_repeat(
        lit(True), coalesce_zero(_copy_count(_sampling_hash(seed), col(rule_col)))
    )
    return with_plan.withColumn(copy_col, explode(repeats)).drop(rule_col, copy_col)


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - SAMPLING_HASH_BITS
    )


def _copy_count(sampling_hash: Column, rule: Column) -> Column:
    return rule["epochs"] + (sampling_hash < coalesce_zero(rule["cutoff"])).cast("int")


def _solve_water_filling(sources: DataFrame, capacity: Column, share: float) -> float:
    """Find the level, in words per unit weight, at which uncapped sources cover the shortfall of capped ones."""
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * level >= capacity)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            coalesce_zero(F.sum("source_size")),
            count_if(is_capped),
            coalesce_zero(F.sum(when(is_capped, capacity))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return level
        level = max(level, (share * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _select_hash_cutoffs(doc_stats: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source, find the hash `cutoff` below which document sizes sum closest to its remainder (`rest`).

    Uses radix selection. Each pass buckets sizes by the next hash digit and keeps the bucket where the running total
    reaches the remainder, so the window processes one row per bucket regardless of the source's document count.
    """
    running_total = F.sum("size").over(Window.partitionBy("source").orderBy("first"))
    search_ranges = materialize(
        remainders.withColumns(
            {"first": lit(0).cast("bigint"), "last": lit((1 << SAMPLING_HASH_BITS) - 1)}
        )
    )
    for remaining_bits in range(SAMPLING_HASH_BITS - RADIX_BITS, -1, -RADIX_BITS):
        candidates = join_lookup(
            doc_stats,
            search_ranges.select("source", "rest", "first", "last"),
            {"source": col("source")},
        )
        buckets = (
            candidates.filter(col("draw").between(col("first"), col("last")))
            .groupBy("source", "rest", shiftright("draw", remaining_bits))
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("first"),
                F.max("draw").alias("last"),
            )
            .select(
                "source",
                "first",
                "last",
                "size",
                (col("rest") - running_total + col("size")).alias("rest"),
            )
        )
        search_ranges = materialize(
            buckets.filter((col("rest") > 0) & (col("rest") <= col("size")))
        )
        if search_ranges.filter(col("first") < col("last")).isEmpty():
            break
    return search_ranges.select(
        "source",
        (col("first") + (2 * col("rest") >= col("size")).cast("int")).alias("cutoff"),
    )
