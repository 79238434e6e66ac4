"""Lookup joins: a broadcast join if the lookup is small enough, otherwise a sort-merge join with skewed keys salted."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType

from epilake.functions.arithmetic import coalesce_zero
from epilake.operators.skew import find_skewed_buckets, key_bucket
from epilake.settings import get_byte_setting
from epilake.workspace import materialize

# Spark compares its broadcast threshold with compressed file sizes, which do not bound the uncompressed size. Here
# a lookup's rows are always measured, and may take at most this multiple of the threshold: 80 MB by default.
BROADCAST_EXPANSION_FACTOR = 8
FIELD_BYTES = 8

# The Bloom filter sets a few bits of one 64-bit word per key, for a false positive rate of about 1%.
KEYS_PER_WORD = 5
BITS_PER_KEY = 4

# Range joins assign periods to bins of days. Bin numbers wrap around, which caps the bins of an open-ended period.
BIN_DAYS = 16
NUM_BINS = 64


class SizedLookup(NamedTuple):
    """A lookup and its broadcast decision, so that several joins can reuse it without measuring it again."""

    rows: DataFrame
    fits_broadcast: bool


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedLookup,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to `lookup` on identically named keys; `how` is left, inner, left_semi or left_anti.

    The lookup is broadcast only if `measure_for_broadcast` allows it. Otherwise both sides are shuffled, and
    skewed keys are salted to spread their rows over several tasks. `where` is an additional join condition.
    """
    lookup, fits_broadcast = (
        lookup if isinstance(lookup, SizedLookup) else measure_for_broadcast(lookup)
    )
    join_keys = list(on)
    if not fits_broadcast and (salt_counts := find_skewed_buckets(df, join_keys)):
        df, lookup = _salt_skewed_keys(df, lookup, join_keys, salt_counts)
        join_keys.append("_salt")
    lookup = broadcast(lookup) if fits_broadcast else lookup.hint("merge")

    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [
        (
            col(key).eqNullSafe(col(lookup_key))
            if nulls_match
            else col(key) == col(lookup_key)
        )
        for key, lookup_key in key_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop("_salt", *key_aliases.values())


def join_periods(
    df: DataFrame, periods: DataFrame, on: Sequence[str], day: Column, how: str = "left"
) -> DataFrame:
    """Range-join each row to the periods that share its key and contain `day`.

    Days are integer day numbers. `periods` has the inclusive bounds `first_day` and `last_day`, which are dropped
    from the result. Each row is compared only with the periods in its own bin.
    """
    first_bin = floor(col("first_day") / BIN_DAYS)
    last_bin = least(floor(col("last_day") / BIN_DAYS), first_bin + NUM_BINS - 1)
    binned_periods = periods.withColumn("_bin", explode(sequence(first_bin, last_bin)))
    return join_lookup(
        df.withColumn("_bin", pmod(floor(day / BIN_DAYS), lit(NUM_BINS))),
        binned_periods.withColumn("_bin", pmod("_bin", lit(NUM_BINS))),
        [*on, "_bin"],
        how,
        where=day.between(col("first_day"), col("last_day")),
    ).drop("_bin", "first_day", "last_day")


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match the materialized `keys` and rows that cannot.

    A key set too large to broadcast is encoded as a Bloom filter of about three bytes per key, so only the candidates
    need an exact join. The filter is capped at the broadcast limit; beyond that, its false positive rate rises.
    """
    max_words = _max_broadcast_bytes(df) // (2 * FIELD_BYTES)
    if max_words <= 0:
        return df, df.filter(lit(False))
    digest = col("_digest")
    word_index = shiftrightunsigned(digest, 6 * BITS_PER_KEY) % min(
        max_words, keys.count() // KEYS_PER_WORD + 1
    )
    bit_positions = (
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)

    # Cast the keys to matching types, as equal numbers of different widths hash differently.
    cast_keys = [col(name).try_cast(df.schema[name].dataType) for name in keys.columns]
    digests = keys.select(xxhash64(*cast_keys).alias("_digest"))
    bloom_filter = materialize(
        digests.groupBy(word_index.alias("_word")).agg(bit_or(key_mask).alias("_bits"))
    )
    probed = df.withColumn("_digest", xxhash64(*keys.columns))
    probed = probed.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = coalesce_zero("_bits").bitwiseAND(key_mask) == key_mask
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every row with a duplicate key, plus any false positives from `split_by_candidate_keys`.

    Only a hash of each key is counted and shuffled, at the cost of reading the input twice. If most keys are
    duplicated, filtering would cost more than it saves, so all rows are returned.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    is_duplicate = col("count") > 1
    stats = Observation()
    counts = hashed.groupBy("_hash").count()
    counts = counts.observe(
        stats,
        count_if(is_duplicate).alias("repeated"),
        count_if(~is_duplicate).alias("single"),
    )
    duplicate_hashes = materialize(counts.filter(is_duplicate).select("_hash"))
    if stats.get["repeated"] > stats.get["single"]:
        return df
    candidates, _ = split_by_candidate_keys(hashed, duplicate_hashes)
    return candidates.drop("_hash")


def measure_for_broadcast(
    df: DataFrame, *, is_stored: bool = False, reduced_from: DataFrame | None = None
) -> SizedLookup:
    """Return the DataFrame and whether its uncompressed size is within the broadcast limit.

    Measuring scans `df`, so it is materialized first to avoid recomputation, unless `is_stored` says it already is.
    If `df` is `reduced_from` a plain file scan, that input is an upper bound on its size and is measured instead.
    """
    max_bytes = _max_broadcast_bytes(df)
    if max_bytes <= 0:
        return SizedLookup(df, False)
    if reduced_from is None:
        df = reduced_from = df if is_stored else materialize(df)
    return SizedLookup(df, _measure_size_bytes(reduced_from) <= max_bytes)


def _max_broadcast_bytes(df: DataFrame) -> int:
    return BROADCAST_EXPANSION_FACTOR * get_byte_setting(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def _measure_size_bytes(df: DataFrame) -> int:
    lengths = [
        coalesce_zero(octet_length(col(field.name).cast("string")))
        for field in df.schema
        if isinstance(field.dataType, StringType)
        or not isinstance(field.dataType, AtomicType)
    ]
    row_bytes = sum(lengths, lit(FIELD_BYTES * len(df.columns)).cast("bigint"))
    return df.agg(coalesce_zero(F.sum(row_bytes))).first()[0]


def _salt_skewed_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_counts: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows in skewed buckets, and replicate the lookup rows in those buckets once per salt value.

    Salts are assigned round-robin, which unlike hashing spreads out exact duplicates. Rows are sorted first, so
    that a retried task assigns the same salts.
    """
    salt_count_map = create_map(
        *(lit(value) for entry in salt_counts.items() for value in entry)
    )
    num_salts = coalesce(try_element_at(salt_count_map, key_bucket(keys)), lit(1))
    sorted_df = df.sortWithinPartitions(when(num_salts > 1, xxhash64(*df.columns)))
    return (
        sorted_df.withColumn(
            "_salt", pmod(monotonically_increasing_id(), num_salts).cast("int")
        ),
        lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
    )
