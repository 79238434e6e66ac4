"""Point-in-time filtering of web captures against the blocklists and allowlists active at fetch time.

Lists change over time: a domain may be blocked for spam and unblocked after it is sold. Applying the current list
to an old crawl would therefore drop good pages and keep bad ones. Only built-in DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    rtrim,
    sequence,
    split,
    struct,
    trim,
    when,
)

from epilake.functions.arithmetic import coalesce_zero
from epilake.functions.evaluation import evaluate_once
from epilake.llm.as_of import as_of_join
from epilake.llm.frames import join_lookup
from epilake.operators.sequences import with_neighbours
from epilake.workspace import materialize

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
UNLISTED = "unlisted"
INVALID = "invalid"
UNDATED = "undated"

# An optional scheme and user, the host (group 1), an optional port and the path (group 2).
URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#]*@)?)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/?#:@\[\]]++)(?::[0-9]*+)?"
    r"(/[^?#]*+)?(?:[?#]|\s*$)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped list entries into non-overlapping validity intervals per pattern.

    An entry applies an `action` (block, allow or remove) to `pattern` from `listed_at` until the pattern's next entry
    or its own `expires_at`, whichever comes first. The result has the normalized `pattern`, `action`, `valid_from`,
    and an exclusive `valid_to`, which is null for open-ended intervals.

    Ties on `listed_at` are broken by action (block, then allow, then remove), then by latest expiry.
    Entries with an unparseable pattern, a missing timestamp or an unknown action are ignored.
    """
    action = lower(trim("action"))
    expiry = _to_timestamp("expires_at")
    parsed_url = _parse_url(col("pattern"))
    priority = array_position(lit([REMOVE, ALLOW, BLOCK]), action)
    ranking_key = struct(
        priority, expiry.isNull(), expiry.alias("expires_at"), action.alias("action")
    )
    pattern = _format_pattern(parsed_url["labels"], parsed_url["segments"])
    changes = (
        entries.filter(priority > 0)
        .groupBy(
            pattern.alias("pattern"), _to_timestamp("listed_at").alias("valid_from")
        )
        .agg(F.max(ranking_key).alias("stance"))
        .dropna(subset=["pattern", "valid_from"])
        .select("pattern", "valid_from", "stance.action", "stance.expires_at")
    )
    ordered = with_neighbours(
        materialize(changes), ["pattern"], ["valid_from"], ["valid_from"]
    )
    valid_to = least("following.valid_from", "expires_at")
    intervals = ordered.select(
        "pattern", "action", "valid_from", valid_to.alias("valid_to")
    )
    return intervals.filter((col("action") != REMOVE) & _is_valid_at(col("valid_from")))


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture's `url` against the entries active at its `fetched_at` timestamp.

    A pattern is a host, which also matches its subdomains, and an optional path prefix. Matching uses whole labels and
    segments, and is case-insensitive for hosts and exact for paths. Scheme, user, port, query and fragment are
    ignored. Among active patterns, the longest host takes precedence, then the longest path.

    Returns every row, including duplicates, with `verdict`, `matched_pattern` and its `valid_from` and `valid_to`,
    and `kept`. The verdict is block, allow, unlisted (no match), invalid (unparseable URL) or undated (no timestamp).
    `kept` is false for blocked and invalid captures.
    """
    intervals = materialize(build_validity_intervals(entries))
    patterns = materialize(intervals.select("pattern").distinct())
    fetches = (
        captures.select("url", _to_timestamp("fetched_at").alias("fetched_at"))
        .dropna()
        .distinct()
    )

    matches = join_lookup(
        _expand_candidate_patterns(fetches, patterns),
        patterns,
        {"pattern": col("pattern")},
        "left_semi",
    )
    active = as_of_join(
        matches, intervals, "pattern", "fetched_at", "valid_from"
    ).filter(_is_valid_at(col("fetched_at")))
    verdict = col("action").alias("verdict")
    pattern = col("pattern").alias("matched_pattern")
    longest_match = max_by(
        struct(verdict, pattern, "valid_from", "valid_to"), struct("labels", "segments")
    )
    decisions = active.groupBy("url", "fetched_at").agg(longest_match.alias("entry"))

    join_keys = {"url": col("url"), "fetched_at": _to_timestamp("fetched_at")}
    joined = join_lookup(
        captures, materialize(decisions.select(*join_keys, "entry.*")), join_keys
    )
    verdict = (
        when(F.size(_parse_url(col("url"))["labels"]) == 0, INVALID)
        .when(col("fetched_at").isNull(), UNDATED)
        .otherwise(coalesce("verdict", lit(UNLISTED)))
    )
    return joined.withColumn("verdict", verdict).withColumn(
        "kept", ~col("verdict").isin(BLOCK, INVALID)
    )


def _to_timestamp(column_name: str) -> Column:
    return col(column_name).cast("timestamp")


def _is_valid_at(timestamp: Column) -> Column:
    return col("valid_to").isNull() | (timestamp < col("valid_to"))


def _parse_url(url: Column) -> Column:
    """Parse a URL into host `labels` and path `segments`. `labels` is empty if the URL is null or unparseable."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), URL_PATTERN, group) for group in (1, 2)
    )
    return struct(
        array_remove(split(lower(host), r"\."), "").alias("labels"),
        array_remove(split(rtrim(path), "/"), "").alias("segments"),
    )


def _format_pattern(labels: Column, segments: Column) -> Column:
    return when(F.size(labels) > 0, concat_ws("/", array_join(labels, "."), segments))


def _expand_candidate_patterns(fetches: DataFrame, patterns: DataFrame) -> DataFrame:
    """Explode each fetch into one row per candidate `pattern`, with that pattern's `labels` and `segments` counts.

    Candidates longer than any listed pattern cannot match and are skipped, which bounds fan-out for pathological URLs.
    """
    sizes = [
        F.size(_parse_url(col("pattern"))[field]) for field in ("labels", "segments")
    ]
    max_labels, max_segments = patterns.agg(
        *(coalesce_zero(F.max(size)) for size in sizes)
    ).first()
    labels = col("address.labels")
    segments = col("address.segments")
    return (
        fetches.withColumn("address", evaluate_once(_parse_url(col("url"))))
        .filter(F.size(labels) > 0)
        .withColumn(
            "labels",
            explode(sequence(lit(1), least(F.size(labels), lit(max(max_labels, 1))))),
        )
        .withColumn(
            "segments",
            explode(sequence(lit(0), least(F.size(segments), lit(max_segments)))),
        )
        .withColumn(
            "pattern",
            _format_pattern(
                F.slice(labels, -col("labels"), "labels"),
                F.slice(segments, 1, "segments"),
            ),
        )
        .drop("address")
    )
