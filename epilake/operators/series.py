"""Daily time series built from the report tables, and windows over them.

Reports are aggregated to one row per series and day before any window is applied. That step uses map-side
aggregation, and a window partition holds at most one row per calendar day however often a source reports.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    getbit,
    isnotnull,
    lag,
    lit,
    max_by,
    posexplode,
    struct,
    unix_date,
    when,
)

from epilake.functions.arithmetic import is_finite
from epilake.operators.sizing import compute_partition_count
from epilake.schemas import (
    CONFIRMED_CASES,
    DAILY_HOSPITAL_INDICATORS,
    HOSPITAL_OCCUPANCY,
    REPORT_KEY,
    SERIES_KEY,
    SOURCE_KEY,
)

# A metric over one day's reports: an aggregate function such as `F.sum`, and the expression to apply it to.
DailyMetric = tuple[Callable[[Column], Column], Column]


def filter_reports(
    reports: DataFrame, indicators: Iterable[str], *required_cols: str
) -> DataFrame:
    """Return the rows of the given indicators that have no nulls in `required_cols`."""
    return drop_null_rows(
        reports.filter(col("indicator").isin(*indicators)), *required_cols
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows predicate pushdown and keeps NaN."""
    return df.filter(all_not_null(*columns))


def all_not_null(*columns: str) -> Column:
    condition = lit(True)
    for column in columns:
        condition &= col(column).isNotNull()
    return condition


def per_day(reports: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key and `reported_date`, and add the day number `day` that windows order by."""
    daily = reports.groupBy(*keys, col("date").alias("reported_date")).agg(*aggregates)
    return daily.withColumn("day", unix_date("reported_date"))


def aggregate_by_day(
    reports: DataFrame, keys: Sequence[str], date: str, /, **metrics: DailyMetric
) -> DataFrame:
    """Aggregate like a plain `groupBy` on `keys` and `date`, nulls included, but shuffle one packed row per week."""
    weekday = col("_weekday")
    monday = (unix_date(date).cast("bigint") - weekday).alias("_monday")
    return (
        reports.withColumn("_weekday", coalesce(F.weekday(date), lit(0)))
        .groupBy(*keys, monday)
        .agg(
            _pack_week_metrics(metrics),
            bit_or(call_function("shiftleft", lit(1), weekday)).alias("_reported"),
        )
        .select(
            *keys,
            "_monday",
            "_reported",
            posexplode("_week").alias("_weekday", "_figures"),
        )
        .filter(getbit("_reported", weekday) == 1)
        .select(
            *keys,
            date_from_unix_date((col("_monday") + weekday).cast("int")).alias(date),
            "_figures.*",
        )
    )


def build_daily_series(
    reports: DataFrame, keys: Sequence[str], **metrics: DailyMetric
) -> DataFrame:
    """Like `per_day` for source-level keys, with each series in a single partition, ready for `daily_window`.

    At this grain aggregation removes few rows, and the keys are larger than the metrics. Days are therefore packed
    into one row per week for both shuffles and the sort. A day counts as reported if its first metric is not null.

    Windows sort the unpacked days, so the partition count is based on the number of reports, not the packed size.
    """
    weekday = col("_weekday")
    day = col("_monday") + weekday
    return (
        reports.withColumn("_weekday", F.weekday("date"))
        .groupBy(*keys, (unix_date("date") - weekday).alias("_monday"))
        .agg(_pack_week_metrics(metrics))
        .repartition(compute_partition_count(reports), *keys)
        .sortWithinPartitions(*keys, "_monday")
        .select(*keys, "_monday", posexplode("_week").alias("_weekday", "_figures"))
        .select(
            *keys,
            date_from_unix_date(day).alias("reported_date"),
            "_figures.*",
            day.alias("day"),
        )
        .filter(isnotnull(next(iter(metrics))))
    )


def daily_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each daily series; its `rangeBetween` counts calendar days, reported or not."""
    return Window.partitionBy(*keys).orderBy("day")


def has_consecutive_days(window: WindowSpec, days: int) -> Column:
    """Check whether a row in a `daily_window` is the last of `days` consecutive reported calendar days."""
    return lag("day", days - 1).over(window) == col("day") - (days - 1)


def peak_date(value_col: str) -> Column:
    """Return an aggregate expression for the earliest date on which `value_col` reaches its maximum in a series."""
    return max_by("reported_date", struct(value_col, -col("day")))


def filter_valid_cases(cases: DataFrame) -> DataFrame:
    """The reports of confirmed cases that have a source, a day and a count."""
    return filter_reports(cases, [CONFIRMED_CASES], *REPORT_KEY, "daily_count")


def filter_valid_occupancy(hospital: DataFrame) -> DataFrame:
    """Return the occupancy reports that have a source, a date and a finite, non-negative value."""
    value = col("value")
    return filter_reports(hospital, DAILY_HOSPITAL_INDICATORS, *REPORT_KEY).filter(
        is_finite(value) & (value >= 0)
    )


def aggregate_daily_source_cases(cases: DataFrame) -> DataFrame:
    """Each source's confirmed cases per day as `day_count`, repeats and corrections included."""
    return build_daily_series(
        filter_valid_cases(cases), SOURCE_KEY, day_count=(F.sum, col("daily_count"))
    )


def aggregate_daily_source_occupancy(hospital: DataFrame) -> DataFrame:
    """Return the maximum valid `occupancy` per source, daily indicator and day."""
    return build_daily_series(
        filter_valid_occupancy(hospital), SERIES_KEY, occupancy=(F.max, col("value"))
    )


def aggregate_daily_country_metrics(cases: DataFrame, hospital: DataFrame) -> DataFrame:
    """Sum `cases` and hospital `occupancy` per country and day; a metric with no reports is null."""
    case_counts = filter_reports(
        cases, [CONFIRMED_CASES], "country", "date", "daily_count"
    )
    occupancy = filter_reports(
        hospital, [HOSPITAL_OCCUPANCY], "country", "date"
    ).filter(is_finite(col("value")))
    combined = case_counts.select("country", "date", "daily_count").unionByName(
        occupancy.select("country", "date", "value"), allowMissingColumns=True
    )
    return per_day(
        combined,
        ["country"],
        F.sum("daily_count").alias("cases"),
        F.sum("value").alias("occupancy"),
    )


def _pack_week_metrics(metrics: Mapping[str, DailyMetric]) -> Column:
    """Build the aggregate expression `_week`: an array with one struct of metrics per `_weekday`."""
    weekday = col("_weekday")
    daily_structs = [
        struct(
            *(
                agg_fn(when(weekday == day_index, expr)).alias(name)
                for name, (agg_fn, expr) in metrics.items()
            )
        )
        for day_index in range(7)
    ]
    return array(*daily_structs).alias("_week")
