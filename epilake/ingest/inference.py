"""Schema inference across all published files at once, without sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    size,
    split,
    when,
)

from epilake.functions.arithmetic import coalesce_zero
from epilake.functions.delimited import (
    comma_cells,
    is_well_quoted,
    without_byte_order_mark,
)
from epilake.functions.parsing import DECIMAL_PATTERN, parse_as
from epilake.sources.publisher import (
    file_headers,
    lines_below_header,
    read_published_lines,
)
from epilake.workspace import materialize

# One bit per type, narrowest first. A value's bitmask marks its compatible types, so a bitwise AND
# over a column gives the types compatible with every value and supports map-side aggregation.
INT, BIGINT, DOUBLE, DATE = 1, 2, 4, 8
TYPE_NAMES = {INT: "int", BIGINT: "bigint", DOUBLE: "double", DATE: "date"}


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer a type per file and column position, using only well-formed lines with the header's field count."""
    headers = materialize(file_headers(lines))
    column_names = split(without_byte_order_mark(col("header")), ",")
    data_lines = lines_below_header(
        lines.filter(is_well_quoted(col("line"))),
        headers,
        size(column_names).alias("width"),
    )
    valid_fields = when(size("cells") == col("width"), col("cells"))
    column_stats = (
        data_lines.withColumn("cells", comma_cells(col("line")))
        .select("relative_url", posexplode(valid_fields).alias("place", "value"))
        .filter(col("value") != "")
        .groupBy("relative_url", "place")
        .agg(
            bit_and(_compatible_type_mask(col("value"))).alias("fitting"),
            count("*").alias("filled_count"),
        )
    )
    candidate_types = [
        when(col("fitting").bitwiseAND(bit) != 0, name)
        for bit, name in TYPE_NAMES.items()
    ]
    columns = headers.select(
        "relative_url", posexplode(column_names).alias("place", "column_name")
    )
    return columns.join(column_stats, ["relative_url", "place"], "left").select(
        "relative_url",
        (col("place") + 1).alias("position"),
        "column_name",
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        coalesce_zero("filled_count").alias("filled_count"),
    )


def infer_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each column in every published file, for files that arrive without a schema.

    Returns one row per file and column position. The type is the first of `int`, `bigint`, `double`, `date` and
    `string` compatible with all of the column's values. There is no sampling, so a single value can widen the type.
    """
    return infer_types(read_published_lines(spark, data_dir))


def _compatible_type_mask(value: Column) -> Column:
    bigint_value = value.try_cast("bigint")
    numeric_mask = (
        when(value.contains("."), DOUBLE)
        .when(bigint_value.between(-(2**31), 2**31 - 1), INT | BIGINT | DOUBLE)
        .when(bigint_value.isNotNull(), BIGINT | DOUBLE)
        .otherwise(DOUBLE)
    )
    # Numbers and dates start with a minus sign or digit, which sort before ":", so most text skips the regex checks.
    return (
        when(value >= ":", 0)
        .when(value.rlike(DECIMAL_PATTERN), numeric_mask)
        .when(parse_as(value, "date").isNotNull(), DATE)
        .otherwise(0)
    )
