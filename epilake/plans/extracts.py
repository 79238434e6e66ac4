"""An extract of the hospital reports in long format, for consumers who do their own pivoting."""

from pyspark.sql import DataFrame, SparkSession

from epilake.config import Lake
from epilake.plans.hospital import LAKE_NAMES
from epilake.schemas import HOSPITAL_ADMISSIONS
from epilake.sinks.lake import read_extract, write_extract
from epilake.sources.feeds import read_feed

HOSPITAL_REPORTS_EXTRACT = "hospital_reports"


def extract_round_trip(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write all hospital reports as a headerless extract, and read them back as a consumer would.

    Without a header, consumers map columns by position. The round trip preserves every row and value, including
    line breaks and quotes, except that empty strings are read back as null.
    """
    lake = lake or Lake.from_session(spark)
    reports = read_feed(spark, data_dir, HOSPITAL_ADMISSIONS).withColumnsRenamed(
        LAKE_NAMES
    )
    write_extract(reports, lake, HOSPITAL_REPORTS_EXTRACT)
    return read_extract(spark, lake, HOSPITAL_REPORTS_EXTRACT, reports.schema)
