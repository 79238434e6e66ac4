from datetime import date

from epilake import schemas
from epilake.plans.date_dimension import extend_calendar
from tests.awkward import calendar_rows, write_empty_feeds
from tests.support import assert_same_rows, write_feed


def test_fills_reported_weeks_and_preserves_existing_rows(spark, tmp_path, lake):
    existing = [
        row | {"day_name": "as typed"}
        for row in calendar_rows(date(2020, 1, 1), date(2020, 1, 9))
    ]
    data_dir = write_empty_feeds(tmp_path)
    write_feed(tmp_path, schemas.DIM_DATE, existing)
    write_feed(
        tmp_path,
        schemas.CASES_DEATHS,
        [{"date": date(2020, 1, 2)}, {"date": date(2020, 1, 2)}, {}],
    )
    write_feed(
        tmp_path,
        schemas.TESTING,
        [{"year_week": label} for label in ("2020-W53", "2021-W53", "soon", None)],
    )

    added = calendar_rows(date(2019, 12, 30), date(2019, 12, 31)) + calendar_rows(
        date(2020, 12, 28), date(2021, 1, 3)
    )
    expected = [(*row.values(), False) for row in existing] + [
        (*row.values(), True) for row in added
    ]
    assert_same_rows(extend_calendar(spark, data_dir, lake), expected)
