import re
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from epilake.jobs import load_expected_sql
from epilake.models.age_clusters import (
    AGE_SHARE_COLUMNS,
    age_profile_clusters,
    cluster_profiles,
    refine_centres,
)
from epilake.models.waves import country_wave_groups, cluster_countries_by_case_curve
from epilake.schemas import CASES_DEATHS, POPULATION_BY_AGE
from epilake.sources.feeds import read_feed
from tests.support import assert_matches_sql, read_feed_rows, write_feed


def make_profile_df(spark, first_shares: list[float]):
    columns = {share: [0.1] * len(first_shares) for share in AGE_SHARE_COLUMNS} | {
        AGE_SHARE_COLUMNS[0]: first_shares
    }
    return spark.createDataFrame(
        pa.table({"place_code": [str(n) for n in range(len(first_shares))], **columns})
    )


@pytest.mark.parametrize("feeds", ["medium_dir", "awkward_dir"])
def test_places_are_assigned_to_nearest_centroid(spark, request, feeds):
    data_dir = request.getfixturevalue(feeds)
    shares = defaultdict(lambda: defaultdict(float))
    for row in read_feed_rows(data_dir, POPULATION_BY_AGE):
        key_match = re.fullmatch(
            f"PC_({'|'.join(AGE_SHARE_COLUMNS)}),([^,]+)", row["packed_key"] or ""
        )
        number = re.sub("[a-z]", "", row["y2019"] or "").strip(" ")
        if key_match and re.fullmatch(r"[0-9]{1,2}(\.[0-9]+)?", number):
            shares[key_match[2]][key_match[1]] = max(
                shares[key_match[2]][key_match[1]], float(number)
            )

    places, clusters, distances = map(
        np.array, zip(*age_profile_clusters(spark, data_dir).collect(), strict=True)
    )
    assert sorted(places) == sorted(
        place for place in shares if len(shares[place]) == 6
    )
    assert set(clusters) == {0, 1, 2, 3}
    profiles = np.array(
        [[shares[place][share] for share in AGE_SHARE_COLUMNS] for place in places]
    )
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(profiles - centroids[clusters], axis=1)
    )
    assert (
        np.mean(
            np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
            == clusters
        )
        >= 0.99
    )


@pytest.mark.parametrize("others", [[], [2.0], [0.1001, 0.1002, 50.0]])
def test_up_to_four_distinct_profiles_form_separate_clusters(spark, others):
    rows = cluster_profiles(make_profile_df(spark, [0.1] * 500 + others)).collect()
    assert len({row.cluster for row in rows}) == 1 + len(others)
    assert max(row.distance for row in rows) < 1e-9


def test_empty_clusters_are_reseeded(spark):
    distant_centroids = {cluster: [1000.0 + cluster] * 6 for cluster in range(4)}
    _, centroids = refine_centres(
        make_profile_df(spark, [1.0, 2.0, 30.0, 31.0, 60.0, 90.0]),
        distant_centroids,
        clusters=4,
    )
    assert sorted(centroid[0] for centroid in centroids.values()) == [1.5, 30.5, 60, 90]


@pytest.mark.parametrize("countries_per_block", [1000, 7])
def test_transitively_similar_countries_form_one_group(
    spark, tmp_path, countries_per_block
):
    weeks = np.arange(40)
    curves = {
        f"chain {n * 7 % 20:02}": 1000 + 900 * np.sin(weeks / 3 + n / 4)
        for n in range(20)
    }
    curves |= {
        "flat": weeks * 0 + 5,
        "flat too": weeks * 0 + 5,
        "brief": curves["chain 00"][:11],
    }
    curves |= {"huge": 2 * 10**9 + weeks % 2, "tiny": weeks % 2}
    report = {"indicator": "confirmed cases"}
    rows = [
        report
        | {
            "country": country,
            "date": date(2021, 1, 4) + timedelta(7 * week),
            "daily_count": int(count),
        }
        for country, counts in curves.items()
        for week, count in enumerate(counts)
    ]
    data_dir = write_feed(tmp_path, CASES_DEATHS, rows)
    groups_df = cluster_countries_by_case_curve(
        read_feed(spark, data_dir, CASES_DEATHS), countries_per_block
    )
    assert_matches_sql(groups_df, load_expected_sql(country_wave_groups), data_dir)
    sizes = {row.group_name: row.group_size for row in groups_df.collect()}
    assert sizes == {"chain 00": 20, "huge": 2, "flat": 1, "flat too": 1, "brief": 1}
