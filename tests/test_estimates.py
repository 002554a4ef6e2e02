"""Check that estimates meet their error bounds on data too large for a sketch to store exactly."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from roadtide.operators import sketches
from roadtide.runtime import materialize

STAY_COUNT = 1_200_000


@pytest.fixture(scope="module")
def stays(spark):
    """Generate skewed stays: a third at one facility, some frequent trips and many one-offs."""
    skewed_zip_expr = "int(1 / (rand(1) + 0.001))"
    return materialize(
        spark.range(STAY_COUNT).selectExpr(
            "if(id % 3 = 0, 'hot_one', string(id % 40)) AS facilityid",
            f"string(if(id % 7 = 0, {skewed_zip_expr}, int(rand(2) * 1000000))) AS customerzip",
            "make_date(2020, int(rand(3) * 3) + 1, 1) AS start_month",
            "if(id % 5 = 0, NULL, 'CAMPING') AS inventorytype",
            "if(id % 11 = 0, NULL, int(pow(rand(4), 3) * 5000) - 20) AS lead_days",
        )
    )


@pytest.fixture(scope="module")
def exact(stays):
    return stays.toArrow().to_pandas(strings_to_categorical=True, date_as_object=False)


def test_distinct_counts_per_month_and_overall(stays, exact):
    buckets = {f"{month:%Y-%m}": rows for month, rows in exact.groupby("start_month")}
    buckets["all"] = exact
    actual = sketches.unique_trips(stays).collect()
    assert sorted(row.bucket for row in actual) == sorted(buckets)
    for bucket, reservations, *estimates in actual:
        rows = buckets[bucket][["customerzip", "facilityid"]]
        assert reservations == len(rows)
        assert estimates == pytest.approx(
            [*rows.nunique(), len(rows.drop_duplicates())], rel=0.05
        )


def test_cumulative_distinct_origins_count_repeated_zip_once(stays, exact):
    sketches_df = materialize(sketches.origin_sketches(stays))
    assert sketches_df.agg(F.max(length("zips"))).first()[0] < 17_000
    stays_by_facility = dict(list(exact.groupby("facilityid", observed=True)))
    actual = sketches.estimate_distinct_origins(sketches_df).collect()
    assert len(actual) == 3 * len(stays_by_facility)
    for row in actual:
        rows = stays_by_facility[row.facilityid]
        month = np.datetime64(row.start_month)
        monthly = rows[rows.start_month == month]
        cumulative = rows[rows.start_month <= month]
        assert row.approx_zips == pytest.approx(monthly.customerzip.nunique(), rel=0.05)
        assert row.approx_zips_to_date == pytest.approx(
            cumulative.customerzip.nunique(), rel=0.05
        )


def test_quantiles_are_within_rank_error(stays, exact):
    actual = sketches.lead_quantiles(stays).collect()
    assert len(actual) == 6
    for inventory_type, month, count, *quantiles in actual:
        type_mask = exact.inventorytype.isna() == (inventory_type == "")
        days = exact.lead_days[
            type_mask & (exact.start_month == np.datetime64(month))
        ].dropna()
        assert count == len(days)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert (
                (days < value).mean() - 0.005
                <= probability
                <= (days <= value).mean() + 0.005
            )


def test_frequent_trips_include_all_heavy_hitters_and_exclude_rare_trips(stays, exact):
    counts = exact.groupby(["customerzip", "facilityid"], observed=True).size()
    actual = {
        (zip_code, facility_id): count
        for zip_code, facility_id, count in sketches.frequent_trips(stays).collect()
    }
    required, allowed = (
        counts[counts >= support * STAY_COUNT] for support in (0.0002, 0.0001)
    )
    assert len(required) > 20 and set(required.index) <= actual.keys() <= set(
        allowed.index
    )
    assert all(
        abs(count - allowed[trip]) <= 0.0001 * STAY_COUNT
        for trip, count in actual.items()
    )
