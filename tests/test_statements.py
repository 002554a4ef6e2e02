"""Every deterministic job matches its brute-force reference SQL query."""

import pytest

from roadtide.jobs import sql
from tests.comparing import assert_same_rows


def test_zip_normalization_adds_exactly_the_recoverable_rows(run, tmp_path):
    recoverable = (
        run("recovered_zip_matches")
        .filter("would_be_kept")
        .select("ogc_fid", "zip_key")
    )
    expected = (
        run("clean_reservations").select("ogc_fid", "customerzip").union(recoverable)
    )
    actual = run("clean_reservations", output_dir=str(tmp_path), respell_zips=True)
    assert_same_rows(actual.select(expected.columns), expected.toArrow())
