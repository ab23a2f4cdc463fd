"""Every job against the SQL that states its result, on the smallest tables and the odd ones."""

import pytest

from tidepool.plans import  app
from tidepool.testing.compare import diff

from tests.conftest import data_dir


def test_approximate_distinct_users_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = {(r.os, r.nu): r.users for r in app.os_distinct_users(spark, folder).collect()}
    approx = {(r.os, r.nu): r.users for r in app.os_distinct_users_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * max(n, 1)
