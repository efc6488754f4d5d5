import pytest

from layerkit.plans import feed, growth
from tests.support import duck


@pytest.mark.parametrize("folder, log_size, share", [("odd", 14, 0.0), ("sf0.01", 14, 0.0), ("sf0.01", 10, 0.15)])
def test_estimates_lie_near_the_exact_counts(spark, data_root, folder, log_size, share):
    d = f"{data_root}/{folder}"
    exact = {r[:2]: r[2:] for r in duck(d).execute(growth.EXACT_GAINS_AND_LOSSES_SQL).fetchall()}
    sketches = growth.load_sketches(feed.raw(spark, d), log_size)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in growth.gained_and_lost(sketches, feed.load_runs(spark, d), log_size).collect()}
    assert got.keys() == exact.keys() and got
    for months, counts in exact.items():
        together = counts[0] + counts[2]
        assert all(abs(x - y) <= share * together for x, y in zip(got[months], counts)), (months, got[months], counts)


def test_one_month_has_no_pairs(spark, data_root):
    runs = feed.load_runs(spark, f"{data_root}/odd")
    assert growth.gained_and_lost(growth.load_sketches(feed.raw(spark, f"{data_root}/odd")), runs.limit(1)).count() == 0
