from parity.operators.diff import Comparison, op_counts
from parity.operators.estimate import estimate_changes, required_fraction
from tests.helpers import frame


def test_fraction_grows_as_counts_shrink():
    assert required_fraction(1_000_000, 0.05, 20, 2.5) < 0.01
    assert required_fraction(100, 0.05, 20, 2.5) > 0.3
    assert required_fraction(0, 0.05, 20, 2.5) == 0


def test_sampled_estimate_is_close(spark):
    n = 60_000
    src = frame(spark, [(k, "a", "b") for k in range(n)])
    tgt = frame(spark, [(k, "a", "b" if k % 10 else "c") for k in range(n // 4, n + 2000)])
    cmp = Comparison(src, tgt, ["k"])
    exact = op_counts(cmp.diff).collect()[0]
    est = estimate_changes(cmp, pilot=0.05, rel=0.05, absolute=20).collect()[0]
    for op in ("insert", "update", "delete"):
        assert abs(est[f"est_{op}"] - exact[f"n_{op}"]) <= max(0.05 * exact[f"n_{op}"], 20)
    assert est["est_changed"] == est["est_insert"] + est["est_update"] + est["est_delete"]
