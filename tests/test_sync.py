import pytest

from parity.operators.sync import sync_pair
from tests.helpers import frame


@pytest.mark.parametrize("scope", [{"where": "k < 5"}, {"upper": [4]}])
def test_rows_out_of_scope_stay(spark, tmp_path, scope):
    src = frame(spark, [(k, "new", "b") for k in range(20)])
    tgt = frame(spark, [(k, "old", "b") for k in range(2, 20)] + [(-1, "extra", "b"), (40, "extra", "b")])
    stored, counts = sync_pair(src, tgt, ["k"], str(tmp_path / "t"), **scope)
    want = {(k, "new") for k in range(5)} | {(k, "old") for k in range(5, 20)} | {(40, "extra")}
    assert {(r.k, r.a) for r in stored.collect()} == want and stored.count() == len(want)
    assert (counts["n_insert"], counts["n_update"], counts["n_delete"], counts["n_residual"]) == (2, 3, 1, 0)
