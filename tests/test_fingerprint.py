import zlib

from parity.functions.fingerprint import crc_row, fingerprint
from tests.helpers import frame


def test_nulls_and_separators_are_told_apart(spark):
    df = frame(spark, [(1, "a", None), (2, None, "a"), (3, "a#b", "c"), (4, "a", "b#c"), (5, "", None), (6, None, None),
                       (7, "x", "y"), (8, "y", "x")])
    fp = {r["k"]: r["row_hash"] for r in fingerprint(df, ["k"]).collect()}
    assert fp[1] != fp[2]
    assert fp[3] != fp[4]
    assert fp[5] != fp[6]
    assert fp[7] != fp[8]


def test_md5_encoding_also_tells_them_apart(spark):
    df = frame(spark, [(1, "a", None), (2, None, "a"), (3, "a#b", "c"), (4, "a", "b#c")])
    fp = {r["k"]: r["row_hash"] for r in fingerprint(df, ["k"], algo="md5").collect()}
    assert len(set(fp.values())) == 4


def test_crc_matches_zlib_and_keeps_its_collisions(spark):
    df = frame(spark, [(1, "a", None), (2, None, "a"), (3, "a#b", "c"), (4, "a", "b#c"), (5, "é", "漢")])
    got = {r["k"]: r["crc"] for r in df.select("k", crc_row(df, ["a", "b"]).alias("crc")).collect()}
    assert got[1] == got[2] == zlib.crc32(b"a")
    assert got[3] == got[4] == zlib.crc32(b"a#b#c")
    assert got[5] == zlib.crc32("é#漢".encode())


def test_crc_text_forms(spark):
    df = spark.sql("""SELECT 7L AS k, DATE'1960-01-02' AS d, TIMESTAMP_NTZ'2026-03-04 05:06:07' AS t,
                      TIMESTAMP_NTZ'2026-03-04 05:06:07.5' AS f, 12.50BD AS m, true AS b, array('x', 'y') AS arr""")
    crc = df.select(crc_row(df, df.columns)).collect()[0][0]
    text = '7#1960-01-02#2026-03-04 05:06:07#2026-03-04 05:06:07.500000#12.50#1#["x","y"]'
    assert crc == zlib.crc32(text.encode())


def test_nested_values_count_in_full(spark):
    schema = "k long, tags array<string>, addr struct<s:string,t:string>"
    df = spark.createDataFrame([(1, ["a", None], ("q", None)), (2, [None, "a"], (None, "q")),
                                (3, [], None), (4, None, None)], schema)
    fp = [r["row_hash"] for r in fingerprint(df, ["k"]).collect()]
    assert len(set(fp)) == 4


def test_order_and_partitioning_do_not_matter(spark):
    rows = [(i, f"a{i}", None if i % 3 else "z") for i in range(200)]
    one = fingerprint(frame(spark, rows), ["k"])
    other = fingerprint(frame(spark, list(reversed(rows)), parts=7), ["k"])
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


def test_equal_rows_equal_hashes_across_types(spark):
    a = spark.createDataFrame([(1, 1.5, "x")], "k long, v double, s string")
    b = spark.createDataFrame([(1, 1.5, "x")], "k long, v double, s string")
    assert fingerprint(a, ["k"]).collect() == fingerprint(b, ["k"]).collect()
    zero = spark.createDataFrame([(1, 0.0), (2, -0.0)], "k long, v double")
    assert len({r["row_hash"] for r in fingerprint(zero, ["k"]).collect()}) == 1


def test_nested_values_are_hashed_exactly(spark):
    """Each pair of made-up values is equal or not by full comparison, and by hash alike."""
    from parity.operators.diff import Comparison
    from parity.operators.repair import stage

    time = "timestamp_ntz'2024-01-01 00:00:00.00000{}'"
    pairs = [(f"struct({time.format(1)} AS t)", f"struct({time.format(2)} AS t)", True), ("array(0.0D)", "array(-0.0D)", False),
             ("array(1, null)", "array(null, 1)", True), ("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)", False), ("map('a', 1)", "map('a', 2)", True),
             ("array(array(1), array(2))", "array(array(1, 2))", True)]
    for left, right, differs in pairs:
        src, tgt = (spark.range(1).selectExpr("id AS k", f"{x} AS v") for x in (left, right))
        for exact in (False, True) if "0.0D" not in left else (False,):
            cmp = Comparison(src, tgt, ["k"], exact=exact)
            assert cmp.diff.count() == differs, (left, right, exact)
        assert stage(src, Comparison(src, tgt, ["k"]).diff, ["k"]).count() == differs
