"""Personal data in made-up texts: every address, number and token here is invented."""

import hashlib
import random
import re

from parity.llm import private_data as p

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    """The forms as they are stated, without regard to speed."""
    good = {"email": lambda x: True, "ip": lambda x: all(int(n) <= 255 for n in x.split(".")),
            "card": lambda x: 16 <= len(d := re.sub("[ -]", "", x)) <= 19 and p._luhn(d), "phone": lambda x: 8 <= len(re.sub("[^0-9]", "", x)) <= 15}
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if good[kind](m[0])]


def test_base_spans_follow_the_patterns():
    rng = random.Random(1)
    texts = ["a@b.c_x@y.z", "a@b.cd@e.f", "@@a@b..c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111-1111 1111", "+1 (555) 010-9999.", "é a@b.co"]
    texts += ["".join(rng.choices("aB1234@@..-- +()_é", k=rng.randint(5, 60))) for _ in range(4000)]
    for text in texts:
        assert p.base_spans(text) == plain(text), text
    assert p.base_spans("1" * 200_000 + "@" * 200_000 + "+" * 1000) == []
    assert p._luhn("4111111111111111") and not p._luhn("4111111111111112")


def test_contexts_find_values_without_a_form(spark):
    rng = random.Random(2)
    digits = "0123456789abcdef"
    rows = [(i, f'before passkey = "{"".join(rng.choices(digits, k=40))}" after', "x") for i in range(20)]
    rows += [(100, 'the passkey = "open-sesame" and note: tomorrow', "x"), (101, None, None), (102, "", "x"), (None, "write to me@home.example.org now", "x")]
    rows += [(200 + i, f"note: ordinary{i}", "x") for i in range(9)] + [(300, "note: x" + "0a" * 20, "x"), (5, rows[5][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in p.find_private(docs).collect()}
    text = rows[20][1]
    assert [text[s.start:s.end] for s in found[100].learnt] == ["open-sesame"]
    assert found[200].learnt == [] and found[300].learnt == [] and found[101].base == []
    masked = p.mask(docs)
    assert masked.columns == docs.columns
    got = {r.doc_id: r.text for r in masked.collect()}
    assert got[100] == 'the passkey = "[context]" and note: tomorrow' and got[None] == "write to [email] now" and got[101] is None and got[201] == "note: ordinary1"
    assert masked.count() == len(rows) and p.mask(docs.where("false")).count() == 0


def test_long_values_are_masked_to_their_end(spark):
    rng = random.Random(3)
    rows = [(i, f'passkey = "{"".join(rng.choices("0123456789abcdef", k=40))}"') for i in range(20)] + [(100, f'passkey = "{"open-sesame." * 50}end" after')]
    got = {r.doc_id: r.text for r in p.mask(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100] == 'passkey = "[context]" after'


def test_every_document_gets_its_counts_and_spans(spark, tmp_path):
    rows = [(1, "ask a@b.co or c@d.org at 10.0.0.1"), (2, "card 4111 1111 1111 1111, call +1 555 010 9999"), (3, None), (4, "nothing here")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in p.document_private_data(spark, str(tmp_path)).collect()}
    assert {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in got.items()} == {1: (2, 1, 0, 0), 2: (0, 0, 1, 1), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0)}
    assert got[1].spans == "email:4:10,email:14:21,ip:25:33" and got[2].spans == "card:5:24,phone:31:46" and got[3].spans == ""
    assert got[1].base_sha256 == hashlib.sha256(got[1].spans.encode()).hexdigest()
