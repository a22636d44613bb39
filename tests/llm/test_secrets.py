import hashlib
import random
import re

from strata.llm import secrets as s
from strata.sinks.scratch import Scratch

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def by_hand(text):
    text, found = text or "", []
    for k, (kind, pattern, group, least) in enumerate([("assign", ASSIGN, 2, 8), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32)]):
        found += [(m.start(), k, kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def texts():
    """Made-up credentials among odd characters, some cut short or run together."""
    rnd = random.Random(6)
    parts = ["token", "SECRET", "api_key", "ApiKey", "password", '"', "'", " ", ":", "=", "= ", "abcdefgh1", "abc", "AKIA", "AKIAABCDEFGH1234", "QQQQ",
             "é", "😀", "\n", "0123456789abcdef" * 2, "deadbeef", ".", "-", "xyz"]
    return ["".join(rnd.choices(parts, k=rnd.randint(1, 30))) for _ in range(400)] + [
        None, "", "secret=token:abcdefghij", "token=" + "a" * 100_000, "0a" * 16, " token = 12345678 ", "passwd:12345678,passwd:87654321",
        "".join(f"{i % 7 * 'é'}{i:032x}{'0' * (i % 3)};AKIA{i:012d}," for i in range(1000))]  # several groups of matches


def test_places_agree_with_python_and_texts_are_scanned_once(spark):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    rows += [(i + 1000, t, "x") for i, t, _ in rows[::3]] + [(3, "another version, token=abcdefgh", "y"), (None, "token=abcdefgh", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    ledger = f"{Scratch(spark, 'test').folder}/ledger"
    first = s.find_secrets(docs.where("doc_id < 200"), ledger, ["doc_id"], s.RULES[:2])
    n = spark.read.parquet(ledger).count()
    assert n == len({t or "" for i, t, _ in rows if i is not None and i < 200})
    assert first.count() == sum(i is not None and i < 200 for i, _, _ in rows)

    got = s.find_secrets(docs.withColumn("t", docs.text), ledger, ["doc_id", "t", "spans"]).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [tuple(x) for x in r.spans] == by_hand(r.t), r.t
    after = spark.read.parquet(ledger)
    assert after.where("array_contains(rules, 'assign@1')").count() == len({t or "" for _, t, _ in rows})  # none twice
    s.find_secrets(docs, ledger, ["doc_id"])
    assert spark.read.parquet(ledger).count() == after.count()
    newer = s.find_secrets(docs, ledger, ["doc_id"], (s.HEX._replace(version=2),))
    assert {x.kind for r in newer.collect() for x in r.spans} == {"hex"}


def test_report_of_a_first_run(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in s.secret_scan(spark, str(tmp_path)).collect()}
    for i, t in enumerate(texts()):
        found = by_hand(t)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        assert [got[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(f[0] == k for f in found) for k in ("assign", "access", "hex")]
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and got[i].spans == listed
