import gzip
import hashlib
import io

import pytest

from strata.llm import warc as w
from strata.sinks.scratch import Scratch


def test_round_trip(spark):
    big, other = "<p>é</p>" * 500, "x" * 1_500_000
    rows = [(1, "http://a/é b\r\nX: y", big), (5, None, big), (3, "u", big), (7, "u", "small"), (8, "u", "small"), (9, "u", None),
            (10, "u", ""), (None, "u", big), (None, "u", other), (11, "u", "a\r\n\r\nb"), (5, "again", big), (12, "u", "y" * 999), (13, "u", "y" * 999)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, stored int").repartition(3)
    scratch = Scratch(spark, "test")
    files = scratch.save(w.write_archives(pages, f"{scratch.folder}/w"), "files")
    got = w.read_archives(files).collect()
    digest = lambda h: hashlib.sha1((h or "").encode()).hexdigest()
    want = [(i, len((h or "").encode()), digest(h), "revisit" if h == big and i != 5 else "response", 5 if h == big and i != 5 else None) for i, _, h in rows]
    assert sorted((tuple(r[:5]) for r in got), key=lambda r: tuple(map(str, r))) == sorted(want, key=lambda r: tuple(map(str, r)))
    assert all(r.intact for r in got)
    r = next(r for r in got if r.page_id == 11)
    with open(r.file.removeprefix("file:"), "rb") as f:
        f.seek(r.offset)  # a record can be read from its place on
        assert next(w.read_records(f)).payload_bytes == 6
    assert w.read_archives(scratch.save(w.write_archives(pages.limit(0), f"{scratch.folder}/e"), "none")).count() == 0


def test_damage_is_noticed():
    good = w.record(1, "u", b"hello", hashlib.sha1(b"hello").hexdigest(), None, "2024-01-01T00:00:00Z")
    plain = gzip.decompress(good)
    for damaged in (plain.replace(b"hello", b"jello"), plain[:-4], plain.replace(b"hello", b"hell"), plain + b"x"):  # corrupted on purpose
        assert [r.intact for r in w.read_records(io.BytesIO(gzip.compress(damaged) + good))] == [False, True]
    with pytest.raises(EOFError):
        list(w.read_records(io.BytesIO(good + good[:-30])))
