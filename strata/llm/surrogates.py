"""Replace personal data in texts by made-up data of the same kind and form.

A secret key decides the replacement, so the same person, number or address
gets the same one in every document and every run. Digits are replaced by a
keyed permutation of all numbers of that length: two different numbers never
become the same. Names and mail addresses are spelled from keyed syllables; a
pass over all texts finds those that would come out equal and spells them anew.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from ipaddress import IPv6Address
from itertools import count
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.texts import add_from_text
from strata.sinks.scratch import Scratch

#: Titles by the gender they tell; with others the gender stays open.
TITLES = {"f": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "Госпожа"),
          "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"), "": ("Dr", "Prof")}
SYLLABLES = {"latin": "ba be bi bo da de di do fa ga ka ke ki ko la le li lo ma me mi mo na ne ni no pa ra re ri ro sa se ta te ti to va ve vi".split(),
             "cyrillic": "ба бе бо ва ве ви да де ди до ка ке ки ко ла ле ли ло ма ме ми мо на не ни но па ра ре ри ро са се та те ти то".split()}
#: Endings that make a given name sound like one of a gender.
ENDINGS = {("latin", "f"): ("na", "la", "ia"), ("latin", "m"): ("ron", "len", "mir"), ("latin", ""): ("ne", "re", "lis"),
           ("cyrillic", "f"): ("на", "ла", "ия"), ("cyrillic", "m"): ("рон", "лен", "мир"), ("cyrillic", ""): ("не", "ре", "лис")}
#: Syllables of a surrogate by kind; each time that it has to be spelled anew it gets one more.
LENGTHS = {"email": 7, "surname": 5, "given": 5}
_NAME = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][^\W\d_]+(?:-[^\W\d_]+)?"
_HEX = "[0-9A-Fa-f]{1,4}"
FOUND = re.compile(rf"""
    (?<![\w.+-])(?P<email>[\w.+-]{{1,200}}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{{2,}})
  | (?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){{3}}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)
  | (?<![\w:.])(?P<ipv6>(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f:]*\d)(?:{_HEX}(?::{_HEX}){{0,5}})?::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\w]|:[\w:]|\.\d)
  | (?<![\w])(?P<iban>[A-Z]{{2}}\d\d(?:[A-Z0-9]{{11,30}}|[ ][A-Z0-9]{{4}}(?:[ ](?=[A-Z]*\d)[A-Z0-9]{{4}}){{1,6}}(?:[ ](?=[A-Z]*\d)[A-Z0-9]{{1,3}})?))(?![\w])
  | (?<![\w+-])(?P<ssn>\d{{3}}(?:-\d\d-|[ ]\d\d[ ])\d{{4}})(?![\w]|-\d)
  | (?<![\w+])(?P<card>\d(?:[ -]?\d){{12,18}})(?![\w])
  | (?<![\w+])(?P<phone>(?:\+\d{{1,3}}[ .-]?)?\(?\d{{2,4}}\)?[ .-]\d{{3,4}}[ .-]?\d{{3,4}}
      |\+\d{{1,3}}[ .-]?(?:\(0\)[ ]?)?\d{{1,4}}(?:[ .-]?\d{{2,4}}){{2,5}}|0\d(?:[ .-]\d\d){{4}}|\+\d{{8,14}})(?![\w])
  | \b(?P<title>{"|".join(t for ts in TITLES.values() for t in ts)})\b\.?[ ](?P<name>{_NAME}(?:[ ]{_NAME})?)
""", re.X)
#: No match without one of these.
_HINT = re.compile(rf"@|\d[\d. )-]{{5}}|:[0-9A-Fa-f]{{0,4}}:|\b(?:{'|'.join(t for ts in TITLES.values() for t in ts)})\b")
_CAPITALIZED = re.compile(_NAME)
REPLACED = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("entities", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("past", T.LongType()), T.StructField("surrogate", T.StringType())]))),
])
_ENTITIES = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("past", pa.int64()), ("surrogate", pa.string())]))


class Surrogates:
    """Surrogates under one key. ``again`` tells how often an entity's has to be spelled anew, where that isn't 0."""

    def __init__(self, key: bytes, again: dict[tuple[str, str], int] | None = None):
        self.key, self.again = key, again or {}
        self.of = lru_cache(maxsize=200_000)(self._of)

    def _number(self, *parts: object) -> int:
        return int.from_bytes(hmac.digest(self.key, "\0".join(map(str, parts)).encode(), hashlib.sha256), "big")

    def permuted(self, value: int, size: int, keep: Callable[[int], object] = lambda n: None) -> int:
        """Another number below ``size`` for which ``keep`` tells the same; no two values share one.

        A Feistel network over two halves permutes a range at least as large;
        it is applied until it leads back into what is allowed.
        """
        half, kept = max(2, isqrt(size - 1) + 1), keep(value)
        while True:
            a, b = divmod(value, half)
            for turn in range(6):
                a, b = b, (a + self._number("turn", size, turn, b)) % half
            value = a * half + b
            if value < size and keep(value) == kept:
                return value

    def digits(self, text: str, first: int = 0, keep: Callable[[int], object] = lambda n: None) -> str:
        """``text`` with its digits, but the ``first`` ones, replaced, and all else as it was."""
        old = [c for c in text if c.isdecimal()]
        n = len(old) - first
        new = iter("".join(old[:first]) + str(self.permuted(int("".join(old[first:])), 10**n, keep)).zfill(n))
        return "".join(next(new) if c.isdecimal() else c for c in text)

    def _of(self, kind: str, entity: str) -> str:
        """The surrogate of one entity in its plain form."""
        script, turn = ("cyrillic" if re.search("[Ѐ-ӿ]", entity) else "latin"), self.again.get((kind, entity), 0)
        n, word = self._number(kind, entity, turn), []
        for _ in range(LENGTHS[kind.split(":")[0]] + turn):
            n, k = divmod(n, len(SYLLABLES[script]))
            word.append(SYLLABLES[script][k])
        if kind.startswith("given"):
            word.append(ENDINGS[script, kind[6:]][n % 3])
        return "".join(word) + ("@mail.example" if kind == "email" else "")

    def replaced(self, kind: str, text: str) -> str:
        """The surrogate of a number or address."""
        if kind == "email":
            return self.of(kind, text.lower())
        if kind == "ip":
            value = int.from_bytes(bytes(map(int, text.split("."))), "big")
            return ".".join(map(str, self.permuted(value, 1 << 32).to_bytes(4, "big")))
        if kind == "ipv6":
            return str(IPv6Address(self.permuted(int(IPv6Address(text)), 1 << 128)))
        if kind == "phone":
            return self.digits(text, len(code[1]) if (code := re.match(r"\+(\d{1,3})\D", text)) else 0)
        return self.digits(text, keep={"card": luhn, "ssn": issued, "iban": lambda n: checks_out(text, n)}[kind])

    def named(self, text: str, entities: list[tuple[str, str]]) -> str:
        new = [self.of(*e) for e in entities]
        return " ".join(n.upper() if w.isupper() else n.capitalize() for w, n in zip(text.split(" "), new, strict=True))

    def find(self, text: str) -> Iterator[tuple[str, int, int, str, list[tuple[str, str]]]]:
        """Kind, start, end and surrogate of all personal data in order, and the entities in it that are spelled."""
        if not _HINT.search(text):
            return
        found = [m for m in FOUND.finditer(text) if m.lastgroup != "ipv6" or is_ipv6(m["ipv6"])]
        people = known_names(found)
        at = 0
        for m in [*found, None]:
            kind = m and ("name" if m["name"] else m.lastgroup)
            start = m.start(kind) if m else len(text)
            if people:
                yield from self._mentions(text, at, start, people)
            if not m:
                return
            old, at = m[kind], m.end(kind)
            if kind == "name":
                *given, last = old.lower().split(" ")
                gender = gender_of(m["title"])
                spelled = [(f"given:{gender}", w) if gender else people[w] for w in given] + [people[last]]
                yield kind, start, at, self.named(old, spelled), spelled
            else:
                yield kind, start, at, self.replaced(kind, old), [(kind, old.lower())] if kind == "email" else []

    def _mentions(self, text: str, start: int, past: int, people: dict[str, tuple[str, str]]) -> Iterator[tuple[str, int, int, str, list[tuple[str, str]]]]:
        """Names of ``people`` that stand without a title, also with a genitive s or as part of a compound."""
        for m in _CAPITALIZED.finditer(text, start, past):
            if m.start() and (text[m.start() - 1].isalnum() or text[m.start() - 1] == "_"):
                continue
            at = m.start()
            for word in [m[0]] if m[0].lower() in people else m[0].split("-"):
                name = word if word.lower() in people else word[:-1] if word[-1:] in ("s", "S") else ""
                if name.lower() in people and name[0].isupper():
                    entity = people[name.lower()]
                    yield "name", at, at + len(name), self.named(name, [entity]), [entity]
                at += len(word) + 1


def gender_of(title: str) -> str:
    return next(g for g, titles in TITLES.items() if title in titles)


def known_names(found: list[re.Match]) -> dict[str, tuple[str, str]]:
    """For each word of the names after titles the entity that it stands for in this text. Full names decide before single ones."""
    names = [(m["name"].lower().split(" "), gender_of(m["title"])) for m in found if m["name"]]
    people = {}
    for words, gender in sorted(names, key=lambda n: (-len(n[0]), not n[1])):
        for w in words[:-1]:
            people.setdefault(w, (f"given:{gender}", w))
        people.setdefault(words[-1], ("surname", words[-1]))
    return people


def is_ipv6(text: str) -> bool:
    try:
        return bool(IPv6Address(text))
    except ValueError:
        return False


def issued(number: int) -> bool:
    """Whether a US social security number is one that can be given out."""
    area, rest = divmod(number, 10**6)
    return 0 < area < 900 and area != 666 and rest >= 10**4 and rest % 10**4 > 0


def checks_out(iban: str, number: int) -> bool:
    """Whether the check digits are right once the digits of ``iban`` are those of ``number``."""
    plain = iban.replace(" ", "")
    digits = iter(str(number).zfill(sum(c.isdecimal() for c in plain)))
    new = "".join(next(digits) if c.isdecimal() else c for c in plain)
    return int("".join(str(int(c, 36)) for c in new[4:] + new[:4])) % 97 == 1


def luhn(number: int) -> bool:
    """Whether a card number's check digit is right."""
    return sum(sum(divmod(2 * int(c), 10)) if k % 2 else int(c) for k, c in enumerate(reversed(str(number)))) % 10 == 0


def _respelled(docs: DataFrame, key: bytes, text: str, scratch: Scratch) -> DataFrame | None:
    """For each text, by its ``md5``, how often entities in it are spelled ``again`` until no two in the corpus share a spelling.

    Of those that share one the first keeps it, and the others get longer ones,
    so that there are enough for any number. None if all differ at once.
    """
    field = T.StructType([T.StructField("spelled", T.ArrayType(T.ArrayType(T.StringType())))])

    def entities(texts: pa.Array) -> list[pa.Array]:
        mine = Surrogates(key)
        return [pa.array([[list(e) for e in sorted({e for *_, spelled in mine.find(t.as_py()) for e in spelled})] for t in texts], pa.list_(pa.list_(pa.string())))]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names = list(zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
            mine = Surrogates(key, dict(zip(names, b.column(2).to_pylist(), strict=True)))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array([mine.of(*e) for e in names], pa.string())], ["kind", "entity", "turn", "new"])

    found = add_from_text(docs.select(F.col(f"`{text}`").alias("text"), F.md5(F.col(f"`{text}`")).alias("md5")), field, entities, ["md5"]).select("md5", F.explode("spelled").alias("e"))
    found = scratch.save(found.select("md5", F.col("e")[0].alias("kind"), F.col("e")[1].alias("entity")), "entities")
    late, turns = found.select("kind", "entity").distinct(), []
    for turn in count():
        new = scratch.save(late.select("kind", "entity", F.lit(turn).alias("turn")).mapInArrow(spell, "kind string, entity string, turn int, new string"), f"spelled_{turn}")
        first = new.groupBy("new").agg(F.min(F.struct("kind", "entity")).alias("first"))
        if turns:
            taken = reduce(DataFrame.unionByName, turns).select("new").distinct()
            first = first.join(taken.withColumn("taken", F.lit(True)), "new", "left").withColumn("first", F.when(F.col("taken").isNull(), F.col("first")))
        late = new.join(first, "new").where("first is null or struct(kind, entity) <> first")
        turns.append(new)
        if late.isEmpty():
            break
    if len(turns) == 1:
        return None
    again = reduce(DataFrame.unionByName, turns[1:]).groupBy("kind", "entity").agg(F.max("turn").cast("string").alias("turn"))
    return found.join(again, ["kind", "entity"]).groupBy("md5").agg(F.to_json(F.collect_set(F.array("kind", "entity", "turn"))).alias("again"))


def replace_personal_data(docs: DataFrame, key: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with each ``text`` after replacement, and the ``entities`` that were in it.

    Found are mail and IP addresses, card, phone, bank account (IBAN) and US
    social security numbers, and names after a title with all other mentions of
    them in the same text. Numbers keep their punctuation, phone numbers their
    country code, and card numbers and IBANs stay right or wrong by their check
    digits. Names keep
    gender, script and capitals. Places are those in the old text, in
    characters. A null text gives an empty one. New columns replace kept ones
    of the same name.
    """
    respelled = _respelled(docs, key, text, Scratch(docs.sparkSession, "surrogates"))
    old = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    # a first line tells which entities of the text are spelled anew
    if respelled is None:
        docs = docs.withColumn("_lines_", F.concat(F.lit("[]\n"), old))
    else:
        docs = (docs.withColumn("_md5_", F.md5(F.col(f"`{text}`"))).join(respelled.select(F.col("md5").alias("_md5_"), F.col("again").alias("_again_")), "_md5_", "left")
                .withColumn("_lines_", F.concat(F.coalesce("_again_", F.lit("[]")), F.lit("\n"), old)))

    def replace(texts: pa.Array) -> list[pa.Array]:
        common, new, entities = Surrogates(key), [], []
        for lines in texts.to_pylist():
            again, old = lines.split("\n", 1)
            mine = common if again == "[]" else Surrogates(key, {(kind, entity): int(turn) for kind, entity, turn in json.loads(again)})
            found, parts, at = [], [], 0
            for kind, start, past, surrogate, _ in mine.find(old):
                parts += [old[at:start], surrogate]
                at = past
                found.append({"kind": kind, "start": start, "past": past, "surrogate": surrogate})
            new.append("".join([*parts, old[at:]]))
            entities.append(found)
        return [pa.array(new, pa.string()), pa.array(entities, _ENTITIES)]

    return add_from_text(docs, REPLACED, replace, keep, "_lines_")


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their personal data replaced.

    The key is the setting ``spark.strata.surrogateKey``. Without it each run
    makes up a key of its own, and its surrogates can't be linked to others'.
    """
    key = spark.conf.get("spark.strata.surrogateKey", None)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return replace_personal_data(docs, key.encode() if key else os.urandom(32), ["doc_id"])
