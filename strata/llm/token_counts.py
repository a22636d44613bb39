"""Count the tokens of whole texts without keeping any ids.

A byte-level tokenizer cuts a text before every space that follows a character
other than white space, and never merges tokens across such a cut. The count
of a text is therefore the sum over its pre-tokens, and these repeat a lot.
Each task looks them up in two tiers:

* a compact hash table of frequent pre-tokens with their counts, broadcast once.
  Such a tokenizer's vocabulary was itself made from the most frequent
  pre-tokens of a large corpus, so its whole words fill the table; neither a
  pass over the texts nor a shuffle of pre-tokens is needed to find them.
* the worker's own cache, where pre-tokens go that had to be encoded.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from strata.llm.texts import add_from_text, text_bytes

#: A text with more tokens than this doesn't fit a training sequence.
LIMIT = 512
#: The worker's cache starts anew beyond this many pre-tokens, and longer ones than this many characters never enter it.
MOST_CACHED, LONGEST_CACHED = 400_000, 64
COUNTED = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
_WHITE_THEN_SPACE, _CUT = re.compile(r"\s "), re.compile(r"(?<=\S) ")


def frequent_pretokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Tokens of each whole word in the vocabulary, by the word without the space before it."""
    words = [w for w in tokenizer.decode_batch([[k] for k in range(tokenizer.get_vocab_size())], skip_special_tokens=True)
             if w[:1] == " " and w[1:] and not w[1:].isspace() and " " not in w[1:] and "�" not in w]
    return {w[1:]: len(e) for w, e in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True)}


def _sums_over_pretokens(definition: dict) -> bool:
    """Whether the tokenizer is a byte-level one that cuts texts as this module's description says."""
    cutter = definition.get("pre_tokenizer") or {}
    return (definition["model"]["type"] == "BPE" and not definition.get("normalizer") and cutter.get("type") == "ByteLevel"
            and not cutter.get("add_prefix_space") and cutter.get("use_regex", True))


class Counter:
    """Counts tokens as the library does by default: a special token's name inside a text is that one token."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts.get("added_tokens") or []]
        self.in_parts, self.frequent = _sums_over_pretokens(parts), frequent
        self._forget()

    def _forget(self) -> None:
        self.known = dict(self.frequent)
        self.known[""] = self._encoded([" "])[0]

    def _encoded(self, texts: Iterable[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        whole = [k for k, t in enumerate(texts) if not self.in_parts or any(s in t for s in self.special)]
        counts[whole] = self._encoded(texts[k] for k in whole)
        rest = sorted(set(range(len(texts))) - set(whole))
        # No space stands before a text's first pre-token, so it is encoded by itself.
        cut = [_CUT.split(texts[k]) if _WHITE_THEN_SPACE.search(texts[k]) else texts[k].split(" ") for k in rest]
        counts[rest] = self._encoded(pretokens[0] for pretokens in cut)
        for pretokens in cut:
            del pretokens[0]
        new = list(set(chain.from_iterable(cut)).difference(self.known))
        found = dict(zip(new, self._encoded(" " + p for p in new), strict=True))
        long = {p: n for p, n in found.items() if len(p) > LONGEST_CACHED}
        self.known |= found
        counts[rest] += np.fromiter((sum(map(self.known.__getitem__, pretokens)) for pretokens in cut), np.int64, len(cut))
        for p in long:
            del self.known[p]
        if len(self.known) > MOST_CACHED + len(self.frequent):
            self._forget()
        return counts


class PieceCounter:
    """Counts the tokens of a sentencepiece model, text by text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)

    def __call__(self, texts: list[str]) -> np.ndarray:
        return np.array([len(ids) for ids in self.model.encode(texts, num_threads=1)], np.int64)


@lru_cache(maxsize=1)
def _worker_counter(number: int, shared) -> Counter | PieceCounter:
    """The counter of this worker process, which all tasks of one call of :func:`count_tokens` use in turn."""
    definition, frequent = shared.value
    return PieceCounter(definition) if isinstance(definition, bytes) else Counter(definition, frequent)


def count_tokens(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with the UTF-8 bytes and tokens of each whole text, as ``n_bytes`` and ``n_tokens``.

    ``tokenizer`` is the path of a ``.json`` definition for the tokenizers
    library or of a ``.model`` for sentencepiece. No begin, end or padding
    tokens are counted and nothing is cut off. A null text is an empty one: 0
    of both. Every row counts by itself, repeated or not. New columns replace
    kept ones of the same name.
    """
    if tokenizer.endswith(".model"):
        with open(tokenizer, "rb") as f:
            content = (f.read(), {})
    else:
        with open(tokenizer, encoding="utf-8") as f:
            definition = f.read()
        split = _sums_over_pretokens(json.loads(definition))
        content = (definition, frequent_pretokens(Tokenizer.from_str(definition)) if split else {})
    shared = docs.sparkSession.sparkContext.broadcast(content)
    number = id(shared)

    def compute(texts: pa.Array) -> list[pa.Array]:
        _, ends = text_bytes(texts)
        return [pa.array(np.diff(ends)), pa.array(_worker_counter(number, shared)(texts.to_pylist()))]

    return add_from_text(docs, COUNTED, compute, keep, text)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they are more than one training sequence takes.

    The default tokenizer is the byte-level one in the folder that
    ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, ["doc_id"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
