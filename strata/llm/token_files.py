"""Token ids of a corpus in Arrow files of equal-length sequences.

The ids of all documents follow each other, each document closed by an end id,
and are cut into sequences of one length. A file is an Arrow IPC file whose
batches hold

* ``tokens``: fixed-size lists of ids
* ``mask``: fixed-size lists of booleans, false where the file's last sequence
  is filled up
* ``documents``: which documents begin in a sequence, and where

All batches but the last hold equally many sequences, so any sequence can be
reached at once, and a memory-mapped file gives it without copying.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.files import locate, new_file
from strata.llm.texts import by_size
from strata.sinks.scratch import Scratch

SEQUENCE, SEQUENCES_IN_BATCH = 2048, 256
END_ID = 0
#: Text bytes that are encoded at once.
ENCODE_BYTES = 1_000_000
#: New pieces that are encoded as one text.
JOINED_PIECES = 5_000
#: The ids of more pieces than this are forgotten before the next texts.
MOST_PIECES = 1_000_000
_WIDE_SPACE, _INNER_SPACE = re.compile(r"\s "), re.compile(r"(?<=\S) ")
_STARTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32())]))


class TokenFile:
    """The sequences of one local file, by number, as Arrow arrays that point into the mapped file."""

    def __init__(self, path: str):
        self._file = pa.ipc.open_file(pa.memory_map(path))
        self._in_batch = self._file.get_batch(0).num_rows if self._file.num_record_batches else 1

    def __len__(self) -> int:
        n = self._file.num_record_batches
        return (n - 1) * self._in_batch + self._file.get_batch(n - 1).num_rows if n else 0

    def __getitem__(self, k: int) -> tuple[pa.Array, pa.Array]:
        """The ids and the mask of sequence ``k``."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        batch = self._file.get_batch(k // self._in_batch)
        return tuple(batch.column(c)[k % self._in_batch].values for c in ("tokens", "mask"))


class _Numbers(dict):
    """Gives each new key the next number and notes it in ``new``."""

    def __init__(self) -> None:
        self.new: list[str | tuple[str]] = []

    def __missing__(self, key: str | tuple[str]) -> int:
        self.new.append(key)
        self[key] = number = len(self) + 1
        return number


class Encoder:
    """Encodes texts with a definition for the tokenizers library, closing each with an end id.

    A special token's name inside a text is that token, as the library has it by default.

    Byte-level tokenizers cut a text around special tokens and before every
    space that follows a character other than white space, and encode the
    pieces by themselves. For them, each different piece is encoded once and its
    ids are looked up from then on. Others get whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.type = pa.uint16() if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else pa.uint32()
        parts = json.loads(definition)
        cutter = parts.get("pre_tokenizer") or {}
        self.by_piece = (parts["model"]["type"] == "BPE" and not parts.get("normalizer") and cutter.get("type") == "ByteLevel"
                         and not cutter.get("add_prefix_space") and cutter.get("use_regex", True)
                         and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]))
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.around = re.compile("({})".format("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))))
        self.end = np.array([end_id], self.type.to_pandas_dtype())
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)  # byte-level names have one character a byte
        for name, k in self.tokenizer.get_vocab().items() if self.by_piece else ():
            self.bytes[k] = len(name)
        self._forget()

    def _forget(self) -> None:
        """Pieces by number, the ids of all, and where each piece's begin and how many it has. Piece 0 is the end id."""
        self.number = _Numbers()
        self.ids, self.begins, self.sizes = self.end, np.array([0]), np.array([1])

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        return np.fromiter(chain.from_iterable(found), self.end.dtype, sizes.sum()), sizes

    def _encode_joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, for pieces that may follow each other in a text. The bytes behind each id tell where a piece ends."""
        ids, _ = self._encode(["".join(pieces[k:k + JOINED_PIECES]) for k in range(0, len(pieces), JOINED_PIECES)])
        reached, ends = np.cumsum(self.bytes[ids]), np.cumsum([len(p.encode()) for p in pieces])
        last = np.searchsorted(reached, ends)
        if last[-1] != len(ids) - 1 or (reached[last] != ends).any():
            return self._encode(pieces)  # an id stands for other bytes than its name says
        return ids, np.diff(last, prepend=-1)

    def _learn(self) -> None:
        """Encode the new pieces. All that begin with a space and end with none are joined, the rest encoded by themselves."""
        new = [p[0] if isinstance(p, tuple) else " " + p for p in self.number.new]
        self.number.new.clear()
        joined = np.array([p[:1] == " " and not p[-1].isspace() for p in new], bool)
        sizes, begins = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        for chosen, encode in ((np.flatnonzero(joined), self._encode_joined), (np.flatnonzero(~joined), self._encode)):
            if len(chosen):
                ids, sizes[chosen] = encode([new[k] for k in chosen])
                begins[chosen] = len(self.ids) + np.cumsum(sizes[chosen]) - sizes[chosen]
                self.ids = np.append(self.ids, ids)
        self.begins, self.sizes = np.append(self.begins, begins), np.append(self.sizes, sizes)

    def _pieces(self, text: str) -> list[str | tuple[str]]:
        """The pieces of a text without the spaces before them; those that no space precedes are tuples."""
        if any(name in text for name in self.special):
            return [p for part in self.around.split(text) for p in ([(part,)] if part in self.special else self._cut(part))]
        return self._cut(text)

    def _cut(self, text: str) -> list[str | tuple[str]]:
        pieces = _INNER_SPACE.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        pieces[0] = (pieces[0],)
        return pieces

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        if not self.by_piece:
            ids, sizes = self._encode(texts)
            return np.insert(ids, np.cumsum(sizes), self.end[0]), sizes + 1
        cut = [self._pieces(t) for t in texts]
        if len(self.number) > MOST_PIECES:
            self._forget()
        which = np.fromiter(chain.from_iterable(chain(map(self.number.__getitem__, pieces), (0,)) for pieces in cut), np.int64)
        self._learn()
        size = self.sizes[which]
        ends = np.cumsum(size)
        of_text = np.diff(np.append(0, ends[np.cumsum([len(pieces) + 1 for pieces in cut]) - 1])) if cut else ends
        return self.ids[np.arange(ends[-1] if cut else 0) + np.repeat(self.begins[which] - ends + size, size)], of_text


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> Encoder:
    return Encoder(definition, end_id)


class _Writer:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, uri: str, id_type: pa.DataType, length: int):
        system, path = locate(uri)
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([("tokens", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length)), ("documents", _STARTS)])
        self.sink = system.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.ids, self.starts, self.waiting, self.written = [], deque(), 0, 0

    def add(self, doc_ids: list[int | None], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts.extend(zip(doc_ids, (self.waiting + np.cumsum(sizes) - sizes).tolist(), strict=True))
        self.ids.append(ids)
        self.waiting += len(ids)
        if self.waiting >= self.length * SEQUENCES_IN_BATCH:
            self._write()

    def _write(self, last: bool = False) -> None:
        ids, step = np.concatenate(self.ids) if self.ids else np.zeros(0, self.id_type.to_pandas_dtype()), self.length * SEQUENCES_IN_BATCH
        at = 0
        while len(ids) - at >= step or last and at < len(ids):
            part = ids[at:at + step]
            rows = -(-len(part) // self.length)
            mask = np.arange(rows * self.length) < len(part)
            part = np.append(part, np.zeros(rows * self.length - len(part), ids.dtype))
            begun = [[] for _ in range(rows)]
            while self.starts and self.starts[0][1] < at + rows * self.length:
                doc_id, place = self.starts.popleft()
                begun[(place - at) // self.length].append({"doc_id": doc_id, "at": (place - at) % self.length})
            self.file.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(part, self.id_type), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length), pa.array(begun, _STARTS)], schema=self.schema))
            at += rows * self.length
            self.written += int(mask.sum())
        self.ids, self.waiting = [ids[at:]], max(0, len(ids) - at)
        self.starts = deque((doc_id, place - at) for doc_id, place in self.starts)

    def close(self) -> None:
        self._write(last=True)
        self.file.close()
        self.sink.close()


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, length: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text) and write them in ascending order of doc_id.

    ``tokenizer`` is the path of a definition for the tokenizers library. A
    null text is an empty one: only its end id is written. Rows without doc_id
    come first; rows that repeat an id follow each other. Returns one row per
    file: its number ``part`` in the order of documents, its ``uri``, and how
    many ``ids`` it holds. Evaluate the result once, for example by
    storing it: each evaluation writes the files anew.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = _encoder(shared.value, end_id), None
        for batch in batches:
            for part in by_size(batch, ENCODE_BYTES):
                if writer is None:
                    writer = _Writer(uri := new_file(folder, ".arrow"), encoder.type, length)
                writer.add(part.column(0).to_pylist(), *encoder(part.column(1).to_pylist()))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "uri": [uri], "ids": [writer.written]})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
            .mapInArrow(write, "part int, uri string, ids long"))


def _documents(uri: str) -> Iterator[tuple[int | None, int, int, int]]:
    """doc_id, place of its first id in the file, number of ids and their CRC-32, for each document of a file."""
    system, path = locate(uri)
    with system.open_input_file(path) as source:
        file, at, doc = pa.ipc.open_file(source), 0, None
        for k in range(file.num_record_batches):
            batch = file.get_batch(k)
            length = batch.schema.field("tokens").type.list_size
            ids = batch.column("tokens").flatten().filter(batch.column("mask").flatten()).to_numpy().astype("<u4")
            starts = [(s["doc_id"], row * length + s["at"]) for row, begun in enumerate(batch.column("documents").to_pylist()) for s in begun]
            ends = [*(place for _, place in starts), len(ids)]
            if doc and ends[0]:  # goes on from the batch before
                doc = (*doc[:2], doc[2] + ends[0], zlib.crc32(ids[:ends[0]], doc[3]))
            for (doc_id, place), end in zip(starts, ends[1:], strict=True):
                if doc:
                    yield doc
                doc = (doc_id, at + place, end - place, zlib.crc32(ids[place:end]))
            at += len(ids)
        if doc:
            yield doc


def read_tokens(files: DataFrame) -> DataFrame:
    """Each document in the files that :func:`write_tokens` returned.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own,
    and ``ids_crc32`` is the CRC-32 of these as little-endian 32-bit numbers. ``file`` is where its first id is.
    The window sees one row per file.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, file string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            for uri, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                documents = _documents(uri)
                while rows := list(islice(documents, 50_000)):
                    columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                    columns[1] = pc.add(columns[1], before)
                    yield pa.RecordBatch.from_arrays([*columns, pa.array([uri] * len(rows))], names)

    before = F.sum("ids").over(Window.orderBy("part")) - F.col("ids")
    return files.select("uri", before.alias("before")).repartition(max(1, files.count()), "uri").mapInArrow(read, schema)


def token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token files of all documents, and tell from them where each document lies."""
    return documents_as_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def documents_as_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write token files of ``docs`` to a new folder in the shared folder and index them.

    The default tokenizer is the byte-level one in the folder that
    ``TOKENIZER_DIR`` names.
    """
    scratch = Scratch(docs.sparkSession, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_tokens(scratch.save(write_tokens(docs, tokenizer, f"{scratch.folder}/sequences"), "files"))
