"""Token ids as Arrow files of equal-length sequences.

Documents in order of their ids are tokenised, closed with an end id and cut
into sequences of ``LENGTH`` ids.  A file holds them as fixed-size lists beside
a mask that is false for the padding at its end, in batches of ``BATCH`` rows,
so a memory-mapped file gives any sequence without copying or decoding.  A
second file lists where each document lies.

Each task writes files of its own under a new name and reports them; only
reported files count, so a task that ran twice does no harm.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline import paths
from scrubline.llm.columns import save, table

VOCABULARY = "word_bpe_49k.json"
LENGTH = 2048
BATCH = 256
END = 2
CACHED_WORDS = 500_000
PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder's URI or absolute path."""
    parsed = urlparse(uri)
    return (fs.LocalFileSystem(), parsed.path) if parsed.scheme in ("", "file") else fs.FileSystem.from_uri(uri)


# Sentence marks that a word may end with, and letters (Latin) before them.
MARKS = frozenset(".,;:!?")
LETTERS = frozenset(c for c in map(chr, range(0x2B0)) if c.isalpha() and c != "\u0130")
# Stands between words that are encoded together.
SEPARATOR = "7"


class Encoder:
    """Tokenises word by word and keeps the ids of words it has met.

    For vocabularies that ignore case and white space, in which a run of
    letters, a mark behind it and every digit are tokens of their own.  Words
    are therefore looked up without the mark and in lower case (ASCII only;
    other letters can change their length), and new ones are encoded together,
    with a digit between them that none of them contains.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        [self.separator] = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.words: dict[str, bytes] = {}
        self.plain: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
                self.plain.clear()
            self._learn([w for w in set(words) if w not in self.words])
            return b"".join(map(self.words.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        parts, new = [], set()
        for w in words:
            core, mark = (w[:-1], w[-1]) if w[-1:] in MARKS and w[-2:-1] in LETTERS else (w, "")
            core = core.lower() if core.isascii() else core
            new.update(x for x in (core, mark) if x not in self.plain)
            parts.append((core, mark))
        self._encode_new(new)
        self.words.update((w, self.plain[core] + self.plain[mark]) for w, (core, mark) in zip(words, parts, strict=True))

    def _encode_new(self, words: set[str]) -> None:
        alone = [w for w in words if SEPARATOR in w]
        for w, found in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False), strict=True):
            self.plain[w] = np.array(found.ids, self.kind).tobytes()
        if together := [w for w in words if SEPARATOR not in w]:
            [found] = self.tokenizer.encode_batch_fast([f" {SEPARATOR} ".join(together)], add_special_tokens=False)
            ids = np.array(found.ids, self.kind)
            ends = [*np.flatnonzero(ids == self.separator).tolist(), len(ids)]
            starts = [0, *(e + 1 for e in ends[:-1])]
            size, body = ids.itemsize, ids.tobytes()
            self.plain.update((w, body[a * size : b * size]) for w, a, b in zip(together, starts, ends, strict=True))


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def sequence_batch(ids: np.ndarray, length: int) -> pa.RecordBatch:
    """Rows of ``length`` ids and their mask; the last row is padded."""
    rows = -(-len(ids) // length)
    values = np.zeros(rows * length, ids.dtype)
    values[: len(ids)] = ids
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (values, np.arange(rows * length) < len(ids))]
    return pa.RecordBatch.from_arrays(lists, ["ids", "mask"])


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all documents under ``folder``; one row per file: ``path, base, n_tokens``.

    ``base`` counts the ids of all files before.  Rows with a NULL id come
    first; rows that share an id follow each other by text.  NULL and empty
    texts are a single end id.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        end = np.array([END], coder.kind).tobytes()
        system, root = store(folder)
        part = TaskContext.get().partitionId()
        path = f"{root}/part-{part:06d}-{uuid.uuid4().hex}"
        block = length * BATCH
        total, waiting, size = 0, [], 0
        files = None
        for batch in batches:
            if files is None:
                system.create_dir(root, recursive=True)
                out, places = system.open_output_stream(path + ".arrow"), system.open_output_stream(path + ".places.arrow")
                files = pa.ipc.new_file(out, sequence_batch(np.zeros(0, coder.kind), length).schema), pa.ipc.new_file(places, PLACES)
            rows = []
            for i, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.frombuffer(coder.encode(body.as_py() or "") + end, coder.kind)
                rows.append((i, total, len(ids)))
                total += len(ids)
                waiting.append(ids)
                size += len(ids)
                if size >= block:
                    joined = np.concatenate(waiting)
                    for at in range(0, size - size % block, block):
                        files[0].write_batch(sequence_batch(joined[at : at + block], length))
                    waiting, size = [joined[size - size % block :]], size % block
            files[1].write_batch(pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], schema=PLACES))
        if files is not None:
            if size:
                files[0].write_batch(sequence_batch(np.concatenate(waiting), length))
            for f in (*files, out, places):
                f.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_tokens": [total]})

    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = save(ordered.mapInArrow(write, "part long, path string, n_tokens long"), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"), "n_tokens")


class TokenFile:
    """Random access to one file, memory-mapped where it is local."""

    def __init__(self, folder: str, path: str) -> None:
        system, _ = store(folder)
        opened = pa.memory_map if isinstance(system, fs.LocalFileSystem) else system.open_input_file
        self.sequences = pa.ipc.open_file(opened(path + ".arrow"))
        self.places = pa.ipc.open_file(opened(path + ".places.arrow"))
        self.block = self.sequences.schema.field("ids").type.list_size * BATCH
        self.held: tuple[int, np.ndarray] = (-1, np.zeros(0))

    def ids(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from ``start`` on; without a copy inside one batch."""
        parts = []
        while n > 0:
            b = start // self.block
            if self.held[0] != b:
                self.held = b, self.sequences.get_batch(b).column("ids").flatten().to_numpy()
            part = self.held[1][start % self.block :][:n]
            parts.append(part)
            start, n = start + len(part), n - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read from the files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["path"])
                for b in range(file.places.num_record_batches):
                    doc, start, n = (x.to_pylist() for x in file.places.get_batch(b).columns)
                    crc = [zlib.crc32(file.ids(s, k).astype("<u4").tobytes()) for s, k in zip(start, n, strict=True)]
                    columns = [pa.array(x, pa.int64()) for x in (doc, [s + row["base"] for s in start], n, crc)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    folder = paths.new_workspace(spark, "token-files")
    files = write_token_files(table(spark, data_dir, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_documents(save(files, "token-bases"), folder)
