"""Token files: one zstandard frame for each document and a seek table at the end.

A file is a valid zstandard stream of little-endian 32-bit token ids.  After the
documents comes a skippable frame with their ids (64-bit, -1 for a missing one),
then the seek table of the zstandard seekable format: the compressed and plain
size and a checksum of every frame.  A reader fetches the table from the file's
end and decompresses only the documents it wants.
"""

from __future__ import annotations

import os
import re
import string
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from somnia.llm.tables import read_corpus, running_offsets, whole_text
from somnia.session import materialize, scratch_path

_IDS_MAGIC, _TABLE_MAGIC, _FOOTER_MAGIC, _HAS_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])

#: Words whose tokens a Python process remembers at once.
REMEMBERED = 300_000


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Letters(dict):
    """What the tokenizer's own steps before its model make of single letters, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        letter, steps = chr(code), self.tokenizer
        letter = steps.normalizer.normalize_str(letter) if steps.normalizer else letter
        self[code] = "".join(piece for piece, _ in steps.pre_tokenizer.pre_tokenize_str(letter)) if steps.pre_tokenizer else letter
        return self[code]


class WordEncoder(dict):
    """Token ids of words as bytes, each word encoded once.

    Right for tokenizers that drop white space and keep runs of letters in one
    piece.  Whether a tokenizer does is tried on a sample; for others, texts are
    encoded whole.
    """

    _LETTERS = "([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)"  # those that stay single letters in lower case
    _WORD = re.compile(_LETTERS + r"([!-&(-/:-@\[-`{-~]+)?")  # and any ASCII marks but the apostrophe
    _CONTROL = re.compile("[\x1c-\x1f]")  # white space to Python, but not to the tokenizer
    _SAMPLE = "It's Été, (co-op)  42nd\n\tdon't Straße... a a"

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _Letters(self.tokenizer)
        self.lowers = all(self.letters[ord(c)] == c.lower() for c in string.ascii_letters)
        self.tokenize = self.tokenizer.model.tokenize
        self.by_word = True
        self.by_word = self.text(self._SAMPLE) == self.whole(self._SAMPLE)

    def whole(self, text: str) -> bytes:
        return _pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        parts = self._WORD.fullmatch(word)
        stem = parts and (parts[1] if parts[2] or not self.lowers or not word.isascii() else word.lower())
        if parts and stem != word:
            new = stem not in self
            ids = self[stem] + self[parts[2]] if parts[2] else self[stem]
            if new:  # most words are rare, and one form of them is enough to remember
                return ids
        elif parts:
            ids = _pack([token.id for token in self.tokenize(word if self.lowers and word.isascii() else word.translate(self.letters))])
        else:
            ids = self.whole(word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if not self.by_word or self._CONTROL.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[str, WordEncoder] = {}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_file(path: str, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (doc_id, token bytes) pairs to one file; returns the numbers of documents and tokens."""
    store, name = _open(path)
    store.create_dir(os.path.dirname(name), recursive=True)
    packer, entries, ids, tokens = zstandard.ZstdCompressor(level=1), [], [], 0
    with store.open_output_stream(name, compression=None) as out:
        for doc_id, plain in documents:
            frame = packer.compress(plain)
            out.write(frame)
            entries.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
            ids.append(-1 if doc_id is None else doc_id)
            tokens += len(plain) // 4
        named = np.array(ids, dtype="<i8").tobytes()
        out.write(struct.pack("<II", _IDS_MAGIC, len(named)) + named)
        entries.append((len(named) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = np.array(entries, dtype=_ENTRY).tobytes()
        out.write(struct.pack("<II", _TABLE_MAGIC, len(table) + 9) + table + struct.pack("<IBI", len(entries), _HAS_CHECKSUMS, _FOOTER_MAGIC))
    return len(ids), tokens


def read_file(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a file in order, or only those whose id is wanted: (doc_id, token ids)."""
    store, name = _open(path)
    with store.open_input_file(name) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != _FOOTER_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(file.read_at(count * _ENTRY.itemsize, size - 9 - count * _ENTRY.itemsize), dtype=_ENTRY)
        end = np.cumsum(table["packed"], dtype=np.int64)
        ids = np.frombuffer(file.read_at(int(table["packed"][-1]) - 8, int(end[-1] - table["packed"][-1]) + 8), dtype="<i8")
        unpacker = zstandard.ZstdDecompressor()
        for k, doc_id in enumerate(ids.tolist()):
            if wanted is not None and doc_id not in wanted:
                continue
            packed = int(table["packed"][k])
            plain = unpacker.decompress(file.read_at(packed, int(end[k]) - packed), max_output_size=int(table["plain"][k]))
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != table["check"][k]:
                raise ValueError(f"document {doc_id} in {path} is damaged")
            yield (None if doc_id == -1 else doc_id), np.frombuffer(plain, dtype="<u4")


def _write(folder: str, tokenizer: str, end_id: int):
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens.zst"
        rows = ((i.as_py(), encoder.text(t.as_py()) + end) for b in batches for i, t in zip(b.column(0), b.column(1), strict=True))
        n_docs, n_tokens = write_file(path, rows)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, by_id: bool = True) -> DataFrame:
    """Encode every text and write the ids in order of doc_id, or as the rows come; returns the list of files (part, path, n_docs, n_tokens).

    Each text is followed by ``end_id``; a missing text is only that.  In order
    of doc_id, rows without one come first.  Repeated rows each are a document.  A file whose
    task failed and ran again stays in the folder but isn't in the list, so
    read files from the list, which is written to the checkpoint folder.
    ``tokenizer`` is a file that every executor can read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") if by_id else texts
    return materialize(ordered.mapInArrow(_write(folder, tokenizer, end_id), "part long, path string, n_docs long, n_tokens long"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            read = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in read_file(row["path"])]
            if not read:
                continue
            doc_id, n, crc = zip(*read, strict=True)
            start = row["before"] + np.cumsum(n) - n
            yield pa.RecordBatch.from_arrays([pa.array(doc_id, pa.int64()), pa.array(start), pa.array(n, pa.int64()), pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_index(files: DataFrame) -> DataFrame:
    """Read the listed files back: (doc_id, start, n_tokens, ids_crc32), where start counts the ids of all documents before."""
    placed = running_offsets(files, "part", "n_tokens").repartition(max(1, files.count()), "path")
    return placed.select("path", "before").mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_corpus(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, by_id: bool = True) -> DataFrame:
    """Write token files below the checkpoint folder and return their index; the default tokenizer is that of TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_index(write_token_files(docs, scratch_path(docs.sparkSession, "tokens"), tokenizer, end_id, by_id))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token files, with where each begins."""
    return encode_corpus(read_corpus(spark, folder))
