"""Token ids in binary files, found by document id through a minimal perfect hash.

A folder of token files holds

* ``payload/*.ids``: raw little-endian ids, one document after the other in
  ascending doc_id order (file names sort alike), each with its end id;
* ``index/``: a Parquet table with a row for each part of the keys: levels of
  bits that give every key a slot of its own, and per slot a fingerprint of
  the key, the file, and the place and number of the document's ids.

A lookup reads one row of the index and one range of one file.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from accessflow.llm.storage import stored

FILE_BYTES = 128 << 20
KEYS_PER_PART = 100_000
REMEMBERED_WORDS = 400_000
# Letters up to U+00FF, whose lower case is a matter of single characters, then punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?]*)")
# Byte-level vocabularies write printable bytes as themselves, and the n-th other byte as U+0100 + n.
_OTHER_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_VISIBLE_BYTES = {byte: 0x100 + n for n, byte in enumerate(_OTHER_BYTES)}

PLACE = "start bigint, file string, offset bigint, n_tokens bigint"
PLACE_COLUMNS = ("start", "file", "offset", "n_tokens")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors reach (s3a is the same store as s3)."""
    uri = re.sub("^s3[an]:", "s3:", uri)
    return fs.FileSystem.from_uri(uri if "://" in uri else os.path.abspath(uri.removeprefix("file:")))


class WordTokenizer:
    """Encodes texts with the tokenizers library, remembering the ids of words.

    Where a tokenizer drops white space and nothing spans it, a text has the
    ids of its words one after the other; others encode whole texts.
    """

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        self.model = self.library.model
        self.kind = "H" if self.library.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self.kind)
        parts = ["One", "two,", "three"]
        alone = [i for p in parts for i in self.library.encode(p, add_special_tokens=False).ids]
        self.by_word = alone == self.library.encode(" {}  {}\n\t{} ".format(*parts), add_special_tokens=False).ids
        self.words: dict[bytes, bytes] = {}
        # Plain words skip the library's text rules if that gives the same ids.
        self.plain = self.by_word and all(
            self.plain_word(w, ",.") == self.library.encode(w + ",.", add_special_tokens=False).ids
            for w in ("The", "réÉß", "zÿqxø")
        )

    def encode(self, text: bytes) -> bytes:
        """Ids of a text as bytes of ``dtype``."""
        words = text.split() if self.by_word else [text]
        if len(self.words) > REMEMBERED_WORDS:
            # Frequent words were met first.
            self.words = dict(islice(self.words.items(), REMEMBERED_WORDS // 2))
        if new := [w for w in set(words) if w not in self.words]:
            self.words |= {w: array(self.kind, ids).tobytes() for w, ids in zip(new, self.encode_words(new))}
        return b"".join(map(self.words.__getitem__, words))

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        texts = [w.decode("utf-8", "replace") for w in words]
        found = [_PLAIN_WORD.fullmatch(t) if self.plain else None for t in texts]
        others = [t for t, f in zip(texts, found) if not f]
        encoded = iter(self.library.encode_batch_fast(others, add_special_tokens=False) if others else [])
        return [self.plain_word(f[1], f[2]) if f else next(encoded).ids for f in found]

    def plain_word(self, letters: str, marks: str) -> list[int]:
        """Ids of letters in lower case and of the marks that follow, straight from the merges."""
        letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_VISIBLE_BYTES)
        ids = [t.id for t in self.model.tokenize(letters)]
        return ids + [t.id for t in self.model.tokenize(marks)] if marks else ids


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python process, with the words it has seen; its threads stay at one."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Encode documents, write the folder, and return where each is: its keys and place.

    Returns doc_id, copy, start (ids of all documents before it), file,
    offset (ids before it in the file) and n_tokens, end id included.  Null
    and empty texts have the end id only.  Rows with the same doc_id are
    told apart by ``copy``, from 0 in the order of their texts' hashes; rows
    without an id come first.  An empty table gives an index without rows.
    """
    filesystem, path = open_folder(folder)
    filesystem.create_dir(f"{path}/payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        payload = f"{open_folder(folder)[1]}/payload"
        target = open_folder(folder)[0]
        end = np.array([end_id], tokenizer.dtype).tobytes()
        out, size, name, last, nth, number = None, file_bytes, "", object(), 0, 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if size >= file_bytes:
                    if out:
                        out.close()
                    # A repeated task writes files of its own; the index names those that count.
                    name = f"{TaskContext.get().partitionId():08d}-{number:06d}-{uuid.uuid4().hex}.ids"
                    out, size, number, last = target.open_output_stream(f"{payload}/{name}"), 0, number + 1, object()
                ids = tokenizer.encode(text.as_py() or b"") + end
                out.write(ids)
                last, nth = doc_id, nth + 1 if doc_id == last else 0
                rows.append((doc_id, nth, name, size // len(end), len(ids) // len(end)))
                size += len(ids)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "nth", "file", "offset", "n_tokens"]
            )
        if out:
            out.close()

    order = ["doc_id", "text_hash", "row"]
    ordered = (
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.col("text").cast("binary").alias("text"),
            F.xxhash64("text").alias("text_hash"),
            F.monotonically_increasing_id().alias("row"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    written = stored(ordered.mapInArrow(write, "doc_id bigint, nth bigint, file string, offset bigint, n_tokens bigint"), "token_files")
    # What comes before a file, and before its part of a repeated doc_id, adds up over files.
    files = written.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    shared = written.groupBy("doc_id", "file").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("doc_id").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    shared = shared.select(
        F.col("doc_id").alias("same"), F.col("file").alias("in_file"), F.sum("n").over(earlier).alias("copies")
    ).where("copies > 0")
    places = (
        written.join(files, "file")
        .join(shared, F.col("doc_id").eqNullSafe(F.col("same")) & (F.col("file") == F.col("in_file")), "left")
        .select(
            "doc_id",
            (F.col("nth") + F.coalesce("copies", F.lit(0))).alias("copy"),
            (F.col("before") + F.col("offset")).alias("start"),
            "file",
            "offset",
            "n_tokens",
        )
    )
    places = stored(places, "token_files")
    write_index(places, folder, word_tokenizer(tokenizer_path).dtype.str)
    return places


def mixed(doc_id: np.ndarray, copy: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key (a finaliser of multiplications and shifts)."""
    odd = np.uint64(0x9E3779B97F4A7C15)
    seed = np.uint64((2 * seed + 1) * 0xD1342543DE82EF95 % (1 << 64))
    x = doc_id.astype(np.uint64) * odd ^ (copy.astype(np.uint64) + seed) * seed
    for shift in (32, 29, 32):
        x = (x ^ x >> np.uint64(shift)) * odd
    return x ^ x >> np.uint64(32)


class PerfectHash:
    """Gives n distinct keys the numbers 0 to n - 1.

    On each level keys hash to as many bits as keys are left.  A key alone on
    its bit sets it and is done; the others go on to the next level.  A key's
    number is the count of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self.rank = np.r_[0, np.cumsum(bits)]

    @classmethod
    def build(cls, doc_id: np.ndarray, copy: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(doc_id):
            size = len(doc_id)
            at = (mixed(doc_id, copy, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            doc_id, copy = doc_id[~alone[at]], copy[~alone[at]]
        return cls(sizes, np.concatenate([np.zeros(0, bool), *levels]))

    def find(self, doc_id: np.ndarray, copy: np.ndarray) -> np.ndarray:
        """Numbers of known keys; an unknown key gets any number or -1."""
        found, before = np.full(len(doc_id), -1), 0
        for level, size in enumerate(self.sizes):
            left = np.flatnonzero(found < 0)
            at = before + (mixed(doc_id[left], copy[left], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at]
            found[left[hit]] = self.rank[at[hit]]
            before += size
        return found


FINGERPRINT_SEED = 1 << 20
INDEX = (
    "part int, n_parts int, dtype string, sizes array<bigint>, bits binary, fingerprints array<int>, "
    "start array<bigint>, file array<string>, offset array<bigint>, n_tokens array<bigint>"
)


def _keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Keys as numbers; rows without an id have negative copies."""
    doc_id, copy = table["doc_id"].combine_chunks(), table["copy"].to_numpy()
    missing = np.asarray(doc_id.is_null())
    return doc_id.fill_null(0).to_numpy(), np.where(missing, -1 - copy, copy)


def _fingerprints(doc_id: np.ndarray, copy: np.ndarray) -> np.ndarray:
    return mixed(doc_id, copy, FINGERPRINT_SEED).astype(np.uint32).view(np.int32)


def _part(n_parts: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "copy"), F.lit(n_parts)).cast("int")


def write_index(places: DataFrame, folder: str, dtype: str) -> None:
    """Write the index of ``places``, in parts of about KEYS_PER_PART keys."""
    n_parts = max(1, ceil(places.count() / KEYS_PER_PART))

    def build(table: pa.Table) -> pa.Table:
        keys = _keys(table)
        perfect = PerfectHash.build(*keys)
        order = np.argsort(perfect.find(*keys))
        slots = table.select(PLACE_COLUMNS).take(pa.array(order)).combine_chunks()
        row = {
            "part": pa.array([table["part"][0].as_py()], pa.int32()),
            "n_parts": pa.array([n_parts], pa.int32()),
            "dtype": pa.array([dtype]),
            "sizes": pa.array([perfect.sizes], pa.list_(pa.int64())),
            "bits": pa.array([np.packbits(perfect.bits).tobytes()], pa.binary()),
            "fingerprints": pa.array([_fingerprints(*keys)[order]], pa.list_(pa.int32())),
        }
        return pa.table(row | {c: pa.array([slots[c].to_pylist()], pa.list_(slots[c].type)) for c in PLACE_COLUMNS})

    parts = places.withColumn("part", _part(n_parts)).groupBy("part").applyInArrow(build, INDEX)
    parts.write.parquet(f"{folder}/index")


def find_documents(keys: DataFrame, folder: str) -> DataFrame:
    """Places (start, file, offset, n_tokens) of the documents with the given doc_id and copy.

    Other columns of ``keys`` are not kept.  Keys that the folder doesn't
    have are left out, but for one in four billion that looks like another.
    """
    index = keys.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")
    first = index.select("n_parts").first()
    n_parts = first.n_parts if first else 1

    def find(wanted: pa.Table, part: pa.Table) -> pa.Table:
        wanted, row = wanted.select(["doc_id", "copy"]), part.slice(0, 1).to_pylist()
        keys, known, slot = _keys(wanted), np.zeros(0, int), np.full(wanted.num_rows, -1)
        if row:
            bits = np.unpackbits(np.frombuffer(row[0]["bits"], np.uint8), count=sum(row[0]["sizes"]))
            slot = PerfectHash(row[0]["sizes"], bits.astype(bool)).find(*keys)
            same = np.array(row[0]["fingerprints"], np.int32)[slot] == _fingerprints(*keys)
            known = np.flatnonzero(same & (slot >= 0))
        found = {c: [row[0][c][i] for i in slot[known]] if row else [] for c in PLACE_COLUMNS}
        kinds = {c: pa.string() if c == "file" else pa.int64() for c in PLACE_COLUMNS}
        columns = [pa.array(v, kinds[c]) for c, v in found.items()]
        return pa.table([*wanted.take(pa.array(known)).columns, *columns], ["doc_id", "copy", *PLACE_COLUMNS])

    wanted = keys.select(F.col("doc_id").cast("bigint"), F.col("copy").cast("bigint")).withColumn("part", _part(n_parts))
    return (
        wanted.groupBy("part")
        .cogroup(index.groupBy("part"))
        .applyInArrow(find, f"doc_id bigint, copy bigint, {PLACE}")
    )


def read_documents(places: DataFrame, folder: str) -> DataFrame:
    """Add ``ids``, read from the files as bytes of little-endian 32-bit numbers, to each place."""
    first = places.sparkSession.read.schema(INDEX).parquet(f"{folder}/index").select("dtype").first()
    kind = np.dtype(first.dtype if first else "<u4")
    names = ["doc_id", "copy", *PLACE_COLUMNS]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, path = open_folder(folder)
        opened, name = None, None
        for batch in batches:
            ids = []
            for file, offset, count in zip(*(batch[c].to_pylist() for c in PLACE_COLUMNS[1:])):
                if file != name:
                    opened, name = source.open_input_file(f"{path}/payload/{file}"), file
                raw = opened.read_at(count * kind.itemsize, offset * kind.itemsize)
                ids.append(np.frombuffer(raw, kind).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*names, "ids"])

    ordered = places.select(*names).repartition("file").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, f"doc_id bigint, copy bigint, {PLACE}, ids binary")
