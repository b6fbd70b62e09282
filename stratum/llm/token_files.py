"""Write documents as token ids in a compact block format, and read them back.

The output is a folder of Parquet files.  Each row is a segment: the token ids of consecutive documents,
coded by ``packed_ints``, with the documents' ids and lengths.  Segments are in ascending document order
(columns ``part`` and ``segment``).  Spark commits the files, so a lost executor leaves no half-written one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.packed_ints import Packed, pack, unpack
from stratum.llm.shared import documents, shared_folder
from stratum.llm.words import split_words

END_ID = 1
SEGMENT_IDS = 1 << 20
CACHED_WORDS = 3_000_000
FILE_SCHEMA = ("part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, "
               "minima binary, starts binary, bits binary, exceptions binary, high binary")
_BINARY = {"minima": np.uint32, "starts": np.uint32, "bits": np.uint8, "exceptions": np.uint32, "high": np.uint32}


class WordTokenizer:
    """Token ids of texts, with each distinct word encoded once.

    For tokenizers that drop white space and never join text across it: the ids of a text are then the
    ids of its words in order.  Words are known by their 64-bit hash.  The cache starts anew when it
    holds ``CACHED_WORDS`` words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Many tokenizers only lower-case plain words before their model sees them; then it is asked directly.
        probes = ["A", "The", "tokenizer", "WORDS", "qzxvk"]
        self.lowers = all(self.tokenizer.encode(p, add_special_tokens=False).ids == self._plain(p.lower()) for p in probes)
        self._clear()

    def _plain(self, word: str) -> list[int]:
        return [token.id for token in self.model.tokenize(word)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        lists: list[list[int]] = [[]] * len(words)
        others = []
        for i, word in enumerate(words):
            if self.lowers and word.isascii() and word.isalpha():
                lists[i] = self._plain(word.lower())
            else:
                others.append(i)
        coded = self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
        for i, encoding in zip(others, coded, strict=True):
            lists[i] = encoding.ids
        return lists

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text closed by ``END_ID``, and the number of ids per text."""
        words = split_words(texts)
        # Case matters to a tokenizer in general, so the hash must see it: the raw bytes decide.
        keys, sample, which = np.unique(words.hashes(fold_case=False), return_index=True, return_inverse=True)
        at = self._known(keys, sample, words)
        # One more entry, of one id, stands for the end of a text.
        sizes, firsts = np.append(self.size[at], 1), np.append(self.first[at], len(self.ids))
        ids = np.append(self.ids, np.uint32(END_ID))
        order = np.insert(which, words.first[1:], len(keys))
        length = sizes[order]
        ends = np.cumsum(length)
        flat = np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts[order] - ends + length, length)
        closing = words.first[1:] + np.arange(len(texts))
        return ids[flat], np.diff(ends[closing], prepend=0)

    def _known(self, keys: np.ndarray, sample: np.ndarray, words) -> np.ndarray:
        if len(self.keys) > CACHED_WORDS:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            raw = words.data.tobytes()
            spans = zip(words.starts[sample[new]], words.ends[sample[new]], strict=True)
            lists = self._encode_words([raw[a:b].decode() for a, b in spans])
            size = np.fromiter(map(len, lists), np.int64, len(lists))
            first = len(self.ids) + np.cumsum(size) - size
            self.ids = np.append(self.ids, np.fromiter((i for ids in lists for i in ids), np.uint32, int(size.sum())))
            self.keys, self.first, self.size = (np.insert(old, at[new], add) for old, add in (
                (self.keys, keys[new]), (self.first, first), (self.size, size)))
            at = np.searchsorted(self.keys, keys)
        return at


@lru_cache(1)
def _worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker; its words stay known from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return WordTokenizer(path)


def _segments(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer, part, segment = _worker_tokenizer(path), TaskContext.get().partitionId(), 0
    docs: list[pa.Array] = []
    lengths: list[np.ndarray] = []
    ids: list[np.ndarray] = []

    def segment_row() -> pa.RecordBatch:
        values = np.concatenate(ids)
        packed = pack(values)
        row = {"part": part, "segment": segment, "n_ids": len(values),
               "doc_ids": pa.concat_arrays(docs).to_pylist(), "lengths": np.concatenate(lengths)}
        row |= {name: getattr(packed, name).tobytes() for name in _BINARY}
        types = {"part": pa.int32(), "segment": pa.int32(), "n_ids": pa.int64(),
                 "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64())}
        return pa.record_batch({k: pa.array([v], types.get(k, pa.binary())) for k, v in row.items()})

    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            batch = whole.slice(at, 512)
            values, length = tokenizer.encode(batch.column(1))
            docs.append(batch.column(0))
            lengths.append(length)
            ids.append(values)
            if sum(map(len, ids)) >= SEGMENT_IDS:
                yield segment_row()
                segment += 1
                docs, lengths, ids = [], [], []
    if docs:
        yield segment_row()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str) -> None:
    """Encode the whole texts of ``docs`` and write them to ``folder`` in ascending ``doc_id`` order.

    Every document is closed by the id 1; a null or empty text is that id alone.  Rows without an id come
    first; rows that repeat an id follow each other.  ``tokenizer_path`` must be readable on every worker.
    """
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(lambda b: _segments(b, tokenizer_path), FILE_SCHEMA).write.parquet(folder)


def _packed(row: dict) -> Packed:
    return Packed(row["n_ids"], **{name: np.frombuffer(row[name], kind) for name, kind in _BINARY.items()})


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it in the folder), ``n_tokens``,
    ``ids_crc32`` and, unless left out, the ids themselves."""
    files = spark.read.schema(FILE_SCHEMA).parquet(folder)
    # Segments hold about a million ids each, so their index is small.
    index = files.select("part", "segment", "n_ids")
    before = F.sum("n_ids").over(Window.orderBy("part", "segment")) - F.col("n_ids")
    offsets = index.select("part", "segment", before.alias("offset"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(_packed(row)).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                checks = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["offset"]),
                           pa.array(row["lengths"], pa.int64()), pa.array(checks, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32))))
                yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return files.join(F.broadcast(offsets), ["part", "segment"]).mapInArrow(decode, schema)


def token_index(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write token files for ``docs`` to a new shared folder and return what they hold per document."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = shared_folder(spark, "token-files")
    write_token_files(docs, folder, path)
    return read_token_files(spark, folder, with_ids=False)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read from its token files."""
    return token_index(spark, documents(spark, tables_dir))
