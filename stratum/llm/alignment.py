"""Align the tokens that two tokenizers cut the same texts into.

Where tokens of both end at the same byte, the text is cut into groups, and the last tokens of a group are linked.
Links counted over the whole corpus show which token of one vocabulary stands for which of the other.

Texts repeat, so rows are first shuffled by their full text.  Each distinct text is tokenised and aligned once, its
links count once for every row that has it, and the measures are joined back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.shared import documents, join_groups, store

BLOCK_CHARS = 1_000_000
KNOWN_WORDS = 300_000
LONG_WORD = 100
ALIGNED = "key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
# A single space between other characters.  Both tokenizers begin a token there.
WORD_BREAK = re.compile(r" (?=\S)(?<=\S )")

# How byte-level tokenizers of this kind cut texts before they look for tokens.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_alphabet() -> dict[str, int]:
    """Characters by which byte-level vocabularies write bytes: printable Latin-1 ones stand for themselves, the
    others follow from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a sentence-piece one (B), which puts a space before every text.

    As tokens of both begin at every single space, a text is aligned word by word.  Each distinct word is tokenised
    and aligned once; the table starts anew when it holds ``KNOWN_WORDS``.
    """

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True  # their strings inside a text are plain text
        alphabet = _byte_alphabet()
        spelt = {i: bytes(alphabet[c] for c in t) for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.bytes_a = [spelt.get(i, b"") for i in range(max(spelt) + 1)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        sizes = len(self.bytes_a), len(self.bytes_b)
        if sizes[0] * sizes[1] > 2**32:
            raise ValueError("the vocabularies are too large for links of 32 bits")
        if any(b" " in piece.lstrip(b" ") for piece in self.bytes_b):
            raise ValueError("a token of the second vocabulary reaches over a space")
        self.plain = self._plain_words(spelt)
        # Every id with what may follow it in the description of the groups.
        self.written = [f"{i}{mark}" for n, marks in zip(sizes, (",|", ",;"), strict=True) for mark in marks for i in range(n)]
        self.known: dict[str, tuple | None] = {}

    def _plain_words(self, spelt: dict[int, bytes]) -> Callable[[str], list[int]]:
        """Ids of A for a short word.  If A's ids follow the order of its merges, they serve as ranks for a library
        that is several times faster on single words."""
        from tiktoken import Encoding

        merges = json.loads(self.a.to_str())["model"]["merges"]
        ids = [self.a.token_to_id("".join(m) if isinstance(m, list) else m.replace(" ", "")) for m in merges]
        if ids != sorted(ids):
            return lambda word: self.a.encode(word, add_special_tokens=False).ids
        ranks = {token: i for i, token in spelt.items()}
        return Encoding("plain words", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        """Per text: numbers of tokens of A and B and of groups, the groups' digest, and the links."""
        words = [WORD_BREAK.split(text) for text in texts]
        new = set().union(*words) - self.known.keys()
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, set().union(*words)
        self._learn(list(new))
        out = [self._text(text, own) for text, own in zip(texts, words, strict=True)]
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        return out

    def _text(self, text: str, words: list[str]) -> tuple[int, int, int, str, bytes]:
        parts = list(map(self.known.__getitem__, words))
        if not text or None in parts:
            return 0, 0, 0, "", b""
        n_a, n_b, groups, links = zip(*parts, strict=True)
        joined = b"".join(links)
        return sum(n_a), sum(n_b), len(joined) // 4, hashlib.sha256("".join(groups)[:-1].encode()).hexdigest(), joined

    def _learn(self, words: list[str]) -> None:
        """Put numbers of tokens, groups and links (``a * size of B + b``) of ``words`` into the table, or None if
        their tokens spell something else."""
        coded_a = [self.plain(" " + w) if len(w) <= LONG_WORD else self.a.encode(" " + w, add_special_tokens=False).ids
                   for w in words]
        coded_b = self.b.encode(words, num_threads=1)
        if not self._spell(words, coded_a, coded_b):
            good = [self._spell([w], [a], [b]) for w, a, b in zip(words, coded_a, coded_b, strict=True)]
            self.known |= {w: None for w, fits in zip(words, good, strict=True) if not fits}
            words, coded_a, coded_b = (list(compress(x, good)) for x in (words, coded_a, coded_b))
        if not words:
            return
        # All words at once, as if they were one text: tokens of both end where a word ends.
        a, b = (np.fromiter(chain.from_iterable(coded), np.int64) for coded in (coded_a, coded_b))
        size_a, size_b = np.array([len(t) for t in self.bytes_a]), np.array([len(t) for t in self.bytes_b])
        _, last_a, last_b = np.intersect1d(np.cumsum(size_a[a]), np.cumsum(size_b[b]), assume_unique=True, return_indices=True)
        # Tokens in the order in which the groups list them: A's of the first group, B's of it, and so on.
        listed = np.empty(len(a) + len(b), np.int64)
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[last_a], closes_b[last_b] = len(size_a), len(size_b)
        listed[np.arange(len(a)) + np.append(0, last_b + 1)[np.searchsorted(last_a, np.arange(len(a)))]] = a + closes_a
        listed[np.arange(len(b)) + last_a[np.searchsorted(last_b, np.arange(len(b)))] + 1] = b + closes_b + 2 * len(size_a)
        written = list(map(self.written.__getitem__, listed.tolist()))
        links = (a[last_a] * len(size_b) + b[last_b]).astype(np.uint32).tobytes()
        counts = [np.cumsum([0, *map(len, coded)]) for coded in (coded_a, coded_b)]
        link_ends = (4 * np.searchsorted(last_a, counts[0])).tolist()
        ends, counts = (counts[0] + counts[1]).tolist(), [c.tolist() for c in counts]
        for i, word in enumerate(words):
            self.known[word] = (counts[0][i + 1] - counts[0][i], counts[1][i + 1] - counts[1][i],
                                "".join(written[ends[i]:ends[i + 1]]), links[link_ends[i]:link_ends[i + 1]])

    def _spell(self, words: list[str], *coded: list[list[int]]) -> bool:
        spelt = "".join([f" {w}" for w in words]).encode()
        return all(b"".join(map(tokens.__getitem__, chain.from_iterable(ids))) == spelt
                   for tokens, ids in zip((self.bytes_a, self.bytes_b), coded, strict=True))


@lru_cache(1)
def _worker_pair(path_a: str, path_b: str) -> TokenizerPair:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return TokenizerPair(path_a, path_b)


def _key(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per distinct text: its key, number of rows, measures and links."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _worker_pair(path_a, path_b)
        for whole in batches:
            at = 0
            while at < whole.num_rows:
                texts: list[str] = []
                size = 0
                while at + len(texts) < whole.num_rows and size < BLOCK_CHARS:
                    texts.append(whole.column(2)[at + len(texts)].as_py())
                    size += len(texts[-1])
                columns = list(zip(*pair.align(texts), strict=True))
                yield pa.record_batch([
                    *(whole.column(i).slice(at, len(texts)) for i in range(2)), *(pa.array(c, pa.int64()) for c in columns[:3]),
                    pa.array(columns[3]), pa.array(columns[4], pa.binary())],
                    names=["key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
                at += len(texts)

    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).groupBy("text").agg(
        F.count(F.lit(1)).alias("copies"))
    return texts.select(_key(F.col("text")), "copies", "text").mapInArrow(aligned, ALIGNED)


def link_counts(aligned: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of ids in ascending order, and how many links of all rows hold each.

    Of two linked tokens one spells the end of the other, so there are no more pairs than the tokens of both
    vocabularies have bytes (twice as many where a byte has a token of its own): a table of fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in batches:
            links = [np.frombuffer(x.as_py(), np.uint32) for x in batch.column(1)]
            weights = np.repeat(batch.column(0).to_numpy(), [len(x) for x in links])
            pairs, which = np.unique(np.concatenate([pairs, *links]), return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, which, np.concatenate([counts, weights]))
            counts = total
        yield pa.record_batch([pa.array(pairs, pa.int64()), pa.array(counts)], names=["pair", "n"])

    total = (aligned.select("copies", "links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .toArrow().sort_by("pair"))
    return total["pair"].to_numpy().astype(np.uint32), total["n"].to_numpy()


def measure_links(aligned: DataFrame, pairs: np.ndarray, counts: np.ndarray, size_b: int) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``."""
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, pairs % size_b, counts)
    best = counts == highest[pairs % size_b]
    kept = ["key", "copies", "n_a", "n_b", "n_groups", "groups_sha256"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.searchsorted(pairs, np.frombuffer(x.as_py(), np.uint32)) for x in batch.column(len(kept))]
            sums = [[len(at) for at in found], [int(best[at].sum()) for at in found], [int(counts[at].sum()) for at in found]]
            yield pa.record_batch([*batch.columns[:len(kept)], *(pa.array(s, pa.int64()) for s in sums)],
                                  names=[*kept, "n_links", "n_best", "count_sum"])

    return aligned.select(*kept, "links").mapInArrow(
        measure, ALIGNED.replace("links binary", "n_links long, n_best long, count_sum long"))


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs``.

    ``n_best`` counts the links that are the most common ones of their B token, ties included; ``count_sum`` adds up
    how often each link's pair is linked in the corpus.  ``groups_sha256`` is the digest of the groups' ids, written
    as ``a1,a2|b1;a3|b2``.  Texts that are null or empty, or that a tokenizer does not spell out again, have zeros
    and no digest; their rows stay.  Other columns are not read.  Rows may repeat ids or lack them.
    ``path_a`` and ``path_b`` must be readable on the driver and every worker.
    """
    aligned = store(align_texts(docs, path_a, path_b), "aligned-texts")
    measures = store(measure_links(aligned, *link_counts(aligned), len(_worker_pair(path_a, path_b).bytes_b)), "alignment")
    rows = docs.select("doc_id", _key(F.col("text").cast("string")).alias("key"))
    return join_groups(rows, measures, "key", "copies", docs.count()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the sentence-piece tokenizer agree on every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
