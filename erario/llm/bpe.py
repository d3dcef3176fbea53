"""Byte-pair encoding and decoding with the vocabulary file of a word-level tokenizer.

A text is normalised and split into words, and each word's symbols are merged by rank: a priority queue holds the
possible merges of a doubly linked list of symbols, and entries whose symbols have changed since are skipped.
Decoding concatenates the vocabulary strings of the ids.

Rows are encoded where they lie, without a shuffle.  The vocabulary file is read once and broadcast; its size does not
depend on the corpus.
"""

from __future__ import annotations

import gc
import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.shared import corpus_table

#: White space as the vocabulary's normaliser sees it.
SPACE = r"[\t-\r \x85\xa0  -     　]"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else one from code point 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file (``content`` is its JSON text)."""

    def __init__(self, content: str, cached_bytes: int = 64_000_000):
        spec = json.loads(content)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in chain(ids.items(), self.special.items())}
        #: Rank of each pair of ids that may be merged, and the id that each rank's merge gives.
        self.ranks = {(ids[a] << 32) + ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [ids[a + b] for a, b in model["merges"]]
        self.byte_ids = [ids[c] for c in byte_characters()]
        self.last_byte_ids = [ids[c + end] for c in byte_characters()]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"].replace(r"[^\s", "[^" + SPACE[1:-1]))
        self.control = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, tuple[int, ...]] = {}
        self.cached_bytes = self.room = cached_bytes

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a word's symbols, lowest rank first and leftmost among equals."""
        size, ranks = len(symbols), self.ranks
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [(rank << 32) + i for i in range(size - 1)
                 if (rank := ranks.get((symbols[i] << 32) + symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= size or symbols[i] < 0 or ranks.get((symbols[i] << 32) + symbols[j]) != rank:
                continue  # one of the two symbols has been merged since
            symbols[i], symbols[j] = self.merged[rank], -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := ranks.get((symbols[i] << 32) + symbols[k])) is not None:
                    heapq.heappush(queue, (rank << 32) + i)
            if (h := before[i]) >= 0 and (rank := ranks.get((symbols[h] << 32) + symbols[i])) is not None:
                heapq.heappush(queue, (rank << 32) + h)
        return [s for s in symbols if s >= 0]

    def encode_word(self, word: str) -> tuple[int, ...]:
        data = word.encode()
        symbols = [self.byte_ids[b] for b in data]
        symbols[-1] = self.last_byte_ids[data[-1]]
        found = tuple(self.merge(symbols))
        # A word takes about 250 bytes besides its characters and ids.
        self.room -= 250 + 4 * len(word) + 8 * len(found)
        if self.room < 0:
            self.cache.clear()
            self.room = self.cached_bytes
        self.cache[word] = found
        return found

    def encode_plain(self, text: str) -> list[int]:
        """Ids of a normalised text without special tokens."""
        cached, encode_word = self.cache.get, self.encode_word
        return list(chain.from_iterable([cached(w) or encode_word(w) for w in self.word.findall(text)]))

    def normalise(self, text: str) -> str:
        """Compose characters and lower-case them one by one, so a final sigma gets no form of its own.

        Letters that the installed Unicode tables do not know count as symbols, those newer than the tokenizer as letters.
        """
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; the strings of special tokens are read as those tokens."""
        ids: list[int] = []
        for i, part in enumerate(self.control.split(text) if self.control else [text]):
            ids += [self.special[part]] if i % 2 else self.encode_plain(self.normalise(part))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of ``ids``, concatenated with a space between; the file defines no other decoder."""
        return " ".join(map(self.strings.__getitem__, ids))


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode whole texts and decode the ids again, adding a struct ``bpe`` to ``docs``.

    ``vocabulary`` is the path of the vocabulary file on the submitting machine.  ``bpe`` holds ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian 32-bit integers), ``decoded_sha256`` and, with ``with_ids``, the ``ids``.
    A NULL text is an empty one: no ids.  A column ``bpe`` of the input is replaced; rows stay as they are.
    """
    with open(vocabulary, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = WordBpe(content.value)
        gc.disable()  # the cache holds no cycles, and scanning its many words takes longer than encoding
        try:
            for texts in batches:
                # One text at a time becomes Python objects; ids are kept as packed numbers.
                sizes, digests, decoded, every = [], [], [], bytearray()
                for t in texts:
                    ids = bpe.encode(t.as_py() or "")
                    packed = np.array(ids, "<i4").tobytes()
                    sizes.append(len(ids))
                    digests.append(hashlib.sha256(packed).hexdigest())
                    decoded.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                    if with_ids:
                        every += packed
                columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
                if with_ids:
                    offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(every, "<i4"), pa.int32())))
                yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids])
        finally:
            gc.enable()

    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.withColumn("bpe", F.arrow_udf(encode, kind)(F.col(text)))


def run_bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document; the vocabulary folder defaults to ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary).select("doc_id", "bpe.*")
