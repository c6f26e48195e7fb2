"""Packing tokenised documents into sequences of a fixed length.

Documents are tokenised whole, closed by an end token and cut only where they are
longer than a sequence. Pieces are then packed longest first, each into the open
sequence that it fills best. A segment tree over the remaining capacities finds
that sequence in logarithmic time.
"""

from __future__ import annotations

import os
import string
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import TYPE_CHECKING
from unicodedata import normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerank.plans.writes import run_folder, write_table

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Pieces that are packed together; groups are drawn by hash, so all have like lengths.
GROUP_PIECES = 25_000
# Words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 500_000
PUNCTUATION = string.punctuation.encode()


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that lower-case and split at white space.

    Words recur, so the ids of each are kept. The new words of a text are encoded
    together: a word of letters alone ends at its one token that closes with
    ``</w>``. A letter or digit and the punctuation behind it never share a token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # Lower-case ASCII letters need no normalising and no other splitting.
        self.ascii_tokenizer = Tokenizer.from_file(path)
        self.ascii_tokenizer.normalizer = normalizers.Sequence([])
        self.ascii_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def add(self, words: list[bytes], tokenizer: Tokenizer) -> None:
        """Adds words of letters alone, encoded together."""
        text = b" ".join(words).decode()
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = 4 * (np.flatnonzero(self.closes[ids]) + 1)
        if len(ends) == len(words):
            joined, start = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist()):
                self.known[word] = joined[start:end]
                start = end
        else:
            # Some letters are rewritten as a letter and a mark, which are two tokens.
            self.add_singly(words)

    def add_singly(self, words: Iterable[bytes]) -> None:
        for word in words:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            self.known[word] = np.array(ids, dtype="<u4").tobytes()

    def learn(self, words: set[bytes]) -> None:
        """Adds new words to the known ones."""
        parts = {word: split_punctuation(word) for word in words if not word.isalpha()}
        fresh = words.difference(parts).union(*parts.values()).difference(self.known)
        plain = [word for word in fresh if word.isalpha()]
        fresh.difference_update(plain)
        letters = [word for word in fresh if word.decode().isalpha()]
        self.add(plain, self.ascii_tokenizer)
        self.add(letters, self.tokenizer)
        self.add_singly(fresh.difference(letters))
        for word, (stem, tail) in parts.items():
            self.known[word] = self.known[stem] + self.known[tail]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit integers. Bytes split and lower-case as ASCII only."""
        data = text.encode()
        # Special tokens count as they are written.
        words = [w if b"<|" in w else w.lower() for w in data.split()] if b"<|" in data else data.lower().split()
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        if new := set(words).difference(self.known):
            self.learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, which keeps the words it has seen."""
    return WordTokenizer(path)


def split_punctuation(word: bytes) -> tuple[bytes, bytes]:
    """A word and the ASCII punctuation behind its last letter or digit; special tokens stay whole.

    So do words whose last letter is rewritten as a letter and a mark, which shares tokens with the punctuation.
    """
    stem = word.rstrip(PUNCTUATION)
    if len(stem) == len(word) or b"<|" in word or not normalize("NFC", stem.decode()[-1:]).lower()[-1:].isalnum():
        return word, b""
    return stem, word[len(stem):]


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for the pieces of every whole text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = worker_tokenizer(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start : start + 4 * length]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, packed longest first.

    Leaf c of the tree counts the open sequences with c places left.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    waiting: dict[int, list[int]] = defaultdict(list)
    numbers, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    opened = 0

    def add(places: int, change: int) -> None:
        node = places + leaves
        while node:
            tree[node] += change
            node >>= 1

    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Climb from the leaf until a subtree to the right has a sequence, then go down on its left.
        node = size + leaves
        while node > 1 and not tree[node]:
            while node & 1:
                node >>= 1
            node = node + 1 if node else 0
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            places = node - leaves
            number = waiting[places].pop()
            add(places, -1)
        else:
            places, number, opened = capacity, opened, opened + 1
        numbers[i], offsets[i] = number, capacity - places
        if places > size:
            waiting[places - size].append(number)
            add(places - size, 1)
    return numbers, offsets


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Places every document in sequences of at most ``length`` tokens.

    Returns one row per piece: (doc_id, piece, start, length, ids_crc32,
    sequence_id, offset). Pieces count from 0; start is the number of the
    document's tokens before the piece; offset is its place in the sequence,
    without gaps from 0. A null or empty text is its end token alone. Repeated
    rows are packed each. An empty table gives no rows. ``tokenizer`` names a
    file that every executor can read.
    """
    spark = docs.sparkSession
    pieces = write_table(token_pieces(docs, tokenizer, length, end_id, id_column, text_column),
                         f"{run_folder(spark, 'packing')}/pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        numbers, offsets = best_fit(group["length"].to_numpy(), length)
        return group.assign(sequence_id=(group["group"].to_numpy() << 32) + numbers, offset=offsets).drop(columns="group")

    drawn = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("long")
    return pieces.withColumn("group", drawn).groupBy("group").applyInPandas(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
