"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents are tokenized where they lie; only small rows (id, length, checksum)
are shuffled. They are dealt evenly to groups of bounded size, each group
starts from a best-fit packing and then a swap-based local search empties its
least filled sequences. A group wastes less than one sequence, so the total
stays within one sequence per `GROUP_ROWS` pieces of the lower bound.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import id_and_bytes, lasting, read_documents, slices

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_ROWS = 16_384
# Words remembered per worker with their ids, and the longest word worth remembering.
KNOWN_WORDS = 500_000
KNOWN_BYTES = 60
# Stands between words that are encoded as one text.
MARK = "\0"
# Text whose words are held at once.
SLICE_BYTES = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of texts, for tokenizers that never merge across white space.

    Such a tokenizer gives a text the ids of its words, one after another, so
    each distinct word is encoded once and looked up from then on.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.known: dict[bytes, bytes] = {}

    def _encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word. All are encoded as one text, which is faster, and cut at the marks between them."""
        texts = [w.decode("utf-8", "replace") for w in words]
        if len(self.mark) == 1:
            ids = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join(texts)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(ids == self.mark[0])
            if len(ends) == len(words) - 1:  # no word has the mark's id among its own
                ids, ends = ids.tobytes(), (4 * ends).tolist()
                return [ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(ids)], strict=True)]
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = [t.split() for t in texts]
        if len(self.known) > KNOWN_WORDS:  # frequent words come up early, so the first half is worth keeping
            self.known = dict(islice(self.known.items(), KNOWN_WORDS // 2))
        known = self.known
        new = list(set().union(*split).difference(known))
        known.update(zip(new, self._encode(new), strict=True))
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > KNOWN_BYTES:
                del known[word]
        return ids


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Each document's ids and `end_id`, cut into pieces of at most `length` ids.

    Null and empty texts give one piece that holds the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = lasting(tokenizer_json, WordTokenizer)
        end, width = np.array([end_id], "<u4").tobytes(), 4 * length
        for batch in slices(batches, SLICE_BYTES, keep=True):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.ids(batch.column("text").to_pylist()), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return id_and_bytes(docs).mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # (free space, bin), ascending
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[item], -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        if free > lengths[item]:
            insort(room, (free - lengths[item], b))
    return bins


def _best_exchange(giver: list[int], taker: list[int], free: int, lengths: list[int]) -> tuple[int, tuple, tuple]:
    """The exchange that fills `taker` most: (gain, items given, items given back).

    Moves, one-for-one, two-for-one and one-for-two exchanges are tried.
    """
    best: tuple[int, tuple, tuple] = (0, (), ())
    singles = [(lengths[i], (i,)) for i in giver]
    gives = singles + [(lengths[i] + lengths[j], (i, j)) for k, i in enumerate(giver) for j in giver[:k]]
    backs = [(0, ())] + [(lengths[i], (i,)) for i in taker]
    pairs = [(lengths[i] + lengths[j], (i, j)) for k, i in enumerate(taker) for j in taker[:k]]
    for offers, returns in ((gives, backs), (singles, pairs)):
        for given, items in offers:
            for back, returned in returns:
                if best[0] < given - back <= free:
                    best = (given - back, items, returned)
                    if best[0] == free:
                        return best
    return best


def swap_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty the least filled bins by exchanges that raise the sum of squared fills.

    The least filled bin gives to fuller ones, so each exchange raises that
    sum. The search ends at the lower bound or when no exchange is left.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    order = sorted(range(len(bins)), key=lambda b: -fill[b])
    least = -(-sum(fill) // capacity)
    while len(order) > least:
        giver = order[-1]
        changed = False
        for taker in order[:-1]:
            free = capacity - fill[taker]
            if not free or fill[taker] < fill[giver]:
                continue
            gain, given, back = _best_exchange(bins[giver], bins[taker], free, lengths)
            if gain:
                bins[giver] = [i for i in bins[giver] if i not in given] + list(back)
                bins[taker] = [i for i in bins[taker] if i not in back] + list(given)
                fill[giver] -= gain
                fill[taker] += gain
                changed = True
                if not bins[giver]:
                    break
        if not bins[giver]:
            order.pop()
        elif not changed:
            break
        order.sort(key=lambda b: -fill[b])
    return [bins[b] for b in order]


def pack(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset in it) of each item; no item may be longer than `capacity`."""
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for b, items in enumerate(swap_search(best_fit(lengths, capacity), lengths, capacity)):
        at = 0
        for i in items:
            place[i], offset[i] = b, at
            at += lengths[i]
    return place, offset


def pack_pieces(pieces: DataFrame, n_pieces: int, capacity: int = SEQUENCE_TOKENS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """`pieces` (PIECES) with the sequence_id and offset each is placed at.

    `n_pieces`, about the number of rows, sets how many groups are packed side
    by side. Rows are dealt by their order in their partition, never by
    content, so repeated rows spread evenly.
    """
    groups = max(1, round(n_pieces / group_rows))
    # Spark deals the rows itself: a second Python step behind the tokenizing one would double the workers, each with its own known words.
    place_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    slot = (F.spark_partition_id().cast("long") * 7919 + place_in_partition) % groups

    def place(group: pa.Table) -> pa.Table:
        order = group.sort_by([(c, "ascending") for c in ("doc_id", "piece", "length", "ids_crc32")])
        bins, offsets = pack(order.column("length").to_pylist(), capacity)
        sequences = (order.column("slot").to_numpy() << 32) + bins
        return order.drop_columns(["slot"]).append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))

    return pieces.withColumn("slot", slot).groupBy("slot").applyInArrow(place, f"{PIECES}, sequence_id long, offset long")


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The definition of a public tokenizer; `folder` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's pieces, packed into sequences of at most `length` ids."""
    return pack_pieces(token_pieces(docs, tokenizer_json, length), docs.count(), length)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed for training: one row per piece with its sequence and offset."""
    return pack_documents(read_documents(spark, data_dir), read_tokenizer())
