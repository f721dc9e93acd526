"""Token ids of a corpus in ORC files that can be read stripe by stripe.

``write_tokens`` encodes texts and writes one row per document, in document order: ORC stores the id
lists with integer run-length encoding, keeps row indexes for each stretch of rows and a Bloom filter of
``doc_id`` for each, so a reader takes whole stripes in parallel and skips those without the documents
it wants. ``read_tokens`` adds where each document starts in the stream of all ids.

Encoding a word costs far more than finding it again, and a tokenizer that splits at white space encodes
a word alike wherever it stands. Texts are therefore cut before white space, and each distinct piece is
encoded once while a worker remembers it.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import new_path
from ledgerlake.llm.words import WHITESPACE, byte_values, texts, words

END_ID = 0
#: Remembered pieces (a power of two) and ids of one Python worker: 40 and 64 MB at most.
PIECES, IDS = 1 << 21, 1 << 24
#: First bytes of the characters among which Unicode's other white space is; two bytes long after 0xC2, else three.
_LEAD = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: Pieces are joined to texts of about this length.
JOINED_BYTES = 1 << 15

_ALL_BYTES = byte_values(b"")
_WHITE, _LETTER, _MARK = (np.array([f(chr(b)) for b in range(128)] + [False] * 128) for f in (lambda c: ord(c) in WHITESPACE, str.isalpha, lambda c: c in "!\"#$%&'()*+,-./:;=?@"))


class PieceEncoder:
    """Encodes runs of texts with a byte-level tokenizer, remembering pieces up to a fixed size."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.bytes_of = np.zeros(self.tokenizer.get_vocab_size(with_added_tokens=True), np.int64)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.bytes_of[i] = len(added[i].encode()) if i in added else len(token)
        self.forget()

    def forget(self) -> None:
        self.key = np.zeros(PIECES, np.uint64)
        self.begin = np.zeros(PIECES, np.int64)
        self.count = np.zeros(PIECES, np.int32)
        self.ids = np.empty(IDS, np.int32)
        self.used = 0

    def _keep(self, ids: np.ndarray) -> int:
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(len(ids), np.int32)])
        begin, self.used = self.used, self.used + len(ids)
        self.ids[begin : self.used] = ids
        return begin

    def _encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct pieces of ``data``, where in them each piece begins and how many it has.

        Pieces that begin with white space and end with something else don't touch when they are
        joined, so thousands are encoded as one text; a line feed goes before the other beginnings.
        """
        alone = _WHITE[data[end - 1]] | _LEAD[data[start]] | (data[end - 2] == 0xC2) | (_LEAD[data[end - 3]] & (data[end - 3] > 0xC2))
        joined = np.flatnonzero(~alone)
        feed = (~_WHITE[data[start[joined]]]).astype(np.int64)
        length = end[joined] - start[joined]
        ends = np.cumsum(length + feed)
        text = np.full(int(ends[-1]) if len(ends) else 0, 10, np.uint8)
        steps = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
        text[np.repeat(ends - length, length) + steps] = data[np.repeat(start[joined], length) + steps]
        cuts = np.append(0, ends[np.unique(np.searchsorted(ends, np.arange(JOINED_BYTES, len(text) + JOINED_BYTES, JOINED_BYTES)).clip(max=len(ends) - 1))]) if len(ends) else [0]
        found = self.tokenizer.encode_batch_fast([text[i:j].tobytes().decode() for i, j in zip(cuts[:-1], cuts[1:], strict=True)], add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.int32), *(np.array(e.ids, np.int32) for e in found)])
        reached = np.cumsum(self.bytes_of[ids])
        last = np.searchsorted(reached, ends)
        begin, count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int32)
        if len(reached) and (reached[-1] != len(text) or not np.array_equal(reached[last], ends)):
            alone[:], ids = True, ids[:0]  # a tokenizer that alters text or joins pieces
        else:
            begin[joined] = np.append(0, last[:-1] + 1)[: len(last)] + feed
            count[joined] = last + 1 - begin[joined]
        alone = np.flatnonzero(alone)
        single = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast([data[start[i] : end[i]].tobytes().decode() for i in alone], add_special_tokens=False)]
        count[alone] = [len(x) for x in single]
        begin[alone] = len(ids) + np.cumsum(count[alone]) - count[alone]
        return np.concatenate([ids, *single]), begin, count

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces begin: at every text, before white space that follows something else, and
        before a mark that follows a letter (but for marks that special tokens have). White space beyond
        ASCII may belong to the same run, so no cut follows a character that may be such."""
        white = _WHITE[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = white[1:] & ~white[:-1] | _MARK[data[1:]] & _LETTER[data[:-1]]
        cut[2:] &= data[:-2] != 0xC2
        cut[3:] &= ~_LEAD[data[:-3]] | (data[:-3] == 0xC2)
        cut[offsets[offsets < len(data)]] = True
        return np.flatnonzero(cut)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts that lie in ``data`` between ``offsets``, and where each text's ids begin."""
        if self.used > IDS // 2:
            self.forget()
        start = self._cuts(data, offsets)
        end = np.append(start[1:], len(data)) if len(start) else start
        hashes = piece_hashes(data, start, end)
        slot = (hashes & np.uint64(PIECES - 1)).astype(np.int64)
        begin, count = self.begin[slot], self.count[slot]
        new = np.flatnonzero((self.key[slot] != hashes) | (count == 0))
        if len(new):
            _, at, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[at]
            ids, where, n = self._encode(data, start[first], end[first])
            where += self._keep(ids)
            begin[new], count[new] = where[back], n[back]
            self.key[slot[first]], self.begin[slot[first]], self.count[slot[first]] = hashes[first], where, n
        done = np.cumsum(count, dtype=np.int64)
        total = int(done[-1]) if len(done) else 0
        ids = self.ids[np.repeat(begin - done + count, count) + np.arange(total)]
        return ids, np.append(0, done)[np.searchsorted(start, offsets)]


def piece_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges that follow each other."""
    return words(data, np.append(start, len(data)), _ALL_BYTES).hash if len(start) else np.empty(0, np.uint64)


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)


def _encode_partition(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder, part, at = _encoder(tokenizer), TaskContext.get().partitionId(), 0
    for batch in batches:
        for row, after, data, offsets in texts(batch.column("text")):
            ids, first = encoder.encode(data, offsets)
            with_end = np.insert(ids, first[1:], END_ID)
            first = first + np.arange(len(first))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, after - row),
                    pa.array(np.full(after - row, part, np.int32)),
                    pa.array(at + first[:-1]),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(with_end)),
                ],
                ["doc_id", "part", "part_start", "ids"],
            )
            at += int(first[-1])


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Write the ids of each text (null counts as empty), closed by id 0, to ORC files under ``path``.

    Files follow each other in order of ``doc_id``; repeated rows are all written. ``part`` numbers the
    stretches that were written by one task and ``part_start`` counts the ids before a document in its
    stretch. An empty table gives files without rows. Only ``doc_id`` and ``text`` are read.
    """
    order = ["doc_id", F.xxhash64("text")]
    (
        docs.select("doc_id", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(functools.partial(_encode_partition, tokenizer=tokenizer), "doc_id long, part int, part_start long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", "1000")
        .orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents as (doc_id, start, ids), ``start`` counting all ids before a document.

    Only one total per written stretch is added up across the table.
    """
    rows = spark.read.schema("doc_id long, part int, part_start long, ids array<int>").orc(path)
    totals = rows.groupBy("part").agg(F.max(F.col("part_start") + F.size("ids")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        first = np.asarray(ids.offsets)
        values = np.asarray(ids.values).astype("<u4", copy=False)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(first).astype(np.int64)), pa.array([zlib.crc32(values[a:b]) for a, b in zip(first[:-1], first[1:])], pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_summary(tokens: DataFrame) -> DataFrame:
    """Length and CRC-32 (of the ids as little-endian 32-bit integers) of each document's ids."""
    return tokens.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to the shared folder and describe them as read back."""
    path = new_path(spark, "tokens")
    write_tokens(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_summary(read_tokens(spark, path))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token files of the whole ``documents`` table: place, length and checksum of each document's ids."""
    return encode_documents(spark, spark.read.parquet(f"{root}/documents.parquet"))
