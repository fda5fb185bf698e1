"""Pack tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut, everything else stays whole. Pieces
are placed one after the other by best fit: each goes to the open sequence
that it fills most. A fixed number of sequences is open at a time; their free
spaces are bits of one number, so the best fit is its lowest suitable bit. When
one more is opened than allowed, the fullest closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlens.llm.bpe import codec, read_vocabulary
from portlens.llm.word_arrays import small_batches

#: Sequences open at a time in one task.
OPEN_SEQUENCES = 1 << 16


class BestFit:
    """Places lengths into sequences of ``size``, at most ``most_open`` of them open at a time."""

    def __init__(self, size: int, most_open: int = OPEN_SEQUENCES) -> None:
        self.size, self.most_open = size, most_open
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = 0  # bit s is set while a sequence with s free places is open
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence number and offset for a piece of 1 to ``size`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
            if self.open > self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.size - space


def piece_starts(length: int, size: int) -> list[int]:
    """Where to cut a document: whole sequences from its end, what is left comes first."""
    return [0, *range(length % size or size, length, size)]


def tokenized_pieces(docs: DataFrame, vocabulary: str, size: int, end_token: int, id_column: str, text_column: str, keep_tokens: bool) -> DataFrame:
    """One row per piece: the document's id, piece number, start, length, checksum and, if kept, tokens."""
    description = read_vocabulary(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(description, library=True)
        for batch in small_batches(batches):
            ids, bounds = encoder.encode(batch.column(1))
            rows, tokens = [], []
            for row in range(batch.num_rows):
                own = np.append(ids[bounds[row] : bounds[row + 1]], np.uint32(end_token)).astype("<u4")
                starts = piece_starts(len(own), size)
                for number, (start, end) in enumerate(zip(starts, [*starts[1:], len(own)], strict=True)):
                    rows.append((row, number, start, end - start, zlib.crc32(own[start:end])))
                    if keep_tokens:
                        tokens.append(own[start:end].astype(np.int32))
            row, number, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)]
            if keep_tokens:
                columns.append(pa.array(tokens, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "piece", "start", "length", "ids_crc32", *["tokens"] * keep_tokens]
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", tokens array<int>" * keep_tokens
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string")).mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, vocabulary: str, size: int = 1024, end_token: int = 2,
    id_column: str = "doc_id", text_column: str = "text", keep_tokens: bool = False,
) -> DataFrame:
    """Cut documents into pieces of at most ``size`` tokens and give each a place in a sequence.

    Every document is its text's tokens and ``end_token``. Returns the id,
    ``piece`` (from 0), ``start`` in the document, ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset``; with ``keep_tokens`` also ``tokens``. A NULL text counts as an
    empty one, whose only piece is the end token. Repeated rows are packed once
    each; an empty table gives no rows; other columns are not read.

    Pieces are dealt to tasks by hash and packed there from the longest down.
    Only each task's last sequences stay open, so the number of sequences hardly
    depends on how many tasks there are. The order within a task is fixed: a task
    that runs again repeats its result.
    """
    pieces = tokenized_pieces(docs, vocabulary, size, end_token, id_column, text_column, keep_tokens)
    tie = F.xxhash64("id", "piece", "ids_crc32")
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFit(size)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [bins.place(n) for n in batch.column(3).to_pylist()]
            sequence, offset = np.array(placed, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence + first), pa.array(offset)], names)

    ordered = pieces.repartition(tie).sortWithinPartitions(F.desc("length"), tie, "id", "piece")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id bigint, offset bigint"
    return ordered.mapInArrow(place, schema).withColumnRenamed("id", id_column)
