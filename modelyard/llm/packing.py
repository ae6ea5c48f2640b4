"""Pack tokenized documents into training windows using Sum-of-Squares bin packing (Csirik et al., 2006).

Documents are partitioned into groups by id in a single shuffle. Each group is tokenized and packed independently in a
streaming pass, so a task holds only one group's open windows in memory, at most one per document.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from modelyard.llm.bpe import ID_TYPE, encoder
from modelyard.llm.documents import (
    DOCUMENTS_PER_GROUP,
    partition_into_groups,
    schema_with_doc_id,
)
from modelyard.plans.tasks import ship_package

PIECE_COLUMNS = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
SEQUENCES_PER_GROUP = 2**32
TOKENS_PER_BATCH = 2**21


class Piece(NamedTuple):
    doc_id: Any
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


type Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window_tokens: int = 1024,
    end_id: int = 0,
    min_cut: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_size: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Return one row per document piece, with ``doc_id`` and ``PIECE_COLUMNS``. Every token is in exactly one piece.

    ``end_id`` is appended to each document, so null or empty text yields one token. Duplicate rows are each packed.
    ``start`` is the piece's position in the document, and ``offset`` is its position in window ``sequence_id``. A long
    document fills whole windows, and its remainder is packed like a short document. Otherwise, documents are split only
    to fill gaps of at least ``min_cut`` tokens in windows still open at the end of a group of about ``group_size``
    documents. Set ``min_cut`` to ``window_tokens`` to disable these splits.

    The output is deterministic regardless of row order, file layout or cluster. Window ids are not consecutive.
    Null ids are treated like any other id. Other columns are ignored, and empty input returns no rows.
    """
    if window_tokens < 1 or min_cut < 1:
        raise ValueError("window_tokens and min_cut must be positive")
    texts = partition_into_groups(docs, id_column, text_column, group_size)
    schema = schema_with_doc_id(texts, PIECE_COLUMNS)
    encode = encoder(docs.sparkSession, tokenizer_path)
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Any, bytes]]:
        for batch in filter(len, batches):
            for row_slice, encoded in encode(batch["text"]):
                yield from zip(
                    batch["group"][row_slice].to_pylist(),
                    batch["doc_id"][row_slice].to_pylist(),
                    encoded.to_pylist(),
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_id, group_docs in groupby(tokenize_batches(batches), itemgetter(0)):
            windows = SumOfSquaresPacker(window_tokens, min_cut).pack(
                (doc_id, ids + eos_bytes) for _, doc_id, ids in group_docs
            )
            for rows in batched(
                _piece_rows(windows, group_id),
                max(1, TOKENS_PER_BATCH // window_tokens),
            ):
                yield pa.record_batch(list(zip(*rows)), schema=to_arrow_schema(schema))

    ship_package(docs.sparkSession)
    return texts.mapInArrow(pack_partition, schema)


class SumOfSquaresPacker:
    """Online bin packer that balances open windows across fill levels, so most piece sizes can fill a window exactly."""

    def __init__(self, capacity: int, min_cut: int):
        self._capacity, self._min_cut = capacity, min_cut
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows_at: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, size: int) -> int:
        """Return the fill level (0 for a new window) that minimizes the sum of squared counts. Ties go to the fullest."""
        candidate_counts = self.counts[: self._capacity - size + 1]
        cost_delta = np.where(candidate_counts > 0, 1 - 2 * candidate_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * self.counts[size:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, doc_id: Any, ids: bytes) -> Iterator[Window]:
        """Add a document and yield any windows that become full."""
        document = Piece(doc_id, 0, len(ids) // ID_TYPE.itemsize, ids)
        for start in range(0, document.length, self._capacity):
            piece = document.part(start, start + self._capacity)
            level = (
                self.best_level(piece.length) if piece.length < self._capacity else 0
            )
            window = self._take(level) if level else []
            window.append(piece)
            if level + piece.length == self._capacity:
                yield window
            else:
                self._put(window, level + piece.length)

    def pack(self, documents: Iterable[tuple[Any, bytes]]) -> Iterator[Window]:
        for doc_id, ids in documents:
            yield from self.add(doc_id, ids)
        yield from self.close_all()

    def close_all(self) -> Iterator[Window]:
        """Flush the open windows, fullest first, filling their gaps with pieces from the emptiest."""
        levels = np.repeat(np.arange(len(self.counts)), self.counts).tolist()
        open_windows = deque(self._take(level) for level in levels)
        while open_windows:
            window = open_windows.pop()
            gap = self._capacity - sum(piece.length for piece in window)
            while open_windows and gap >= min(
                self._min_cut, open_windows[0][-1].length
            ):
                piece = open_windows[0].pop()
                window.append(piece.part(0, gap))
                if piece.length > gap:
                    open_windows[0].append(piece.part(gap, piece.length))
                elif not open_windows[0]:
                    open_windows.popleft()
                gap -= window[-1].length
            yield window

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        return self._windows_at[level].pop()

    def _put(self, window: Window, level: int) -> None:
        self.counts[level] += 1
        self._windows_at[level].append(window)


def _piece_rows(windows: Iterable[Window], group_id: int) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, group_id * SEQUENCES_PER_GROUP):
        offset = 0
        for piece in window:
            yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, piece.ids
            offset += piece.length
