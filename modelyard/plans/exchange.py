"""Fit per-id parameters, such as a weight per level or a vector per name, without reshuffling the data.

Rows are partitioned into blocks once. In each sweep (one pass over the data), a block receives parameters only for the
ids it references and returns one row of sums per id, so a hot id costs no more than a rare one.

If all parameters fit in a broadcast, the driver holds them. Otherwise they are partitioned into slices on the
executors, each with a routing table of the rows needed by each pack (a partition of blocks), as in MLlib's alternating
least squares. A sweep then shuffles only parameters and sums, once per pack and id. Its result is checkpointed, and the
previous sweep's files are deleted. Both strategies compute the same result.

If a sweep reads the entire state it writes, each pack locally updates (settles) the ids that no other pack references,
so their sums are never shuffled.
"""

from __future__ import annotations

import math
import sys
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from modelyard.plans.passes import (
    PACKED,
    BlockDataset,
    add_up,
    lists_to_matrix,
    matrix_to_lists,
    merge_all,
    serialize,
    unpickled,
)
from modelyard.plans.sizing import (
    ROWS_PER_TASK,
    core_count,
    fits_in_memory,
    create_local_dataframe,
)
from modelyard.plans.tasks import freeze_loaded_modules, map_batches
from modelyard.plans.workspace import get_shared_folder

NUMBERS_PER_BLOCK = 2**23
NUMBERS_PER_SLICE = 2**22
# A task processes a pack one block at a time. Each id is shuffled once per pack, so use a few large packs.
NUMBERS_PER_PACK = 2**25
BLOCKS_PER_PACK = 32
MIN_PACKS = 4
VALUES = "id bigint, values array<double>"
ALL = slice(None)

type Summary = Sequence[float | np.ndarray]
type Read = slice | Callable[[np.ndarray], np.ndarray]
type CountedIds = Sequence[tuple[Column, int]]
type Work = Callable[..., tuple[np.ndarray, Summary]]
type Settle = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, Summary]]


@dataclass(frozen=True)
class Block:
    """A columnar batch of rows. Id columns are dictionary-encoded as indices into the block's distinct ``ids``.

    A null id maps to one past the last index. Its parameters are always zero, and its sums are discarded.
    """

    columns: dict[str, np.ndarray]
    ids: dict[str, np.ndarray]

    @classmethod
    def of(
        cls,
        id_columns: Sequence[str],
        prepare: Mapping[str, Callable],
        batch: pa.RecordBatch,
    ) -> Block:
        block = cls({}, {})
        for name, values in zip(batch.schema.names, batch.columns):
            is_list = pa.types.is_list(values.type)
            flat = values.flatten() if is_list else values
            if name in id_columns:
                null_id = np.iinfo(np.int64).max
                ids, flat = np.unique(
                    flat.cast(pa.int64()).fill_null(null_id).to_numpy(),
                    return_inverse=True,
                )
                block.ids[name], flat = ids[ids != null_id], flat.astype(np.int32)
            block.columns[name] = (
                np.asarray(flat).reshape(len(batch), -1)
                if is_list
                else np.asarray(flat)
            )
        block.columns.update(
            {name: transform(block[name]) for name, transform in prepare.items()}
        )
        return block

    def __getitem__(self, name: str) -> np.ndarray:
        return self.columns[name]

    def sums(self, name: str, terms: Iterable[np.ndarray | float]) -> np.ndarray:
        """Sum each term by id, returning one column per term. Terms must broadcast to the id column's shape."""
        shape = self[name].shape
        indices = self[name].ravel().astype(np.intp)
        flat_terms = (np.broadcast_to(term, shape).ravel() for term in terms)
        return np.column_stack(
            [np.bincount(indices, term, len(self.ids[name]) + 1) for term in flat_terms]
        )


class Exchange(ABC):
    """Blocks of rows, plus a state matrix for each id column with one row per id.

    Callbacks must process state rows independently, since they may receive any subset of them. Use as a context
    manager to release the cache on exit.
    """

    @staticmethod
    def over(
        df: DataFrame,
        n_rows: int,
        n_ids: Mapping[str, int],
        values_per_row: int,
        values_per_id: int,
        keys: Sequence[Column | str] = (),
        prepare: Mapping[str, Callable[[np.ndarray], np.ndarray]] | None = None,
        near: Mapping[str, CountedIds] | None = None,
    ) -> Exchange:
        """Partition numeric rows, evenly or by ``keys``. Columns in ``n_ids`` hold ids or arrays of ids.

        Ids are zero-based, and each must occur at least once. ``values_per_row`` and ``values_per_id`` describe a
        sweep's working set and size the blocks and slices. ``prepare`` transforms columns once, before caching.

        ``near`` maps each column that sweeps write to scalar id columns and their cardinalities. If parameters must
        be routed, rows sharing those ids are co-located so that each id is shuffled to few tasks.
        """
        state_size = sum(n_ids.values()) * values_per_id
        tasks_for_memory = max(
            n_rows * values_per_row / NUMBERS_PER_BLOCK, state_size / NUMBERS_PER_SLICE
        )
        tasks_for_speed = min(
            n_rows * max(1, values_per_row / 32) / ROWS_PER_TASK, core_count(df)
        )
        n_tasks = math.ceil(max(2, tasks_for_memory, tasks_for_speed))
        to_block = partial(Block.of, list(n_ids), prepare or {})
        if fits_in_memory(8 * state_size):
            return _CachedBlocks(
                df.repartition(n_tasks, *keys), to_block, n_ids, values_per_id
            )

        if near:
            full_packs = n_rows * values_per_row / NUMBERS_PER_PACK
            n_packs = max(math.ceil(full_packs), min(n_tasks, MIN_PACKS))
            blocks_per_pack = max(1, math.ceil(BLOCKS_PER_PACK * full_packs / n_packs))
            partitioned_dfs = {
                (name,): _partition_by_grid(df, ids, n_packs, blocks_per_pack)
                for name, ids in near.items()
            }
        else:
            n_packs, blocks_per_pack, partitioned_dfs = (
                n_tasks,
                1,
                {tuple(n_ids): df.repartition(n_tasks, *keys)},
            )
        return _RoutedExchange(
            partitioned_dfs,
            to_block,
            n_ids,
            blocks_per_pack,
            max(n_packs, math.ceil(state_size / NUMBERS_PER_SLICE)),
        )

    @abstractmethod
    def start(self, name: str, initial: Callable[[np.ndarray], np.ndarray]) -> None:
        """Initialize a state by calling ``initial`` on its ids."""

    @abstractmethod
    def extend(self, name: str, values: DataFrame, width: int) -> None:
        """Append ``width`` columns to a state from a DataFrame with the ``VALUES`` schema. Missing ids get zeros."""

    @abstractmethod
    def update(self, name: str, transform: Callable[[np.ndarray], np.ndarray]) -> None:
        """Apply ``transform`` to a state without triggering a Spark job."""

    @abstractmethod
    def sweep(
        self, reads: Mapping[str, Read], work: Work, writes: str, settle: Settle
    ) -> tuple[Summary, Summary]:
        """Run one pass over the blocks and return the summaries of ``work`` and ``settle``, summed separately.

        ``work(block, *params)`` receives the selected columns of each state in ``reads``, one row per block-local index,
        and returns ``block.sums`` for the id column ``writes``. ``settle(state, sums)`` returns that column's next state.
        ``reads`` may specify a function of the state instead of columns.
        """

    @abstractmethod
    def table(self, name: str, columns: slice = ALL) -> DataFrame:
        """Return the selected state columns as a DataFrame with the ``VALUES`` schema."""

    def __enter__(self) -> Exchange:
        return self

    @abstractmethod
    def __exit__(self, *_) -> None:
        """Release the cached rows. State tables remain readable."""


class _CachedBlocks(Exchange):
    def __init__(
        self,
        partitioned_df: DataFrame,
        to_block: Callable,
        n_ids: Mapping[str, int],
        values_per_id: int,
    ):
        self._spark = partitioned_df.sparkSession
        self._n_ids = dict(n_ids)
        self._numbers_per_id = values_per_id
        self._blocks = BlockDataset.of(partitioned_df, to_block, min_rows=sys.maxsize)
        self._states: dict[str, np.ndarray] = {}

    def start(self, name: str, initial: Callable[[np.ndarray], np.ndarray]) -> None:
        self._states[name] = initial(np.arange(self._n_ids[name]))

    def extend(self, name: str, values: DataFrame, width: int) -> None:
        batches = filter(len, values.toArrow().to_batches())
        parts = (
            (batch["id"].to_numpy(), lists_to_matrix(batch["values"]))
            for batch in batches
        )
        self._states[name] = _extend_state(self._states[name], width, parts)

    def update(self, name: str, transform: Callable[[np.ndarray], np.ndarray]) -> None:
        self._states[name] = transform(self._states[name])

    def sweep(
        self, reads: Mapping[str, Read], work: Work, writes: str, settle: Settle
    ) -> tuple[Summary, Summary]:
        params_by_name = {
            name: _read(self._states[name], read) for name, read in reads.items()
        }
        n_ids = self._n_ids[writes]

        def process_block(block: Block) -> list:
            sums, summary = work(
                block,
                *[
                    _append_zero_row(params[block.ids[name]])
                    for name, params in params_by_name.items()
                ],
            )
            sums_by_id = np.zeros((n_ids, sums.shape[1]))
            sums_by_id[block.ids[writes]] = sums[:-1]
            return [sums_by_id, *summary]

        sums, *work_summary = self._blocks.fold(
            process_block, summary_bytes=8 * n_ids * self._numbers_per_id
        )
        self._states[writes], settle_summary = settle(self._states[writes], sums)
        return work_summary, settle_summary

    def table(self, name: str, columns: slice = ALL) -> DataFrame:
        batch = _to_value_batch(
            np.arange(self._n_ids[name]), self._states[name][:, columns]
        )
        return (
            self._spark.createDataFrame(pa.table(batch))
            if len(batch)
            else create_local_dataframe(self._spark, [], VALUES)
        )

    def __exit__(self, *_) -> None:
        self._blocks.release()


class _Layout(NamedTuple):
    """Packs (each a ``_PackHeader`` followed by blocks) and per-slice routing tables of the rows each pack needs."""

    packs: BlockDataset
    routes: BlockDataset


class _PackHeader(NamedTuple):
    """The number of ids a pack references, by id column and slice. A pack's ids are ordered by slice."""

    sizes: dict[str, dict[int, int]]


class _PackReply(NamedTuple):
    """A message from a pack to a slice: the new state of locally updated rows and partial sums for the rest."""

    pack_no: int
    is_settled: np.ndarray
    settled: np.ndarray | None
    sums: np.ndarray
    summaries: tuple[Summary | None, Summary | None]


class _RoutedExchange(Exchange):
    """An exchange with state partitioned by ``id % n_slices`` to spread hot ids. Packs never outnumber slices.

    All RDDs share one partitioner, so a union concatenates matching partitions in order without a shuffle. A task can
    then stream all its inputs through one Python worker, whereas zipping would start a worker per input. A stored
    slice is a tuple whose first element is its state. The state of a slice with no ids becomes None.
    """

    def __init__(
        self,
        partitioned_dfs: Mapping,
        to_block: Callable,
        n_ids: Mapping[str, int],
        blocks_per_pack: int,
        n_slices: int,
    ):
        self._spark = next(iter(partitioned_dfs.values())).sparkSession
        self._n_ids = dict(n_ids)
        self._n_slices = n_slices
        self._layouts: dict[str, _Layout] = {}
        self._stored: dict[str, BlockDataset] = {}
        self._changes: dict[str, tuple[Callable, ...]] = {}
        get_shared_folder(self._spark)
        for names, df in partitioned_dfs.items():
            self._layouts |= dict.fromkeys(
                names, self._lay_out(df, to_block, blocks_per_pack)
            )

    def start(self, name: str, initial: Callable[[np.ndarray], np.ndarray]) -> None:
        n_ids = self._n_ids[name]
        n_slices = self._n_slices
        slice_ids = self._delivered(
            self._spark.sparkContext.parallelize(enumerate(range(n_slices)), 1)
        )
        self._store(
            name,
            lambda _, records: [
                (initial(np.arange(first_id, n_ids, n_slices)),)
                for _, first_id in records
            ],
            slice_ids,
        )

    def extend(self, name: str, values: DataFrame, width: int) -> None:
        batches_df = map_batches(
            values,
            lambda batch: [pa.record_batch({"packed": [serialize(batch)]})],
            PACKED,
        )
        parts = self._delivered(
            batches_df.rdd.flatMap(partial(_values_by_slice, self._n_slices))
        )
        self._store(
            name,
            partial(_extend_slice, self._changes[name], width),
            self._stored[name].rdd,
            parts,
        )

    def update(self, name: str, transform: Callable[[np.ndarray], np.ndarray]) -> None:
        self._changes[name] += (transform,)

    def sweep(
        self, reads: Mapping[str, Read], work: Work, writes: str, settle: Settle
    ) -> tuple[Summary, Summary]:
        def route_state(name: str) -> RDD:
            send = partial(
                _send_rows,
                name,
                self._changes[name],
                reads[name],
                name == writes and reads[name] == ALL,
            )
            return self._delivered(
                _zip_partitions(send, self._stored[name].rdd, routes.rdd)
            )

        packs, routes = self._layouts[writes]
        replies = _zip_partitions(
            partial(_process_pack, list(reads), work, writes, settle),
            *map(route_state, reads),
            packs.rdd,
        )
        inputs = self._stored[writes].rdd, routes.rdd, self._delivered(replies)
        self._store(
            writes,
            partial(_update_slice, writes, self._changes[writes], settle),
            *inputs,
        )
        return tuple(
            merge_all(
                self._stored[writes].rdd.map(lambda result: result[1:]),
                _merge_optional_summaries,
            )
        )

    def table(self, name: str, columns: slice = ALL) -> DataFrame:
        n_slices = self._n_slices
        changes = self._changes[name]

        def serialize_slice(
            number: int, records: Iterator[tuple]
        ) -> Iterator[tuple[bytes]]:
            if (state := _resolve_state(changes, *records)) is not None:
                yield (
                    serialize(
                        _to_value_batch(
                            number + n_slices * np.arange(len(state)), state[:, columns]
                        )
                    ),
                )

        slices_df = self._spark.createDataFrame(
            self._stored[name].rdd.mapPartitionsWithIndex(serialize_slice), PACKED
        )
        return map_batches(
            slices_df, lambda batch: map(unpickled, batch[0].to_pylist()), VALUES
        )

    def __exit__(self, *_) -> None:
        for dataset in set(chain(*self._layouts.values())):
            dataset.discard()
        for stored_state in self._stored.values():
            stored_state.release()

    def _lay_out(
        self, partitioned_df: DataFrame, to_block: Callable, blocks_per_pack: int
    ) -> _Layout:
        def serialize_block(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
            return [pa.record_batch({"packed": [serialize(to_block(batch))]})]

        def key_by_pack(number: int, rows: Iterator) -> Iterator[tuple]:
            return ((number // blocks_per_pack, row.packed) for row in rows)

        blocks = self._delivered(
            map_batches(
                partitioned_df, serialize_block, PACKED, sys.maxsize
            ).rdd.mapPartitionsWithIndex(key_by_pack)
        )
        with BlockDataset(
            _zip_partitions(partial(_find_required_rows, self._n_slices), blocks),
            checkpoint=False,
        ) as required_rows:
            packs = BlockDataset(
                _zip_partitions(
                    partial(_build_pack, self._n_slices), required_rows.rdd, blocks
                )
            )
            routes = BlockDataset(
                _zip_partitions(
                    _build_routing_table,
                    self._delivered(_zip_partitions(_request_rows, required_rows.rdd)),
                )
            )
        blocks.cleanShuffleDependencies()
        return _Layout(packs, routes)

    def _store(self, name: str, build_slice: Callable, *inputs: RDD) -> None:
        """Checkpoint a state's new slices, then delete the previous ones and the last input's shuffle files."""
        previous = self._stored.get(name)
        self._stored[name], self._changes[name] = (
            BlockDataset(_zip_partitions(build_slice, *inputs)),
            (),
        )
        inputs[-1].cleanShuffleDependencies()
        if previous:
            previous.discard()

    def _delivered(self, messages: RDD) -> RDD:
        """Shuffle each (partition index, value) pair to its target partition."""
        # Drop the source partitioner, or Spark would skip the shuffle.
        shuffled = messages.mapPartitions(iter).partitionBy(self._n_slices, int)
        # Shuffled batches use the default serializer. Declaring it saves a union from starting a worker to reserialize.
        return RDD(shuffled._jrdd, messages.context, messages.context.serializer)


def _zip_partitions(func: Callable[[int, Iterator], Iterable], *inputs: RDD) -> RDD:
    def process_partition(number: int, supplied: Iterable) -> Iterator:
        freeze_loaded_modules()
        return iter(func(number, iter(supplied)))

    return reduce(RDD.union, inputs).mapPartitionsWithIndex(
        process_partition, preservesPartitioning=True
    )


def _partition_by_grid(
    df: DataFrame, ids: CountedIds, n_packs: int, blocks_per_pack: int
) -> DataFrame:
    """Range-partition rows into blocks so that packs form a grid over the two highest-cardinality id columns.

    Each id falls in one row or column of the grid. The range key ends with a hash, so a hot id spans several blocks.
    """
    (first, n_first), (second, n_second), *_ = sorted(
        [*ids, *[(lit(0), 1)] * 2], key=lambda pair: -pair[1]
    )
    band = pmod(second, lit(max(1, round(math.sqrt(n_packs * n_second / n_first)))))
    return df.repartitionByRange(
        n_packs * blocks_per_pack, band, first, xxhash64(*df.columns)
    )


def _append_zero_row(matrix: np.ndarray) -> np.ndarray:
    return np.vstack([matrix, np.zeros(matrix.shape[1])])


def _to_value_batch(ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"id": ids, "values": matrix_to_lists(matrix)})


def _read(state: np.ndarray, read: Read) -> np.ndarray:
    return read(state) if callable(read) else state[:, read]


def _extend_state(
    state: np.ndarray, width: int, parts: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    extended = np.hstack([state, np.zeros((len(state), width))])
    for rows, values in parts:
        extended[rows, state.shape[1] :] = values
    return extended


def _resolve_state(
    changes: Sequence[Callable], stored_slice: tuple
) -> np.ndarray | None:
    return (
        None
        if stored_slice[0] is None
        else reduce(lambda state, transform: transform(state), changes, stored_slice[0])
    )


def _indices_by_slice(ids: np.ndarray, n_slices: int) -> dict[int, np.ndarray]:
    """Group the indices of ``ids`` by slice. Empty input still lists slice 0, so the pack receives the row width."""
    order = np.argsort(ids % n_slices, kind="stable")
    parts = np.split(
        order, (ids[order] % n_slices).searchsorted(np.arange(1, n_slices))
    )
    return {
        slice_no: indices for slice_no, indices in enumerate(parts) if len(indices)
    } or {0: order}


def _values_by_slice(n_slices: int, row: tuple[bytes]) -> Iterator[tuple]:
    batch = unpickled(row[0])
    ids = batch["id"].to_numpy()
    values = lists_to_matrix(batch["values"])
    for slice_no, indices in _indices_by_slice(ids, n_slices).items():
        yield slice_no, (ids[indices] // n_slices, values[indices])


def _extend_slice(
    changes: Sequence[Callable], width: int, _: int, supplied: Iterator
) -> Iterator[tuple]:
    state = _resolve_state(changes, next(supplied))
    yield (
        (
            None
            if state is None
            else _extend_state(state, width, (part for _, part in supplied))
        ),
    )


def _find_required_rows(
    n_slices: int, _: int, blocks: Iterator[tuple]
) -> Iterator[dict]:
    """Yield the state row indices a pack references, by id column and slice. Empty partitions yield nothing."""

    def group_by_slice(ids: np.ndarray) -> dict[int, np.ndarray]:
        rows = (ids // n_slices).astype(np.int32)
        return {
            slice_no: rows[indices]
            for slice_no, indices in _indices_by_slice(ids, n_slices).items()
        }

    distinct_ids: dict[str, np.ndarray] = {}
    for _, block in blocks:
        for name, ids in unpickled(block).ids.items():
            merged_ids = np.sort(
                np.append(distinct_ids.get(name, ids[:0]), ids), kind="stable"
            )
            distinct_ids[name] = merged_ids[np.diff(merged_ids, prepend=-1) > 0]
    if distinct_ids:
        yield {name: group_by_slice(ids) for name, ids in distinct_ids.items()}


def _build_pack(n_slices: int, _: int, supplied: Iterator) -> Iterator[tuple]:
    """Yield the pack header, then each block with the pack-local indices of its ids."""
    if (required_rows := next(supplied, None)) is None:
        return
    yield _PackHeader(
        {
            name: {slice_no: len(rows) for slice_no, rows in rows_by_slice.items()}
            for name, rows_by_slice in required_rows.items()
        }
    )
    pack_keys = {
        name: np.concatenate(
            [
                slice_no << 32 | rows.astype(np.int64)
                for slice_no, rows in rows_by_slice.items()
            ]
        )
        for name, rows_by_slice in required_rows.items()
    }
    for block in (unpickled(payload) for _, payload in supplied):
        block_keys = {
            name: ids % n_slices << 32 | ids // n_slices
            for name, ids in block.ids.items()
        }
        yield block, {
            name: pack_keys[name].searchsorted(keys).astype(np.int32)
            for name, keys in block_keys.items()
        }


def _request_rows(number: int, wanted: Iterator[dict]) -> Iterator[tuple]:
    for name, rows_by_slice in chain.from_iterable(map(dict.items, wanted)):
        for slice_no, rows in rows_by_slice.items():
            yield slice_no, (name, number, rows)


def _build_routing_table(_: int, requests: Iterator[tuple]) -> Iterator[dict]:
    routes: dict[str, dict[int, np.ndarray]] = {}
    for _, (name, pack_no, rows) in requests:
        routes.setdefault(name, {})[pack_no] = rows
    yield routes


def _send_rows(
    name: str,
    changes: Sequence[Callable],
    read: Read,
    may_settle: bool,
    number: int,
    supplied: Iterator,
) -> Iterator[tuple]:
    """Yield the state rows each pack needs, with a mask of those it should update locally."""
    stored_slice, routes = supplied
    if name in routes:
        params = _read(_resolve_state(changes, stored_slice), read)
        pack_counts = np.bincount(np.concatenate([*routes[name].values()]))
        for pack_no, rows in routes[name].items():
            yield pack_no, (
                name,
                number,
                params[rows],
                pack_counts[rows] == 1 if may_settle else None,
            )


def _process_pack(
    reads: Sequence[str],
    work: Work,
    writes: str,
    settle: Settle,
    number: int,
    supplied: Iterator,
) -> Iterator[tuple]:
    """Run ``work`` on each block in a pack and yield the sums keyed by slice. Only one slice gets the work summary."""
    received: dict[str, dict[int, np.ndarray]] = {name: {} for name in reads}
    local_masks: dict[int, np.ndarray] = {}
    for item in supplied:
        if isinstance(item, _PackHeader):
            sizes = item.sizes[writes]
            break
        _, (name, slice_no, rows, is_local) = item
        received[name][slice_no] = rows
        if is_local is not None:
            local_masks[slice_no] = is_local
    else:
        return
    params = {
        name: np.concatenate([rows for _, rows in sorted(received.pop(name).items())])
        for name in reads
    }

    sums = summary = None
    for block, indices in supplied:
        block_sums, block_summary = work(
            block, *[_append_zero_row(params[name][indices[name]]) for name in reads]
        )
        if sums is None:
            sums = np.zeros((sum(sizes.values()), block_sums.shape[1]))
        sums[indices[writes]] += block_sums[:-1]
        summary = block_summary if summary is None else add_up(summary, block_summary)

    start = 0
    for i, (slice_no, size) in enumerate(sizes.items()):
        row_range, is_local = slice(start, start := start + size), local_masks.get(
            slice_no, np.zeros(size, bool)
        )
        updated, settle_summary = (
            settle(params[writes][row_range][is_local], sums[row_range][is_local])
            if is_local.any()
            else (None, None)
        )
        work_summary = summary if i == number % len(sizes) else None
        yield slice_no, _PackReply(
            number,
            is_local,
            updated,
            sums[row_range][~is_local],
            (work_summary, settle_summary),
        )


def _update_slice(
    name: str, changes: Sequence[Callable], settle: Settle, _: int, supplied: Iterator
) -> list[tuple]:
    """Return a slice's next state, the merged ``work`` summaries it received, and the ``settle`` summary."""
    stored_slice, routes, *messages = supplied
    if not messages:
        return [(None, None, None)]
    state = _resolve_state(changes, stored_slice)
    replies = sorted((reply for _, reply in messages), key=lambda reply: reply.pack_no)
    sums = np.zeros((len(state), replies[0].sums.shape[1]))
    is_pending = np.ones(len(state), bool)
    updates = []
    for reply in replies:
        rows = routes[name][reply.pack_no]
        sums[rows[~reply.is_settled]] += reply.sums
        if reply.settled is not None:
            is_pending[rows[reply.is_settled]] = False
            updates.append((rows[reply.is_settled], reply.settled))

    summaries = reduce(
        _merge_optional_summaries, (reply.summaries for reply in replies)
    )
    settle_summary = None
    if not updates:
        state, settle_summary = settle(state, sums)
    else:
        if is_pending.any():
            updated, settle_summary = settle(state[is_pending], sums[is_pending])
            updates.append((is_pending, updated))
        state = np.empty((len(state), updates[0][1].shape[1]))
        for rows, updated in updates:
            state[rows] = updated
    return [(state, *_merge_optional_summaries(summaries, (None, settle_summary)))]


def _merge_optional_summaries(
    left: Sequence[Summary | None], right: Sequence[Summary | None]
) -> list[Summary | None]:
    present = (
        [summary for summary in pair if summary is not None]
        for pair in zip(left, right)
    )
    return [reduce(add_up, summaries) if summaries else None for summaries in present]
