"""Detect and collapse periodic word runs, such as looping generator output or a menu pasted fifty times.

A run is a maximal span of words with smallest period q. If it contains at least three periods, then for the power of
two b with b <= q < 2b, its first aligned block of b words occurs again q words later. Each dyadic block is therefore
searched for at offsets between b and 2b words. This is internal pattern matching (Kociumaka et al., 2015): the
occurrences form an arithmetic progression, determined by two range-successor queries over the suffix array. Each
progression yields at most two candidate periods, which are then extended in both directions.

Texts are processed within their input partitions in batches of about 1 MB, with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, size, when

from modelyard.functions.columns import col
from modelyard.llm.documents import (
    select_id_and_text,
    make_batched_text_udf,
    text_or_empty,
)
from modelyard.llm.suffix_index import ABSENT, SuffixArray, WaveletTree

RUN_ANALYSIS_SCHEMA = "n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size of a reported run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_repeats < 3:
            raise ValueError("a run needs at least one word and three repeats")

    @property
    def lowest_level(self) -> int:
        """The lowest level to search: a 2^level-word block plus one period fits in any run with a shorter period."""
        return ((self.min_words + 2) // 3).bit_length() - 1


def find_runs(
    docs: DataFrame,
    rules: RunThresholds = RunThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row, including duplicates and null ids.

    ``runs`` holds each run's start (0-based word offset), length and period, sorted by start and then period; runs may
    overlap and nest. ``collapsed`` drops the words after each run's first period and joins the rest with single spaces.
    Null and blank texts have no words or runs and collapse to an empty string. Long texts are not truncated and need
    about 100 bytes of memory per word. Other columns are ignored, and empty input returns no rows.
    """
    analyse_udf = make_batched_text_udf(
        docs.sparkSession, partial(analyse_texts, rules), RUN_ANALYSIS_SCHEMA
    )
    analysis_df = select_id_and_text(docs, id_column, text_column).select(
        "doc_id", analyse_udf("text").alias("found")
    )
    return analysis_df.select("doc_id", "found.*")


def collapse_runs(
    docs: DataFrame, rules: RunThresholds = RunThresholds(), text_column: str = "text"
) -> DataFrame:
    """Collapse the runs in each text, keeping all rows and columns. Nulls and texts without runs are unchanged."""
    analysis = make_batched_text_udf(
        docs.sparkSession, partial(analyse_texts, rules), RUN_ANALYSIS_SCHEMA
    )(text_or_empty(text_column))
    return docs.withColumn(
        text_column,
        when(size(analysis.runs) > 0, analysis.collapsed).otherwise(col(text_column)),
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length / period ratio, or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def analyse_texts(rules: RunThresholds, texts: pa.Array) -> pa.StructArray:
    """Return a ``RUN_ANALYSIS_SCHEMA`` struct for each text. Texts must be non-null."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_offsets = text_indices.searchsorted(np.arange(len(texts) + 1))

    starts, ends, periods = find_maximal_runs(
        _symbols(words, text_indices, word_offsets), rules
    )
    # Each preceding text's sentinel shifts symbol positions by one relative to word positions.
    run_text_indices = (word_offsets + np.arange(len(word_offsets))).searchsorted(
        starts, "right"
    ) - 1
    starts, ends = starts - run_text_indices, ends - run_text_indices
    runs = _to_struct_array(
        start=starts - word_offsets[run_text_indices],
        length=ends - starts,
        period=periods,
    )

    drop_start_counts, drop_end_counts = (
        np.bincount(positions, minlength=len(words) + 1)
        for positions in (starts + periods, ends)
    )
    retained_indices = np.flatnonzero(
        np.cumsum(drop_start_counts - drop_end_counts)[:-1] == 0
    )
    retained_words = pa.ListArray.from_arrays(
        retained_indices.searchsorted(word_offsets), words.take(retained_indices)
    )
    return _to_struct_array(
        n_words=np.diff(word_offsets),
        runs=pa.ListArray.from_arrays(
            run_text_indices.searchsorted(np.arange(len(word_offsets))), runs
        ),
        collapsed=pc.binary_join(retained_words, pa.scalar(" ", words.type)),
    )


def _to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _symbols(
    words: pa.Array, text_indices: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Encode words as integers, ending each text with a sentinel. Texts share no symbols, so runs cannot span them."""
    encoded = words.dictionary_encode()
    symbols = np.repeat(
        np.arange(len(word_offsets) - 1) * (len(encoded.dictionary) + 1),
        np.diff(word_offsets) + 1,
    )
    symbols[np.arange(len(words)) + text_indices] += encoded.indices.to_numpy() + 1
    return symbols


def find_maximal_runs(symbols: np.ndarray, rules: RunThresholds) -> np.ndarray:
    """Return the starts, ends and periods of all runs, sorted by start and period. The last symbol must be unique."""
    suffix_array = SuffixArray(symbols)
    anchors, periods = _find_candidate_periods(suffix_array, rules.lowest_level)
    starts, ends = suffix_array.periodic_stretches(anchors, periods)
    meets_thresholds = ends - starts >= np.maximum(
        rules.min_words, rules.min_repeats * periods
    )
    runs = np.stack([starts, ends, periods])[:, meets_thresholds]
    # Deduplicate: the same span is found from each of its blocks, and also with multiples of its period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_repeated_blocks(suffix_array: SuffixArray, lowest_level: int) -> np.ndarray:
    """Return the start, size and suffix array range of every aligned dyadic block that occurs more than once."""
    blocks = [np.empty((4, 0), np.int64)]
    for level in range(lowest_level, suffix_array.n_levels - 1):
        starts = np.arange(0, len(suffix_array.slots), 2**level)
        lows, highs = suffix_array.block_ranges(starts, level)
        blocks.append(
            np.stack([starts, np.full_like(starts, 2**level), lows, highs])[
                :, highs - lows > 1
            ]
        )
    return np.hstack(blocks)


def _find_candidate_periods(suffix_array: SuffixArray, lowest_level: int) -> np.ndarray:
    """Return candidate block starts and periods. Every run's smallest period appears with a block inside that run."""
    blocks = _find_repeated_blocks(suffix_array, lowest_level)
    repeated_ranks = suffix_array.repeated_slots(lowest_level)
    # Suffixes with a unique prefix never fall in a repeated block's range, so exclude them from the tree.
    tree, (starts, sizes), ranges = (
        WaveletTree(suffix_array.suffixes[repeated_ranks]),
        blocks[:2],
        repeated_ranks.searchsorted(blocks[2:]),
    )

    def find_next_occurrences(
        block_indices: np.ndarray, min_distance: np.ndarray | int, size_factor: int
    ) -> np.ndarray:
        """Return each block's smallest occurrence distance in ``[min_distance, size_factor * size)``, or ABSENT."""
        distances = (
            tree.successors(
                ranges[:, block_indices], starts[block_indices] + min_distance
            )
            - starts[block_indices]
        )
        return np.where(
            (distances > 0) & (distances < size_factor * sizes[block_indices]),
            distances,
            ABSENT,
        )

    # If a block contains a full period, its next occurrence is exactly one period later.
    smallest_blocks = np.flatnonzero(sizes == 2**lowest_level)
    candidates = [(smallest_blocks, find_next_occurrences(smallest_blocks, 1, 1))]

    first_distances = find_next_occurrences(np.arange(len(starts)), sizes, 2)
    matched_blocks = np.flatnonzero(first_distances != ABSENT)
    second_distances = find_next_occurrences(
        matched_blocks, first_distances[matched_blocks] + 1, 2
    )
    single_match_blocks = matched_blocks[second_distances == ABSENT]
    multi_match_blocks = matched_blocks[second_distances != ABSENT]
    candidates.append((single_match_blocks, first_distances[single_match_blocks]))

    # The step of a progression is a period of the block itself. A longer period must map the start or end of the
    # step-periodic span around the block onto the corresponding boundary of the span around the occurrences.
    steps = (
        second_distances[second_distances != ABSENT]
        - first_distances[multi_match_blocks]
    )
    block_starts = starts[multi_match_blocks]
    for boundaries in suffix_array.periodic_stretches(
        np.append(block_starts, block_starts + first_distances[multi_match_blocks]),
        np.tile(steps, 2),
    ):
        distances = (
            boundaries[len(multi_match_blocks) :]
            - boundaries[: len(multi_match_blocks)]
        )
        in_range = (distances // sizes[multi_match_blocks] == 1) & (
            block_starts + distances < len(suffix_array.slots)
        )
        candidates.append((multi_match_blocks[in_range], distances[in_range]))

    candidate_blocks, periods = np.hstack(candidates)
    return np.stack([starts[candidate_blocks], periods])[:, periods != ABSENT]
