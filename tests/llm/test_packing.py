import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from modelyard.llm import jobs
from modelyard.llm.packing import (
    SEQUENCES_PER_GROUP,
    SumOfSquaresPacker,
    pack_documents,
)
from modelyard.llm.vocabulary import resolve_tokenizer_path
from tests.compare import read_pandas
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose


def tokenize_texts(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def check_contiguous_totals(pieces, group_col, offset_col):
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == totals[piece[group_col]] and piece.length > 0
        totals[piece[group_col]] += piece.length
    return totals


def test_every_token_is_in_exactly_one_piece(documents):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(0, 20_000),
                " a" * 63,
                " a" * 64,
                *(generate_prose(n, n) for n in range(90)),
            ]
        )
    )
    texts[None] = "no id"
    pieces = pack_documents(
        documents(texts.items()),
        resolve_tokenizer_path(jobs.BYTE_TOKENIZER),
        64,
        min_cut=4,
    ).collect()
    token_ids = tokenize_texts(texts)
    assert check_contiguous_totals(pieces, "doc_id", "start") == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert max(check_contiguous_totals(pieces, "sequence_id", "offset").values()) == 64
    for piece in pieces:
        assert (
            np.frombuffer(piece.ids, "<u4").tolist()
            == token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])


def test_packing_keeps_duplicate_rows_and_handles_empty_input(documents):
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    assert [
        row.offset
        for row in pack_documents(
            documents([(1, "hello")] * 3), tokenizer_path
        ).collect()
    ] == [0, 2, 4]
    assert pack_documents(documents([]), tokenizer_path).count() == 0


def test_each_placement_minimises_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(20, min_cut=20)

    def placement_cost(level, size):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for doc_id in range(2000):
        size = rng.randint(1, 19)
        min_cost = min(
            placement_cost(level, size)
            for level in range(21 - size)
            if level == 0 or packer.counts[level]
        )
        list(packer.add(doc_id, bytes(4 * size)))
        assert (packer.counts**2).sum() == min_cost
    assert all(piece.start == 0 for window in packer.close_all() for piece in window)


def test_open_windows_stay_bounded_when_no_two_documents_fit(documents):
    docs = documents(
        [(doc_id, " a" * 5) for doc_id in range(300)] + [(None, " a" * 5)] * 200
    )
    pieces = pack_documents(
        docs, resolve_tokenizer_path(jobs.BYTE_TOKENIZER), 10, min_cut=1, group_size=16
    ).collect()
    group_sizes = Counter(
        piece.sequence_id // SEQUENCES_PER_GROUP for piece in pieces if piece.start == 0
    )
    assert len(group_sizes) == 32 and max(group_sizes.values()) <= 32
    assert (
        sum(piece.length for piece in pieces) == 3000
        and len({piece.sequence_id for piece in pieces}) < 340
    )


def test_packing_is_independent_of_row_order_and_parallelism(documents, monkeypatch):
    def collect_pieces(rows, n_partitions, n_cores):
        monkeypatch.setattr("modelyard.llm.documents.core_count", lambda _: n_cores)
        docs = documents(rows).repartition(n_partitions)
        return sorted(
            pack_documents(
                docs, resolve_tokenizer_path(jobs.BYTE_TOKENIZER), 64, group_size=8
            ).collect()
        )

    rows = [(min(i, 80), f"{i} " * (i % 37)) for i in range(100)]
    assert collect_pieces(rows, 1, 2) == collect_pieces(rows[::-1], 5, 8)


def test_packing_job_keeps_padding_below_one_percent(spark, data):
    pieces = jobs.packed_pieces(spark, data).coalesce(1).collect()
    token_ids = tokenize_texts(
        read_pandas(data, "documents").set_index("doc_id").text.to_dict()
    )
    lengths = check_contiguous_totals(pieces, "sequence_id", "offset").values()
    assert (
        sum(lengths) == sum(map(len, token_ids.values())) > 0.99 * 1024 * len(lengths)
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
