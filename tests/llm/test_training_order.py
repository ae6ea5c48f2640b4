import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from modelyard.llm import jobs, training_order
from modelyard.llm.feistel import permute
from modelyard.llm.training_order import (
    read_sequences,
    shard_name,
    write_training_shards,
)
from modelyard.llm.vocabulary import resolve_tokenizer_path
from tests.compare import read_pandas
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose


def restore_texts(index, shard_dir):
    sequences = list(read_sequences(str(shard_dir)))
    in_source_order = sorted(index, key=lambda row: row.sequence_number)
    token_ids = [
        token
        for row in in_source_order
        for token in sequences[row.slot][: row.n_tokens].tolist()
    ]
    text = Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER)).decode(
        token_ids, skip_special_tokens=False
    )
    return sorted(text.split("<|endoftext|>")[:-1])


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(permute(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_uncorrelated_and_depends_only_on_key_and_size():
    indices = np.arange(5000)
    first = permute(indices, 5000, "one")
    second = permute(indices, 5000, "two")
    assert (
        np.abs(
            np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.05
    )
    assert permute(indices[77:80], 5000, "one").tolist() == first[77:80].tolist()
    assert permute(indices, 2**62 + 1, "one").min() > 2**40


def test_shards_contain_every_document_and_reads_resume_at_any_slot(
    documents, tmp_path, many_partitions
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 5000)]),
        (4, "a"),
        (None, "no id"),
    ]
    options = {
        "sequence_tokens": 32,
        "sequences_per_shard": 25,
        "end_id": jobs.END_OF_TEXT_ID,
    }
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    index = sorted(
        write_training_shards(
            documents(rows), tokenizer_path, str(tmp_path), **options
        ).collect()
    )
    assert restore_texts(index, tmp_path) == sorted(text or "" for _, text in rows)
    sequence_numbers = np.array([row.sequence_number for row in index])
    assert (
        permute(sequence_numbers, len(index), "epoch-0").tolist()
        == [row.slot for row in index]
        == list(range(len(index)))
    )
    for row in index:
        assert (
            zlib.crc32(
                (tmp_path / shard_name(row.shard)).read_bytes()[row.byte_offset :][:64]
            )
            == row.ids_crc32
        )
    for slot in (0, 25, 61, len(index), len(index) + 3):
        assert list(map(zlib.crc32, read_sequences(str(tmp_path), slot))) == [
            row.ids_crc32 for row in index[slot:]
        ]


def test_shards_are_identical_across_cluster_sizes_and_after_resume(
    documents, tmp_path, monkeypatch
):
    def build_shards(rows, n_partitions, n_cores, dir_name):
        monkeypatch.setattr("modelyard.llm.documents.core_count", lambda _: n_cores)
        docs = documents(rows).repartition(n_partitions)
        options = {"sequence_tokens": 16, "sequences_per_shard": 50}
        write_training_shards(
            docs,
            resolve_tokenizer_path(jobs.BYTE_TOKENIZER),
            str(tmp_path / dir_name),
            group_size=8,
            **options,
        )
        return {
            path.name: path.read_bytes()
            for path in (tmp_path / dir_name).glob("shard-*")
        }

    def raise_interrupted(*_):
        raise InterruptedError

    rows = [(i, f"{i} " * (i % 37)) for i in range(100)]
    expected = build_shards(rows, 1, 2, "whole")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(training_order, "asdict", raise_interrupted)
        build_shards(rows[::-1], 5, 8, "resumed")
    (tmp_path / "resumed" / shard_name(1)).unlink()
    with pytest.raises(FileExistsError):
        build_shards(rows[1:], 1, 2, "resumed")
    monkeypatch.setattr(training_order, "encoder", raise_interrupted)
    assert build_shards(rows, 3, 4, "resumed") == expected and len(expected) > 2


def test_large_token_ids_use_four_bytes(documents, tmp_path):
    tokenizer_path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    write_training_shards(
        documents([(1, None)]),
        tokenizer_path,
        str(tmp_path),
        sequence_tokens=2,
        end_id=70_000,
    )
    assert [sequence.tolist() for sequence in read_sequences(str(tmp_path))] == [
        [70_000, 70_000]
    ]


def test_empty_input_writes_no_shards_and_existing_output_raises(documents, tmp_path):
    args = documents([]), resolve_tokenizer_path(jobs.BYTE_TOKENIZER), str(tmp_path)
    assert (
        write_training_shards(*args).count() == 0
        and list(read_sequences(str(tmp_path))) == []
    )
    with pytest.raises(FileExistsError):
        write_training_shards(*args)


def test_training_shards_job_writes_every_document(spark, small_data, tmp_path):
    index = jobs.training_shards(spark, small_data, str(tmp_path)).collect()
    assert restore_texts(index, tmp_path) == sorted(
        read_pandas(small_data, "documents").text
    )
