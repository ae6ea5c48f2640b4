import hashlib
import json
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelyard.llm import bpe, jobs
from modelyard.llm.pair_index import Merges, PairIndex
from modelyard.llm.vocabulary import resolve_tokenizer_path
from tests.compare import read_pandas
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose

TOKENIZER_FILES = [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER]
FRAGMENTS = [
    *" \n\t.,'<aabesÉéß1  ́\x85漢😀",
    "  ",
    "\n\n",
    " the",
    "'s",
    "<|endoftext|>",
    "<|startoftext|>",
]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_matches_tokenizers_library(documents, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    long_texts = [
        generate_prose(0, 200_000),
        "a" * 20_001,
        " " * 5000 + "x",
        "=" * 999,
        "<|ENDOFTEXT|>",
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *long_texts]
    rows = bpe.round_trip(
        documents([*enumerate(texts), (4, texts[4])]), resolve_tokenizer_path(name)
    ).collect()
    assert len(rows) == len(texts) + 1
    for doc_id, ids, decoded in rows:
        expected = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        assert (ids, decoded) == (
            as_bytes(expected),
            tokenizer.decode(expected, skip_special_tokens=False),
        )


def test_decode_restores_original_text(documents):
    path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(documents([*enumerate(EDGE_CASE_TEXTS), (None, "no id")]), path),
        path,
    )
    assert dict(decoded_df.collect()) == {None: "no id"} | {
        doc_id: text or "" for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decode_handles_arbitrary_token_ids(table, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    id_lists = [[], [999_999], [200, 999_999, 127, 64], [172, 253]]
    df = table(
        "doc_id int, ids binary", (-1, None), *enumerate(map(as_bytes, id_lists))
    )
    expected = {
        doc_id: tokenizer.decode(ids, skip_special_tokens=False)
        for doc_id, ids in enumerate(id_lists)
    }
    assert (
        dict(bpe.decode(df, resolve_tokenizer_path(name)).collect())
        == {-1: ""} | expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, " "), (1, "")]])
def test_round_trip_handles_empty_null_and_blank_input(documents, rows):
    result = bpe.round_trip(
        documents(rows), resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    ).collect()
    assert list(map(tuple, result)) == [(1, b"", "")] * len(rows)


def write_modified_tokenizer(output_dir, **overrides):
    with open(resolve_tokenizer_path(jobs.BYTE_TOKENIZER)) as config_file:
        config = json.load(config_file)
    config["pre_tokenizer"] |= overrides
    (output_dir / "changed.json").write_text(json.dumps(config))
    return str(output_dir / "changed.json")


def test_encode_does_not_split_text_when_regex_is_disabled(documents, tmp_path):
    path = write_modified_tokenizer(tmp_path, use_regex=False)
    text = "one,\n\ntwo ... three.\n\nfour"
    expected = Tokenizer.from_file(path).encode(text).ids
    assert bpe.encode(documents([(1, text)]), path).first().ids == as_bytes(expected)


def test_rejects_unsupported_tokenizers(documents, tmp_path):
    with pytest.raises(ValueError, match="prefix space"):
        bpe.encode(
            documents([]), write_modified_tokenizer(tmp_path, add_prefix_space=True)
        )
    with pytest.raises(ValueError, match="later merge"):
        Merges([(2, 0, 3), (0, 1, 2)], border=4)


@given(st.lists(st.sampled_from([0, 0, 1, 9]), max_size=40))
def test_pair_index_merges_match_left_to_right_scan(symbols):
    rules = [(0, 0, 2), (0, 1, 3), (2, 2, 4), (3, 3, 5), (1, 2, 6), (4, 0, 7)]
    expected = [9, *symbols, 9]
    for left, right, merged in rules:
        for i in range(len(expected)):
            if expected[i : i + 2] == [left, right]:
                expected[i : i + 2] = [merged]
    assert (
        PairIndex(np.array([9, *symbols, 9]), Merges(rules, border=9))
        .merge_all()
        .tolist()
        == expected
    )


def test_token_digests_job_hashes_every_document(spark, small_data):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    expected = []
    for doc in read_pandas(small_data, "documents").itertuples():
        ids = tokenizer.encode(doc.text, add_special_tokens=False).ids
        outputs = (
            as_bytes(ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(output).hexdigest() for output in outputs),
            )
        )
    assert sorted(jobs.token_digests(spark, small_data).collect()) == sorted(expected)


@pytest.mark.parametrize("slot_bits", [1, 6, 20])
def test_merge_rank_lookup_handles_hash_collisions(monkeypatch, slot_bits):
    monkeypatch.setattr("modelyard.llm.pair_index.SLOT_BITS", slot_bits)
    pairs = [(left, right) for left in range(20) for right in range(20)]
    merge_pairs = random.Random(slot_bits).sample(pairs, 100)
    merges = Merges(
        [(*pair, 20 + rank) for rank, pair in enumerate(merge_pairs)], border=120
    )
    indices, ranks = merges.find(*np.array([*pairs, (120, 120)]).T)
    assert {rank: pairs[i] for i, rank in zip(indices, ranks)} == dict(
        enumerate(merge_pairs)
    )
