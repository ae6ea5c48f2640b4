import base64
import math
import random
import textwrap
from collections import Counter
from itertools import pairwise
from pydoc_data.topics import topics as help_topics

import pytest
import zstandard

from modelyard.llm import jobs, quality
from tests.compare import read_pandas
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, words_of


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def noise(n_bytes):
    return " ".join(
        textwrap.wrap(
            base64.b64encode(random.Random(0).randbytes(n_bytes)).decode(), 40
        )
    )


def plain_verdict(text, rules=quality.QualityRules()):
    """Return the keep flag and the fractions of bytes in chunks below and above their compression ratio band."""
    encoded = (text or "").encode()

    def compare_to_band(segment):
        (min_size, *min_size_band), (max_size, *max_size_band) = next(
            pair for pair in pairwise(rules.bands) if len(segment) <= pair[1][0]
        )
        if len(segment) < min_size:
            return 0
        min_ratio, max_ratio = (
            a + (b - a) * math.log(len(segment) / min_size, max_size / min_size)
            for a, b in zip(min_size_band, max_size_band)
        )
        ratio = len(zstandard.compress(segment, rules.level)) / len(segment)
        return (ratio > max_ratio) - (
            ratio < min_ratio * (len(text) / len(encoded)) ** 0.6
        )

    chunks = [
        encoded[start : start + rules.chunk_bytes]
        for start in range(0, len(encoded), rules.chunk_bytes)
    ]
    shares = [
        sum(len(chunk) for chunk in chunks if compare_to_band(chunk) == sign)
        / (len(encoded) or 1)
        for sign in (-1, 1)
    ]
    return (
        not (
            reference_counts(text)[-1]
            or compare_to_band(encoded)
            or max(shares) > rules.max_share_out_of_band
        ),
        *shares,
    )


def translate_to_script(text, base_code_point):
    return text.translate(
        {
            code: base_code_point + code % 64
            for code in [*range(65, 91), *range(97, 123)]
        }
    )


def test_keep_flags_and_chunk_shares_match_reference(documents):
    rng = random.Random(1)
    sequential_ids = " ".join(f"row-{i:012d}" for i in range(400))
    parts = [
        generate_prose(1, 1500),
        generate_prose(2, 1500),
        translate_to_script(generate_prose(3, 1500), 0x410),
        noise(5000),
        sequential_ids,
    ]
    texts = [
        " ".join(part[: rng.randint(0, 4000)] for part in rng.sample(parts, 2))
        for _ in range(300)
    ] + EDGE_CASE_TEXTS
    results = sorted(quality.assess_quality(documents(enumerate(texts))).collect())
    actual = [
        (row.kept, row.repetitive_share, row.incompressible_share) for row in results
    ]
    assert (
        actual == list(map(plain_verdict, texts))
        and len({row.reason for row in results}) >= 6
    )


@pytest.mark.parametrize("first_letter", [0x40, 0x410, 0x904])
def test_keeps_real_prose_in_single_byte_and_multibyte_scripts(documents, first_letter):
    texts = [
        translate_to_script(text, first_letter)
        for text in help_topics.values()
        if "+---" not in text
    ]
    results = (
        quality.assess_quality(documents(enumerate(texts)))
        .where("NOT base_failed")
        .collect()
    )
    assert len(results) > 40 and sum(row.kept for row in results) >= 0.97 * len(results)


def test_counts_match_reference(documents):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é", "\n", " ", "#"], k=rng.randint(0, 40)))
        for _ in range(500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "a a a a", generate_prose(1, 300_000)]
    results = quality.assess_quality(
        documents([*enumerate(texts), (5, texts[5])])
    ).collect()
    assert len(results) == len(texts) + 1
    for row in results:
        assert row[1:7] == reference_counts(texts[row.doc_id])
        assert row.kept == (row.reason is None) and not (row.kept and row.base_failed)


def test_each_rule_reports_its_rejection_reason(documents):
    sequential_ids = " ".join(f"item-{i:09d}" for i in range(120))
    text_by_reason = {
        None: generate_prose(0, 800),
        "too_few_words": generate_prose(0, 49),
        "repeated_words": generate_prose(0, 100) * 2,
        "repetitive": sequential_ids,
        "incompressible": noise(3000),
        "repetitive_chunks": f"{sequential_ids} {sequential_ids.upper()} {noise(4000)}",
        "incompressible_chunks": f"{noise(3000)} {sequential_ids} {generate_prose(0, 900)}",
    }
    results = sorted(
        quality.assess_quality(documents(enumerate(text_by_reason.values()))).collect()
    )
    assert [row.reason for row in results] == list(text_by_reason)
    assert results[0].ratio == len(
        zstandard.compress(text_by_reason[None].encode(), 3)
    ) / len(text_by_reason[None].encode())


def test_thresholds_are_inclusive(documents):
    half_repeated = " ".join([*map(str, range(25)), *["x"] * 25])
    results = sorted(
        quality.assess_quality(
            documents([(1, half_repeated), (2, half_repeated + " x")])
        ).collect()
    )
    assert [row.base_failed for row in results] == [False, True]


def test_filter_returns_passing_rows_unchanged(documents):
    good_text = generate_prose(3, 300)
    docs = documents(
        [(1, good_text), (1, good_text), (None, good_text), (2, None), (3, "")]
    )
    assert Counter(quality.filter_by_quality(docs).collect()) == Counter(
        docs.where(docs.text == good_text).collect()
    )
    assert (
        quality.filter_by_quality(documents([])).count()
        == quality.assess_quality(documents([])).count()
        == 0
    )


def test_quality_job_keeps_documents_labelled_good(spark, data):
    def keep_rate_by_label(report_df):
        labelled = (
            report_df.toPandas()
            .merge(read_pandas(data, "labels"))
            .query("not base_failed")
        )
        return labelled.groupby("quality").kept.mean()

    assert keep_rate_by_label(jobs.quality_report(spark, data))[1] > 0.99
    narrow_bands = (
        (256, 0.5, 0.87),
        (1024, 0.47, 0.72),
        (4096, 0.42, 0.65),
        (16384, 0.385, 0.6),
        (2**20, 0.26, 0.55),
    )
    keep_rates = keep_rate_by_label(
        quality.assess_quality(
            jobs.read_documents(spark, data), quality.QualityRules(bands=narrow_bands)
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < keep_rates[1]
