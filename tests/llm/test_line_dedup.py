import random
import string

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelyard.llm import edit_join, jobs, line_dedup
from modelyard.llm.edit_distance import banded_distance, within_edits
from modelyard.llm.edit_join import match_lines
from tests.compare import read_pandas
from tests.llm.texts import EDGE_CASE_TEXTS, apply_random_edits, generate_prose


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_near_duplicate_pairs(lines, max_edits):
    """Return first-occurrence index pairs of lines within max_edits. DuckDB compares bytes, so remap characters to ASCII."""
    char_codes = {char: 1 + i for i, char in enumerate(set("".join(lines)))}
    assert len(char_codes) < 127
    distinct_lines = pd.DataFrame(
        {"line": [line.translate(str.maketrans(char_codes)) for line in lines]}
    ).drop_duplicates()
    return duckdb.query_df(
        distinct_lines.reset_index(names="place"),
        "lines",
        f"""SELECT a.place, b.place FROM lines a JOIN lines b ON a.place < b.place
        WHERE CASE WHEN abs(length(a.line) - length(b.line)) <= {max_edits}
            THEN levenshtein(a.line, b.line) <= {max_edits} END ORDER BY ALL""",
    ).fetchall()


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_banded_distance_matches_full_levenshtein(table, max_edits):
    rng, pairs = random.Random(max_edits), []
    while len(pairs) < 600:
        text = "".join(
            rng.choices("ab😀", k=rng.randint(0, 80 if max_edits > 5 else 14))
        )
        shorter, longer = sorted(
            [
                text,
                apply_random_edits(
                    text, rng.randint(0, 3 * max_edits + 1), rng, "ab😀"
                ),
            ],
            key=len,
        )
        if len(longer) - len(shorter) <= max_edits:
            pairs.append((shorter, longer, len(longer) - len(shorter)))
    args = col("a"), col("b"), col("gap"), max_edits
    pairs_df = table("a string, b string, gap int", *pairs)
    result_df = pairs_df.select("a", "b", banded_distance(*args), within_edits(*args))
    for shorter, longer, distance, is_match in result_df.collect():
        expected = edit_distance(shorter, longer)
        assert (distance, is_match) == (
            min(expected, max_edits + 1),
            expected <= max_edits,
        )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similarity_join_finds_all_near_duplicate_pairs(table, max_edits):
    rng = random.Random(max_edits)
    base_lines = ["".join(rng.choices("abé", k=rng.randint(0, 24))) for _ in range(40)]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 4), rng, "abé")
        for _ in range(400)
    ]
    pairs_df = match_lines(
        table("place int, line string", *enumerate(lines)), max_edits
    ).similar
    assert sorted(pairs_df.collect()) == find_near_duplicate_pairs(lines, max_edits)


def test_splitting_skewed_buckets_preserves_all_pairs(table):
    rng = random.Random(0)
    lines = [
        f"Order {rng.randrange(10 ** rng.randint(3, 6))} has been sent to you"
        for _ in range(500)
    ]
    lines += [apply_random_edits(line, 2, rng, "a1 ") for line in lines[:40]]
    pairs_df = match_lines(
        table("place int, line string", *enumerate(lines)), 2, max_bucket_lines=40
    ).similar
    assert sorted(pairs_df.collect()) == find_near_duplicate_pairs(lines, 2)


def make_variants(line, count, max_edits, rng):
    alphabet = string.digits + string.ascii_uppercase
    return [
        apply_random_edits(line, rng.randint(1, max_edits), rng, alphabet)
        for _ in range(count)
    ]


@pytest.mark.parametrize("comparisons_per_cut", [8, 10**6])
def test_matches_each_near_duplicate_without_listing_all_pairs(
    table, monkeypatch, comparisons_per_cut
):
    monkeypatch.setattr(edit_join, "COMPARISONS_PER_CUT", comparisons_per_cut)
    monkeypatch.setattr(edit_join, "COMPARISONS_PER_BLOCK", 100)
    rng = random.Random(1)
    lines = make_variants("This page was last changed by a kind visitor", 450, 3, rng)
    matches = match_lines(
        table("place int, line string", *enumerate(lines)),
        2,
        max_bucket_lines=100,
        every_pair=False,
    )
    pairs = set(matches.similar.collect())
    expected = set(find_near_duplicate_pairs(lines, 2))
    assert pairs < expected and {later for _, later in pairs} == {
        later for _, later in expected
    }


def test_comparison_count_is_linear_for_variants_of_one_line(documents, monkeypatch):
    def count_and_verify(candidates_df, max_edits, verify=edit_join._verified_pairs):
        comparison_counts.append(
            candidates_df.dropDuplicates(["bucket"])
            .agg(F.sum("comparisons"))
            .first()[0]
            or 0
        )
        return verify(candidates_df, max_edits)

    comparison_counts = []
    lines = make_variants(
        "_".join(generate_prose(5, 60).split())[:300], 4000, 1, random.Random(2)
    )
    monkeypatch.setattr(edit_join, "_verified_pairs", count_and_verify)
    assert [
        row.doc_id
        for row in line_dedup.drop_duplicate_lines(
            documents(enumerate(lines))
        ).collect()
    ] == [0]
    assert (
        len(set(lines)) > 3000
        and len(comparison_counts) == 2
        and sum(comparison_counts) < 5 * len(lines)
    )


def test_removes_exact_and_near_duplicates_after_first_occurrence(
    documents, nothing_broadcast
):
    notice = "All rights are reserved by the owner"
    long_line = generate_prose(0, 60_000).replace("\n", " ")
    rows = [
        (1, f"{notice}\n\nshort\n\n  short\r"),
        (2, f"own text\n{notice}s!\nshirt\n{notice}s!!!\nx{notice}xx"),
        (2, f"own text\n{notice}s!\nshirt\n{notice}s!!!\nx{notice}xx"),
        (3, long_line),
        (4, f"é{long_line[:-1]}\n "),
        (5, None),
        (None, "own text\nnew"),
    ]
    docs_df = documents(rows)
    assert sorted(
        map(tuple, line_dedup.find_duplicate_lines(docs_df).collect()), key=str
    ) == [
        (1, f"{notice}\n\nshort\n", [4], []),
        *[(2, f"own text\nshirt\nx{notice}xx", [], [1, 3])] * 2,
        (3, long_line, [], []),
        (4, " ", [], [0]),
        (5, None, [], []),
        (None, "new", [0], []),
    ]


def test_drops_only_documents_emptied_by_deduplication(documents):
    docs_df = documents([*enumerate(EDGE_CASE_TEXTS[:-1]), (99, "two words\n")])
    deduped_df = line_dedup.drop_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns and sorted(
        deduped_df.collect()
    ) == sorted(docs_df.where("doc_id < 99").collect())
    assert line_dedup.drop_duplicate_lines(documents([])).count() == 0


def test_drops_documents_exceeding_max_lost_share(documents):
    rows = [
        (1, "één"),
        (2, "één\nfour"),
        (3, "één\nsix"),
        (4, None),
        (5, ""),
        (None, "één\na long rest"),
    ]
    deduped_df = line_dedup.drop_duplicate_lines(
        documents(rows), line_dedup.LineDedupConfig(max_lost_share=0.5)
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "één",
        2: "four",
        4: None,
        5: "",
        None: "a long rest",
    }


def test_deduplicated_lines_job_matches_brute_force(spark, small_data):
    docs = read_pandas(small_data, "documents").sort_values("doc_id")
    numbered_lines = [
        (doc.doc_id, *line)
        for doc in docs.itertuples()
        for line in enumerate(doc.text.split("\n"))
    ]
    lines = [line.strip() for _, _, line in numbered_lines]
    seen = {""}
    expected = set()
    for (doc_id, line_no, _), line in zip(numbered_lines, lines):
        expected |= {(doc_id, line_no)} if line and line in seen else set()
        seen.add(line)
    expected |= {
        numbered_lines[b][:2]
        for a, b in find_near_duplicate_pairs(lines, 2)
        if min(len(lines[a]), len(lines[b])) >= 20
    }
    result = jobs.deduplicated_lines(spark, small_data).collect()
    assert {
        (row.doc_id, line_no)
        for row in result
        for line_no in row.copied_lines + row.similar_lines
    } == expected
    assert len(result) == len(docs)
