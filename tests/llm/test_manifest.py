from dataclasses import replace
from hashlib import sha256
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import lit

from modelyard.llm import jobs
from modelyard.llm.manifest import (
    RECURSION_ROW_LIMIT,
    ManifestLayout,
    build_manifest,
    compute_root_from_proof,
)
from tests.llm.texts import EDGE_CASE_TEXTS

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def reference_merkle_tree(digests, fan_out):
    """Return the Merkle root and each leaf's proof path, as (left siblings, right siblings) per level."""
    paths, positions = [[] for _ in digests], range(len(digests))
    while len(digests) > 1:
        sibling_groups = list(batched(digests, fan_out))
        for path, position in zip(paths, positions):
            siblings, offset = sibling_groups[position // fan_out], position % fan_out
            path.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        digests, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // fan_out for position in positions
        ]
    return digests[0], paths


def reference_proofs(rows, fan_out=16, changed=lambda row: row):
    """Yield the expected (doc_id, leaf, subroot, root, proof, folded_root) for each row."""

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            plain_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        reference_merkle_tree(list(map(plain_leaf, source_rows)), fan_out)
        for source_rows in source_groups
    ]
    root, subroot_paths = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    for source_rows, (subroot, paths), subroot_path in zip(
        source_groups, subtrees, subroot_paths
    ):
        for row, path in zip(source_rows, paths):
            node_hash = plain_leaf(changed(row))
            for left, right in path + subroot_path:
                node_hash = digest(left, node_hash, right)
            yield row[0], plain_leaf(row), subroot, root, "".join(
                map("".join, path + subroot_path)
            ), node_hash


def make_document_rows(source_counts):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return [
        (i * 7919 % 1009 - 300, source, "en", 6, f"Text {i}")
        for i, source in enumerate(sources)
    ]


def assert_matches_reference(proofs_df, expected):
    rows = proofs_df.collect()
    actual = [
        (row.doc_id, row.leaf, row.subroot, row.root, row.proof, row.folded_root)
        for row in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert all(
        compute_root_from_proof(row.leaf, row.proof, row.steps) == row.root
        for row in rows
    )
    assert all(row.verified == (row.folded_root == row.root) for row in rows)


def test_proofs_and_recomputed_roots_match_reference(table, setting):
    # Simulate tampering by lowercasing the text of some synthetic rows.
    def tamper(row):
        return (*row[:4], row[4] and row[4].lower()) if (row[0] or 0) % 3 == 0 else row

    source_counts = {
        None: 2,
        "": 1,
        "b": 16,
        "a": 17,
        "Z": 257,
        "～": 1,
        "\U0001f600": 33,
    } | dict.fromkeys("cdefghijklmn", 1)
    edge_cases = [
        (None if i % 4 == 0 else i % 5, "odd", None, None, text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [
        *make_document_rows(source_counts),
        *edge_cases,
        *edge_cases[:3],
        (9, "odd", "", 0, "Long " * 400_000),
        (None,) * 5,
    ]
    conflicting_columns = {
        name: lit(name)
        for name in ("digest", "node", "parent", "leaf", "key", "copy", "tree", "a.b")
    }
    claims_df = table(
        "leaf string, claimed string",
        *[(plain_leaf(row), plain_leaf(tamper(row))) for row in rows],
    )
    setting(RECURSION_ROW_LIMIT, "100")
    proofs_df = build_manifest(
        table(SCHEMA, *rows).withColumns(conflicting_columns)
    ).prove(claims_df)
    assert_matches_reference(proofs_df, reference_proofs(rows, changed=tamper))
    assert 0 < proofs_df.filter("verified").count() < len(rows)
    assert proofs_df.sparkSession.conf.get(RECURSION_ROW_LIMIT) == "100"


def test_deep_tree_handles_skewed_source_and_duplicate_rows(table, nothing_broadcast):
    rows = (
        make_document_rows({"hot": 500, "cold": 5, "one": 1})
        + [(4, "hot", "en", 4, "copy")] * 250
    )
    assert_matches_reference(
        build_manifest(table(SCHEMA, *rows), ManifestLayout(fan_out=6)).prove(),
        reference_proofs(rows, 6),
    )


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(table):
    rows = make_document_rows({"only": 1})
    manifest = build_manifest(table(SCHEMA, *rows))
    assert manifest.root == plain_leaf(rows[0])
    assert_matches_reference(manifest.prove(), reference_proofs(rows))
    empty_manifest = build_manifest(table(SCHEMA))
    assert empty_manifest.root is None and empty_manifest.prove().collect() == []


def test_audit_detects_updated_deleted_and_inserted_rows(spark, table, tmp_path):
    rows = [
        (doc_id, None if doc_id < 3 else "web", "en", 1, f"text {doc_id}")
        for doc_id in range(20)
    ]
    current_rows = [
        (*rows[0][:4], "edited"),
        *rows[1:7],
        *rows[8:],
        (99, "web", "en", 1, "new"),
    ]
    for name, snapshot in {"then": rows, "now": current_rows}.items():
        table(SCHEMA, *snapshot).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    manifest = build_manifest(
        jobs.read_documents(spark, f"{tmp_path}/then"),
        output_dir=f"{tmp_path}/manifest",
    )
    audit_rows = jobs.audited_documents(
        spark, f"{tmp_path}/now", f"{tmp_path}/manifest"
    ).collect()
    assert len(audit_rows) == 20 and {row.root for row in audit_rows} == {manifest.root}
    assert {
        row.doc_id: row.folded_root is None for row in audit_rows if not row.verified
    } == {0: False, 7: True}
    assert sorted(
        row.doc_id
        for row in manifest.unrecorded(table(SCHEMA, *current_rows)).collect()
    ) == [0, 99]


def test_changes_since_reports_diff_between_manifests(table, nothing_broadcast):
    def make_row(doc_id, source, text="text"):
        return doc_id, source, "en", 4, text

    common_rows = [
        make_row(1, "still"),
        make_row(2, "still"),
        make_row(3, "web"),
        make_row(4, "web"),
        make_row(4, "web"),
        make_row(5, "web"),
    ]
    before = build_manifest(
        table(
            SCHEMA,
            *common_rows,
            make_row(None, None, None),
            make_row(6, "web"),
            make_row(7, "closed"),
        )
    )
    after = build_manifest(
        table(
            SCHEMA,
            *common_rows,
            make_row(None, None, ""),
            make_row(6, "opened"),
            make_row(5, "web"),
        )
    )
    assert set(after.changes_since(before).collect()) == {
        (None, None, "changed", 1, 1),
        ("web", 5, "changed", 1, 0),
        ("web", 6, "removed", 0, 1),
        ("opened", 6, "added", 1, 0),
        ("closed", 7, "removed", 0, 1),
    }
    assert after.changes_since(after).collect() == []
    assert after.changes_since(build_manifest(table(SCHEMA))).groupBy(
        "change"
    ).count().collect() == [("added", 7)]
    with pytest.raises(ValueError, match="same layout"):
        after.changes_since(replace(before, layout=ManifestLayout(fan_out=2)))
