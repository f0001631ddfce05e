import hashlib
import re
from collections import defaultdict

from kerbline.llm import exact_dedup, queries
from kerbline.llm.definitions import EXACT_DUPLICATE_GROUPS_SQL
from kerbline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents_df,
    prose,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import assert_same_tables, collect_by_key


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((doc_id, text))
    return {
        content: sorted(
            members, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
        )
        for content, members in groups.items()
    }


def expected_rows(rows):
    return row_multiset(
        (
            doc_id,
            members[0][0],
            len(members),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in reference_duplicate_groups(rows).items()
        for rank, (doc_id, _) in enumerate(members)
    )


def test_find_first_occurrences_handles_hash_collisions():
    assert find_first_occurrences(
        [b"a", b"b", b"a", b"", b"b", b"ab"], hash_of=lambda content: 15
    ) == [0, 1, 0, 3, 1, 5]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab c"),
        (2, "a b\tc"),
        (3, "a\nb c"),
        (4, "AB c"),
        (5, "ab\u00a0c"),
        (None, "a b c"),
    ]
    result = find_exact_duplicates(make_documents_df(spark, rows))
    assert collect_by_key(result, "doc_id", "keep_id") == {
        1: 2,
        2: 2,
        3: 2,
        4: 4,
        5: 5,
        None: 2,
    }


def test_deduplicates_edge_case_rows(spark):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    assert row_multiset(find_exact_duplicates(docs).drop("row_key")) == expected_rows(
        EDGE_CASE_ROWS
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == row_multiset(
        members[0] for members in reference_duplicate_groups(EDGE_CASE_ROWS).values()
    )


def test_oversized_buckets_are_repartitioned_until_they_fit(
    spark, many_partitions, monkeypatch
):
    depths = []
    follow_merges = exact_dedup._follow_merges

    def record_depth(df, levels):
        depths.append(len(levels))
        return follow_merges(df, levels)

    monkeypatch.setattr(exact_dedup, "_follow_merges", record_depth)
    oversized_text = prose(400, 1)
    rows = [
        (n, oversized_text + " " * (n % 7) if n % 3 == 0 else prose(20, n % 250))
        for n in range(900)
    ]
    result = find_exact_duplicates(make_documents_df(spark, rows), bucket_bytes=2048)
    assert row_multiset(result.drop("row_key")) == expected_rows(rows)
    assert depths[0] >= 3


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_exact_duplicates_query_matches_reference_sql(spark, sample_corpus):
    result = queries.exact_copy_groups(spark, sample_corpus)
    assert_same_tables(
        result.toArrow(), run_duckdb_query(sample_corpus, EXACT_DUPLICATE_GROUPS_SQL)
    )
