import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import jaccard_join, queries
from kerbline.llm.definitions import NEAR_DUPLICATE_COMPONENTS_SQL
from kerbline.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from kerbline.llm.jaccard_tiles import (
    compute_overlap_bounds,
    compute_intersection_sizes,
    compute_signatures,
)
from kerbline.llm.shingles import JaccardThreshold
from tests.llm.support import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents_df,
    random_words,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support import (
    assert_same_tables,
    collect_by_key,
    reference_connected_components,
)


def brute_force_jaccard_groups(rows, n_words, similarity):
    tokenized = [tuple((text or "").encode().lower().split()) for _, text in rows]
    shingles = [
        {
            words[i : i + n_words]
            for i in range(max(len(words) - n_words + 1, 1))
            if words
        }
        for words in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(str(similarity)) * len(shingles[a] | shingles[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return row_multiset(
        (
            rows[i][0],
            len(shingles[i]),
            min(
                (rows[j][0] for j in component if rows[j][0] is not None), default=None
            ),
            degrees[i],
        )
        for component in reference_connected_components(range(len(rows)), edges)
        for i in component
    )


def make_near_duplicate_texts(seed):
    """Generate clusters of near-duplicate texts by editing earlier versions. Many texts share a common suffix."""
    rng = random.Random(seed)
    suffix = random_words(40, -1)
    texts = []
    for cluster, (length, n_variants) in enumerate(
        [(1, 4), (3, 6), (9, 15), (22, 25), (48, 70), (70, 25), (400, 12)]
    ):
        versions = [random_words(length, cluster)]
        for variant in range(n_variants):
            words = list(rng.choice(versions))
            pos = rng.choice([len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 2)] = random_words(
                rng.randint(0, 3), 1000 * cluster + variant + 50
            )
            versions.append(words)
        texts += [" ".join(words + suffix * (rng.random() < 0.4)) for words in versions]
    rng.shuffle(texts)
    return list(enumerate(texts))


def random_sets(seed, n_shared, n_only_a, n_only_b):
    hashes = np.random.default_rng(seed).integers(
        0, 1 << 64, n_only_a + n_shared + n_only_b, np.uint64
    )
    return np.sort(hashes[: n_only_a + n_shared]), np.sort(hashes[n_only_a:])


@settings(deadline=None)
@given(
    st.integers(0, 999), st.integers(1, 300), st.integers(0, 300), st.integers(0, 300)
)
def test_bitmap_bound_is_at_least_exact_overlap(seed, n_shared, n_only_a, n_only_b):
    a, b = random_sets(seed, n_shared, n_only_a, n_only_b)
    bitmaps = compute_signatures([a, b])
    assert compute_intersection_sizes(a, [b, a]).tolist() == [n_shared, len(a)]
    assert (
        n_shared
        <= compute_overlap_bounds(bitmaps[0], len(a), bitmaps[1:], np.array([len(b)]))[
            0
        ]
    )


@settings(deadline=None, max_examples=500)
@given(
    st.integers(0, 999),
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([0.3, 0.5, 0.8, 0.9, 1.0]),
)
def test_sets_at_threshold_share_join_key_in_worst_case_order(
    seed, n_shared, skew, similarity
):
    threshold = JaccardThreshold.of(similarity)
    max_diff = threshold.max_difference(n_shared)
    sets = random_sets(
        seed, n_shared, int(max_diff * skew), max_diff - int(max_diff * skew)
    )
    band = threshold.bands(min(map(len, sets)))[-1]
    assert band in threshold.bands(max(map(len, sets)))
    (keys_a, n_spare_a), (keys_b, n_spare_b) = (
        threshold.part_keys(shingles, band) for shingles in sets
    )
    assert len(np.intersect1d(keys_a, keys_b)) > max(n_spare_a, n_spare_b)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = random_words(30, 1)
    rows = [
        (5, words[:20]),
        (3, words[:22]),
        (9, words[:24]),
        (7, words[:17]),
        (8, [w.upper() for w in words[:17]]),
    ]
    result_df = find_near_duplicates(
        make_documents_df(
            spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in rows]
        ),
        3,
        0.9,
    )
    assert collect_by_key(
        result_df, "doc_id", "n_shingles", "component_id", "n_links", "kept"
    ) == {
        5: (18, 3, 1, False),
        3: (20, 3, 2, True),
        9: (22, 3, 1, False),
        7: (15, 7, 1, True),
        8: (15, 7, 1, False),
    }


@pytest.mark.parametrize(
    "n_words, similarity, tile_sets, crowded",
    [(3, 0.9, 8, 10**5), (5, 0.8, 1024, 5), (1, 0.5, 16, 50)],
)
def test_near_duplicates_match_brute_force(
    spark, many_partitions, monkeypatch, n_words, similarity, tile_sets, crowded
):
    monkeypatch.setattr(jaccard_join, "MAX_CROWDED_KEYS", crowded)
    rows = make_near_duplicate_texts(n_words)
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), n_words, similarity, tile_sets
    )
    assert row_multiset(
        result_df.drop("kept", "row_key")
    ) == brute_force_jaccard_groups(rows, n_words, similarity)


def test_deduplicates_edge_case_rows_to_one_per_component(spark):
    long_text = EDGE_CASE_ROWS[3][1]
    rows = [*EDGE_CASE_ROWS, (1, f"{long_text} and more"), (2, "A TEXT without an id")]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    assert row_multiset(
        find_near_duplicates(docs).drop("kept", "row_key")
    ) == brute_force_jaccard_groups(rows, 5, 0.8)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df.select("doc_id", "text")) == row_multiset(
        set(rows) - {(903, long_text), (None, "a text without an id")}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("n_words, similarity", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_parameters(spark, n_words, similarity):
    with pytest.raises(ValueError):
        find_near_duplicates(make_documents_df(spark, []), n_words, similarity)


def test_job_matches_sql_definition(spark, sample_corpus):
    result_df = queries.near_copy_components(spark, sample_corpus)
    assert_same_tables(
        result_df.toArrow(),
        run_duckdb_query(sample_corpus, NEAR_DUPLICATE_COMPONENTS_SQL),
    )
