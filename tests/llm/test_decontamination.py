"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import re

import pytest

from kerbline.llm import queries
from kerbline.llm.decontamination import LeakRules, drop_contaminated, flag_contaminated
from kerbline.llm.template_windows import build_item_windows, find_window_matches
from kerbline.operators import skew
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_in_plan,
    row_multiset,
    make_documents_df,
    prose,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import collect_by_key, make_df

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and then meets {3} at the old bridge. If {4} walks another {5} {6} to get back"
    " home, how much further does {7} go than {8} on that trip?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 12, "miles", "Ann", "Tom", 12, "miles", "Tom", "Ann"
)
LONG_ITEM = prose(100, 77)
STOCK_PHRASE = "which of the following statements is most accurate"
ITEMS = [
    (1, QUESTION),
    (2, LONG_ITEM),
    (3, "what does the red fox say"),
    (4, "too short"),
    (5, None),
    (6, ""),
]

CONTAMINATED = {
    "verbatim": QUESTION,
    "in capitals": QUESTION.upper(),
    "in title case": QUESTION.title(),
    "in lower case without punctuation": re.sub("[.,?]", "", QUESTION.lower()),
    "with new parameters": QUESTION_TEMPLATE.format(
        "Zoë", "3,500.5", "km", "McKay", "Zoë", "3,500.5", "km", "Zoë", "McKay"
    ),
    "with longer names": QUESTION.replace("Tom", "Mary Jane").replace(
        "Ann", "Mary Lou Okoro"
    ),
    "with a number written out": QUESTION.replace("12", "seven"),
    "in lower case with new numbers": QUESTION.lower().replace("12", "40"),
    "with words put in": QUESTION.replace("then meets", "then by chance meets").replace(
        "back", "safely back"
    ),
    "as a passage of a long item": " ".join(LONG_ITEM.split()[40:53]),
    "as a whole short item": "What does the red fox say?",
}
CLEAN = {
    "unrelated": prose(200, 5),
    "with inconsistent slots": QUESTION_TEMPLATE.format(
        "Eve", 5, "km", "Bob", "Ian", 9, "hours", "Joy", "Eve"
    ),
    "with two names made one": QUESTION_TEMPLATE.format(
        "Eve", 5, "km", "Eve", "Eve", 5, "km", "Eve", "Eve"
    ),
    "with a phrase in common": "She went to the market and then meets nobody.",
    "with too little of a long item": " ".join(LONG_ITEM.split()[40:52]),
    "with part of a short item": "what does the red fox eat",
    "with an item below the window": "too short",
}


def make_benchmark_df(spark, items=ITEMS):
    return make_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(max_broadcast_windows=0)])
def test_flags_contaminated_documents_without_false_positives(
    spark, many_partitions, rules
):
    cases = CONTAMINATED | CLEAN
    docs = make_documents_df(
        spark,
        [
            (n, f"{prose(30, n)} {text} {prose(30, -n)}")
            for n, text in enumerate(cases.values())
        ],
    )
    rows = dict(
        zip(
            cases,
            flag_contaminated(docs, make_benchmark_df(spark), rules)
            .orderBy("doc_id")
            .collect(),
        )
    )
    assert {name for name, row in rows.items() if row.contaminated} == set(CONTAMINATED)
    last_word_index = 29 + len(QUESTION.split())
    assert rows["verbatim"].leaks == [(1, 1.0, 30, last_word_index, 0)]
    assert rows["with new parameters"].leaks == [(1, 1.0, 30, last_word_index, 9)]


def test_question_variants_in_one_document_are_checked_independently(spark):
    variants = [
        QUESTION_TEMPLATE.format(a, n, "km", b, a, n, "km", a, b)
        for a, n, b in [("Eve", 1, "Bob"), ("Ian", 2, "Joy")]
    ]
    assert (
        flag_contaminated(
            make_documents_df(spark, [(1, " ".join(variants))]),
            make_benchmark_df(spark),
        )
        .first()
        .contaminated
    )


def test_matches_names_and_numbers_with_different_word_counts(spark):
    template = "{0} gave {1} apples to the friend of {0} who kept {1} for {0} and sold all the rest to {0} again"
    short = template.format("Tom", 12)
    long = template.format("Mary Jane Okoro", "twenty five")
    inconsistent = "Eve gave 3 apples to the friend of Bob who kept 4 for Ian and sold all the rest to Joy again"
    docs = make_documents_df(spark, [(1, short), (2, long), (3, inconsistent)])
    flagged = flag_contaminated(docs, make_benchmark_df(spark, [(1, short), (2, long)]))
    assert collect_by_key(
        flagged.selectExpr("doc_id", "leaks.item_id"), "doc_id", "item_id"
    ) == {1: [1, 2], 2: [1, 2], 3: []}


def test_item_with_repeated_template_matches_in_full(spark):
    item = "Tom has 3 apples. Ann has 5 apples. Bob has 7 apples. Joy has 9 apples."
    assert flag_contaminated(
        make_documents_df(spark, [(1, item)]), make_benchmark_df(spark, [(1, item)])
    ).first().leaks == [(1, 1.0, 0, 15, 0)]


def make_shared_prefix_benchmark(spark, prefix, n_suffix_words):
    """Build a benchmark of 40 items that share a prefix."""
    return make_benchmark_df(
        spark, [(n, f"{prefix} {prose(n_suffix_words, n)}") for n in range(40)]
    )


def test_common_phrase_alone_generates_no_candidate_pairs(spark):
    item_windows = build_item_windows(
        make_shared_prefix_benchmark(spark, STOCK_PHRASE, 20), 5, LeakRules().is_leak()
    )
    docs = make_documents_df(
        spark, [(n, f"{STOCK_PHRASE} {prose(20, n)}") for n in (7, 100, 101)]
    )
    assert row_multiset(
        find_window_matches(docs, item_windows, 5, 1000).select("item_id", "place")
    ) == row_multiset((7, pos) for pos in range(24))


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(max_broadcast_windows=0)])
def test_common_phrase_counts_towards_leak_threshold(spark, rules):
    docs = make_documents_df(
        spark,
        [(n_words, f"{STOCK_PHRASE} {prose(n_words, 7)}") for n_words in (0, 4, 5)],
    )
    flagged = flag_contaminated(
        docs, make_shared_prefix_benchmark(spark, STOCK_PHRASE, 20), rules
    )
    assert collect_by_key(flagged, "doc_id", "leaks") == {
        0: [],
        4: [],
        5: [(7, 13 / 28, 0, 12, 0)],
    }


def test_common_phrase_alone_is_flagged_when_it_covers_most_of_an_item(spark):
    passage = prose(12, 1000)
    assert (
        len(
            flag_contaminated(
                make_documents_df(spark, [(1, passage)]),
                make_shared_prefix_benchmark(spark, passage, 2),
            )
            .first()
            .leaks
        )
        == 40
    )


def test_skewed_window_join_is_spread_across_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 10)
    phrase = prose(5, 1000)
    item_windows = build_item_windows(
        make_benchmark_df(spark, [(1, phrase)]), 5, LeakRules().is_leak()
    )
    matches_df = find_window_matches(
        make_documents_df(spark, [(n, f"{prose(9, n)} {phrase}") for n in range(300)]),
        item_windows,
        5,
        0,
    )
    rows = matches_df.selectExpr("row_key", "spark_partition_id() AS task").collect()
    assert len(rows) == len({row.row_key for row in rows}) == 300
    assert max(row_multiset((row.task,) for row in rows).values()) < 150


def test_handles_edge_case_documents_and_items(spark):
    contaminated_rows = [
        (None, QUESTION),
        (905, QUESTION),
        (7, LONG_ITEM),
        (7, LONG_ITEM),
        (8, f"{prose(40_000, 8)} {QUESTION}"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    items = with_clashing_columns(
        make_benchmark_df(spark, [(None, QUESTION), *ITEMS[1:], *ITEMS[1:]])
    )
    flagged = row_multiset(
        (row.doc_id, row.contaminated, len(row.leaks))
        for row in flag_contaminated(docs, items).collect()
    )
    assert flagged == row_multiset(
        [
            *((n, False, 0) for n, _ in EDGE_CASE_ROWS),
            *((n, True, 1) for n, _ in contaminated_rows),
        ]
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert row_multiset(clean_df.select("doc_id", "text")) == row_multiset(
        EDGE_CASE_ROWS
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert flag_contaminated(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    ).collect() == [(1, False, [])]


def test_benchmark_leaks_query_matches_substring_search(spark, sample_corpus):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text)
        for (text,) in read_stored_rows(sample_corpus, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalize(text))
        for doc_id, text in read_stored_rows(
            sample_corpus, "documents", "doc_id", "text"
        )
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    report = queries.benchmark_leaks(spark, sample_corpus)
    assert_no_python_in_plan(report)
    assert any(is_contaminated for _, is_contaminated in expected)
    assert row_multiset(report.select("doc_id", "contaminated")) == row_multiset(
        expected
    )
