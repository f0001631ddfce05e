import re

import pytest

from kerbline.llm import queries
from kerbline.llm.license_notices import (
    COUNTED_PHRASES,
    LICENSE_GRANT_NOTICES,
    DEFAULT_NOTICES,
    Notice,
)
from kerbline.llm.license_scan import scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_in_plan,
    row_multiset,
    make_documents_df,
    prose,
    read_stored_rows,
    with_clashing_columns,
)

GRANTS_BY_LABEL = {notice.label: notice for notice in LICENSE_GRANT_NOTICES}


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def matches(spark, texts, notices=DEFAULT_NOTICES):
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(texts)), notices)
    return [row.matches for row in scanned_df.orderBy("doc_id").collect()]


def test_finds_every_notice_at_correct_offset(spark):
    results = matches(
        spark,
        [
            f"{prose(7, 1)}\n/* {notice.text.upper()} */ {prose(5, 2)}"
            for notice in DEFAULT_NOTICES
        ],
    )
    for index, notice in enumerate(DEFAULT_NOTICES):
        assert (
            7,
            6 + len(split_words(notice.text)),
            index,
            notice.label,
            1.0,
        ) in results[index]


def test_merges_nearby_diagonals_but_not_scattered_fragments(spark):
    words = split_words(GRANTS_BY_LABEL["mit"].text)
    edited = [
        *words[:15],
        "and",
        "kindly",
        *words[15:30],
        *words[33:48],
        "gladly",
        *words[48:],
    ]
    fragments = [" ".join(words[i : i + 15]) for i in range(0, len(words), 15)]
    texts = [
        " ".join(edited),
        f" {prose(30, 1)} ".join(fragments),
        " ".join(reversed(fragments)),
        " ".join(words * 2),
    ]
    (merged,), scattered, reordered, repeated = matches(
        spark, texts, [GRANTS_BY_LABEL["mit"]]
    )
    assert merged == (
        0,
        len(edited) - 1,
        0,
        "mit",
        pytest.approx((len(words) - 3) / len(words)),
    )
    assert scattered == reordered == []
    assert [(match.first_word, match.score) for match in repeated] == [
        (0, 1.0),
        (len(words), 1.0),
    ]


def test_distinguishes_similar_licenses_by_marker(spark):
    lgpl_text = GRANTS_BY_LABEL["gpl"].text.replace("GNU", "GNU Lesser")
    renamed_text = GRANTS_BY_LABEL["apache-2"].text.replace("Apache", "Acme")
    assert [
        {match.label for match in doc_matches}
        for doc_matches in matches(spark, [lgpl_text, renamed_text])
    ] == [{"lgpl"}, set()]


def test_exact_phrases_require_every_word_and_may_overlap(spark):
    texts = [
        "la la la la la la",
        "under the or the mit license",
        "under the MİT license",
        "under the miſ license",
    ]
    results = matches(spark, texts, [Notice("song", "la la la la"), *COUNTED_PHRASES])
    assert [[match.first_word for match in doc_matches] for doc_matches in results] == [
        [0, 1, 2],
        [],
        [],
        [],
    ]


def test_scans_edge_case_rows(spark):
    licensed_rows = [
        (None, "CC_BY-NC"),
        (7, "cc by nc"),
        (7, "cc by nc"),
        (8, prose(40_000, 8) + " cc by nc"),
    ]
    scanned_df = scan_licenses(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS + licensed_rows))
    )
    assert row_multiset(
        (row.doc_id, row.n_words, len(row.matches)) for row in scanned_df.collect()
    ) == row_multiset(
        (doc_id, len(split_words(text)), int((doc_id, text) in licensed_rows))
        for doc_id, text in EDGE_CASE_ROWS + licensed_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "notice",
    [Notice("short", "two words"), Notice("marked", "one two three", mark="four")],
)
def test_rejects_invalid_notices(spark, notice):
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), [notice])


def test_job_matches_naive_phrase_search(spark, sample_corpus):
    def build_expected_row(doc_id, text):
        words = split_words(text)
        phrases = [(notice.text.split(), notice.label) for notice in COUNTED_PHRASES]
        hits = [
            (i, label)
            for phrase, label in phrases
            for i in range(len(words))
            if words[i : i + len(phrase)] == phrase
        ]
        starts = [start for start, _ in hits]
        labels = ",".join(sorted({label for _, label in hits}))
        return (
            doc_id,
            len(words),
            len(hits),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    report_df = queries.license_report(spark, sample_corpus)
    assert_no_python_in_plan(report_df)
    rows = report_df.collect()
    texts = read_stored_rows(sample_corpus, "documents", "doc_id", "text")
    assert row_multiset(row[:6] for row in rows) == row_multiset(
        build_expected_row(*row) for row in texts
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert {"gpl", "all-rights-reserved"} <= {row.labels for row in rows}
    assert all((row.score > 0) == bool(row.labels) for row in rows)
