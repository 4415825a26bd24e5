from saldo.llm.boilerplate import (
    remove_boilerplate,
    extract_site_lines,
    find_cross_site_lines,
)
from tests.llm.corpora import collect_by_doc_id, make_documents

PAGES = [
    (0, "Accept cookies\nfirst\n\nAccept cookies\nour slogan", "aa", "a"),
    (1, "second\r\n  Accept cookies\r\ntwo sites\n", "aa", "b"),
    (2, "Accept cookies\n ", "aa", ""),
    (3, "our slogan\ntwo sites\n\nour slogan", "aa", "a"),
    (4, "two sites\nAccept cookies\naccept cookies", "aa", None),
    (5, None, "aa", "c"),
    (6, "", "aa", "c"),
]


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    result = collect_by_doc_id(
        remove_boilerplate(make_documents(spark, PAGES), min_sites=3)
    )
    assert [result[doc_id].text for doc_id in range(7)] == [
        "first\n\nour slogan",
        "second\r\ntwo sites\n",
        " ",
        PAGES[3][1],
        "two sites\naccept cookies",
        None,
        "",
    ]


def test_only_emptied_documents_are_dropped(spark):
    result = collect_by_doc_id(
        remove_boilerplate(make_documents(spark, PAGES), min_sites=3, drop_emptied=True)
    )
    assert set(result) == {0, 1, 3, 4, 5, 6}


def test_mirrored_article_loses_only_lines_shared_with_other_texts(spark):
    mirrors = [
        (10 + n, "headline\nstory\nAccept cookies", "aa", f"mirror{n}")
        for n in range(5)
    ]
    docs = make_documents(spark, PAGES + mirrors)

    def collect_cleaned_mirrors(**options):
        cleaned = remove_boilerplate(docs, min_sites=3, drop_emptied=True, **options)
        return [row.text for row in cleaned.filter("doc_id >= 10").collect()]

    assert collect_cleaned_mirrors() == ["headline\nstory"] * 5
    assert collect_cleaned_mirrors(min_texts=1) == []


def test_low_precision_sketch_uses_exact_counts_near_threshold(spark):
    site_counts = [1, 20, *range(190, 211), 1000]
    pages = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            "aa",
            f"site{site}",
        )
        for site in range(1000)
    ]
    result = find_cross_site_lines(
        extract_site_lines(make_documents(spark, pages)), 200, precision=7
    ).collect()
    assert sorted(row.n_sites for row in result if row.exact) == list(range(200, 211))
    assert [row.n_sites > 700 for row in result if not row.exact] == [True]
