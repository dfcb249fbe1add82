"""Test URL rules on handwritten cases and the tree model on unseen URLs. All hosts are fictitious."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from rxlake.llm import queries, urls
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    write_data_folder,
    with_colliding_columns,
)
from tests.support import to_row_multiset, rows

URL_PARSE_CASES = {
    "https://Blog.Example.ORG/en/12?x=1#top": (
        "blog.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "x://org/a://b.com/de/": ("org", "/a://b.com/de/", "org/", "allow"),
    "http://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
    "http://"
    + "a." * 20_000
    + "com/fr/": ("a." * 20_000 + "com", "/fr/", "com/fr/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_labelled_urls(seed, count):
    rng = random.Random(seed)

    def make_random_string(length):
        return "".join(rng.choices("abcdefghijkmnpqrstuvwxyz0123456789", k=length))

    for _ in range(count // 2):
        section = rng.choice(["news", "about", "docs/guide"])
        suffix = rng.choice(["example", "test"])
        site = rng.choice(["garden", "library"])
        yield f"https://www.{site}.{suffix}/{section}/{rng.randrange(99)}.html", False
        query = "&".join(
            f"{make_random_string(2)}={make_random_string(6)}"
            for _ in range(rng.randrange(5))
        )
        host = f"{make_random_string(rng.randint(5, 20))}.{rng.choice(['invalid', suffix])}"
        yield f"https://{host}/{make_random_string(8)}.php?{query}", True


@pytest.fixture(scope="module")
def untrained(spark):
    return urls.fit_url_model(
        spark.sql("SELECT 'http://a.b/' AS url, boolean(NULL) AS blocked")
    )


def test_applies_longest_matching_rule_without_shuffle(spark, untrained, capsys):
    pages_df = with_colliding_columns(
        spark.createDataFrame(pa.table({"url": [*URL_PARSE_CASES] * 2}))
    )
    rules = urls.index_rules(urls.build_rule_table(spark, queries.URL_RULES))
    assert to_row_multiset(urls.label_by_rules(pages_df, rules), "blocked") == {
        (True,): 4,
        (False,): 10,
    }
    verdicts_df = urls.with_url_verdict(pages_df, rules, untrained)
    verdicts_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert to_row_multiset(verdicts_df, "url", "host", "path", "rule", "verdict") == {
        (url, *expected): 2 for url, expected in URL_PARSE_CASES.items()
    }
    assert_colliding_columns_preserved(verdicts_df, "host", "rule", "verdict")


def test_rule_length_ties_prefer_longer_host_then_block(spark, untrained):
    rules = [("block", "c/xyz"), ("allow", "b.c/x"), ("allow", "d/"), ("block", "D/")]
    pages_df = spark.sql("VALUES ('h://a.b.c/xyz'), ('h://d/') AS t(url)")
    verdicts_df = urls.with_url_verdict(
        pages_df, urls.index_rules(urls.build_rule_table(spark, rules)), untrained
    )
    assert dict(rows(verdicts_df, "rule", "verdict")) == {
        "b.c/x": "allow",
        "d/": "block",
    }


def test_lexical_features(spark):
    url_df = spark.sql(
        "SELECT 'https://a-1.b/aabb/?x=1&y#z' AS url, 'a-1.b' AS host, '/aabb/' AS path"
    )
    feature_names = (
        "host_depth",
        "path_depth",
        "parameters",
        "query_length",
        "host_digit_ratio",
        "path_entropy",
        "is_https",
    )
    assert rows(url_df, *map(urls.LEXICAL_FEATURES.get, feature_names))[
        0
    ] == pytest.approx((2, 1, 2, 5, 0.2, 1.585, 1), abs=0.001)


def test_entropy_handles_unicode_and_long_strings(spark):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "".join(chr(0x4E00 + n % 20_000) for n in range(200_000)),
        "a" * 200_000,
    ]
    expected = [
        -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in texts
    ]
    actual = rows(
        spark.createDataFrame(pa.table({"url": texts})),
        urls.LEXICAL_FEATURES["url_entropy"],
    )
    assert [entropy for (entropy,) in actual] == pytest.approx(expected)


def test_model_classifies_unseen_urls(spark):
    schema = "url string, blocked boolean"
    train_df = spark.createDataFrame(
        [*make_labelled_urls(0, 600), (None, True), ("http://a.b/", None)], schema
    )
    model = urls.fit_url_model(train_df, max_urls=400, trees=4)
    assert (
        sum(
            count
            for (count,) in rows(
                model.suffix_statistics["host_suffix"], "host_suffix_urls"
            )
        )
        == 601
    )
    test_df = spark.createDataFrame(make_labelled_urls(1, 200), schema)
    verdicts_df = urls.with_url_verdict(
        test_df, urls.index_rules(urls.build_rule_table(spark, [])), model
    )
    assert verdicts_df.filter("blocked = (verdict = 'block')").count() >= 196


@pytest.mark.parametrize("is_empty", [False, True])
def test_query_returns_verdict_for_every_page(spark, tiny_dir, tmp_path, is_empty):
    empty_pages = pa.schema({"page_id": "int64", "url": "string"}).empty_table()
    results = rows(
        queries.url_verdicts(
            spark,
            write_data_folder(tmp_path, pages=empty_pages) if is_empty else tiny_dir,
        )
    )
    valid_verdicts = {rule: {verdict} for verdict, rule in queries.URL_RULES} | {
        None: {"allow", "block"}
    }
    assert sorted(page_id for page_id, *_ in results) == list(
        range(0 if is_empty else 50)
    )
    assert all(verdict in valid_verdicts[rule] for *_, rule, verdict, _ in results)
