"""Test hash-prefix joins against brute-force rule matching. All URLs are synthetic."""

import re
from hashlib import sha256
from itertools import count, product

import pytest

from shelfcast.llm import queries
from shelfcast.llm.url_filter import RULE_SCHEMA, apply_url_rules
from shelfcast.scaling.frames import create_small_df
from tests.llm.corpus import run_corpus_sql, read_stored_rows, table, write_corpus
from tests.support import assert_same_rows, get_physical_plan, values

HOSTS = [
    "net",
    "A.B.Example.NET",
    "notexample.net",
    "example.com",
    "x.org",
    "ÉX.org",
    "",
    ".net",
]
HOSTS += ["example.net:80", "example.net.", "planet", "a." * 3000 + "org"]
PATHS = ["", "/", "/en", "/en/", "/EN/", "/de/x?u=http://a.net/", "?/en/", "#/"]
PATHS += ["/fr/\n" + "é/" * 3000]


def collect_verdicts(spark, urls, rules, **options):
    pages = table(spark, "pages", list(enumerate(urls)))
    verdicts_df = apply_url_rules(
        pages, create_small_df(spark, rules, RULE_SCHEMA), **options
    )
    return values(verdicts_df.orderBy("page_id"), "rule", "verdict")


@pytest.fixture
def pages_dir(spark, sample_dir, tmp_path):
    urls = [f"http://{host}{path}" for host, path in product(HOSTS, PATHS)]
    edge_cases = [(None, None), (1, ""), (1, "example.net/en/"), *[(2, "://net/")] * 3]
    return write_corpus(
        tmp_path,
        pages=[*enumerate(urls), *edge_cases, *read_stored_rows(sample_dir, "pages")],
    )


def test_query_matches_sql_without_python_udfs_or_cross_joins(spark, pages_dir):
    verdicts_df = queries.url_verdicts(spark, pages_dir)
    assert_same_rows(verdicts_df, run_corpus_sql(pages_dir, queries.URL_VERDICTS_SQL))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )


def test_query_matches_sql_when_rules_are_too_large_to_broadcast(
    spark, pages_dir, as_if_huge
):
    expected = run_corpus_sql(pages_dir, queries.URL_VERDICTS_SQL)
    assert_same_rows(queries.url_verdicts(spark, pages_dir), expected)


def test_rule_precedence_and_partial_segment_prefixes(spark):
    rules = [
        ("x.test", "/abc", "block"),
        ("a.x.test", "/a", "allow"),
        ("Y.test", None, "allow"),
    ]
    rules += [
        ("z.test", "/", "allow"),
        ("z.test", "/", "block"),
        ("z.test", "/", "block"),
    ]
    rules += [(None, "/", "block"), ("", "", "block"), ("w.test", "/", None)]
    urls = [
        "a.x.test/abcd",
        "b.x.test/abcd",
        "x.test/ab",
        "y.test",
        "z.test/",
        "w.test/",
    ]
    assert collect_verdicts(spark, [f"http://{url}" for url in urls], rules) == [
        ("a.x.test/a", "allow"),
        ("x.test/abc", "block"),
        (None, "allow"),
        ("y.test", "allow"),
        ("z.test/", "block"),
        (None, "allow"),
    ]


def test_hash_prefix_collision_is_not_a_match(spark):
    hosts_by_prefix = {}
    for host in (f"h{number}.test" for number in count()):
        colliding_host = hosts_by_prefix.setdefault(
            sha256(f"{host}#/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    actual = collect_verdicts(
        spark,
        [f"http://{colliding_host}/", f"http://{host}/"],
        [(colliding_host, "/", "block")],
    )
    assert actual == [(f"{colliding_host}/", "block"), (None, "allow")]


def test_empty_tables(spark):
    assert collect_verdicts(spark, ["http://a.test/"], [], default="block") == [
        (None, "block")
    ]
    assert collect_verdicts(spark, [], queries.URL_RULES) == []
