import random

import duckdb
import pytest
from pyspark.sql import functions as F

from marketvane.frames import create_local_df
from marketvane.llm.plans import URL_RULES, url_verdicts
from marketvane.llm.plans_sql import URL_VERDICTS_SQL
from marketvane.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tests.compare import assert_same_rows
from tests.llm.texts import assert_rows_preserved, make_docs_df, collect_in_doc_order


@pytest.fixture(params=["spark", "strained"])
def session(request):
    """Parametrize the Spark session to cover both the broadcast trie and the join strategy."""
    return request.getfixturevalue(request.param)


def run_url_filter(session, urls, rules, **options):
    rules_df = create_local_df(session, rules, RULES_SCHEMA)
    result_df = apply_url_rules(
        make_docs_df(session, urls), rules_df, "text", **options
    )
    return collect_in_doc_order(result_df, "host", "path", "rule", "verdict")


def test_example_urls_match_expected_verdicts(session):
    cases = {
        "http://a.Example.COM/en/1?x=/y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/#a": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?q=/en/": ("example.com", "", None, "allow"),
        "x://É.net/es/a://b\nc": ("É.net", "/es/a://b\nc", "net/es/", "block"),
        "http://a.net/ES/": ("a.net", "/ES/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert run_url_filter(session, cases, URL_RULES) == list(cases.values())


def test_random_rules_match_brute_force_evaluation(session):
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))

    def generate_path():
        return ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(150)
    ]
    url_parts = [(generate_host(), generate_path()) for _ in range(500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((host, path, rule, verdict))
    urls = [f"https://{host}{path}" for host, path in url_parts]
    assert run_url_filter(session, urls, rules, default="block") == expected


def test_block_wins_ties_and_invalid_rules_are_ignored(session):
    rules = [
        ("allow", "a", None),
        ("block", "A", ""),
        (None, "a", "/"),
        ("allow", None, "/"),
    ]
    assert run_url_filter(session, ["x://a/"], rules) == [("a", "/", "a", "block")]
    assert run_url_filter(session, ["x://a/"], []) == [("a", "/", None, "allow")]


def test_plan_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(URL_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(url_verdicts(spark, corpus_dir), expected)


def test_handles_edge_case_rows(spark, odd_docs):
    pages_df = odd_docs.withColumns(
        {"url": F.concat(F.lit("x://"), "text"), "host": F.lit(1)}
    )
    assert_rows_preserved(
        pages_df,
        apply_url_rules(pages_df, create_local_df(spark, URL_RULES, RULES_SCHEMA)),
        "host",
    )
