"""Test URL rules on known cases and PageRank against an exact solution. All hosts are fictional."""

import random

import numpy as np
import pytest

from scorebox.llm import url_filter
from scorebox.llm.queries import URL_RULES
from scorebox.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    personalised_pagerank,
)
from tests.llm.corpora import sort_nulls_first, with_conflicting_columns
from tests.support.tables import rows_of, sorted_rows


def make_pages_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def test_applies_longest_matching_rule_including_edge_cases(spark):
    expected = {
        "https://Blog.EXAMPLE.org/es/A?x=/1#y": (
            "blog.example.org",
            "/es/A",
            "example.org/es/",
        ),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "://org/": ("org", "/", "org/"),
        "http://É.com/de/\n": ("É.com", "/de/\n", "com/de/"),
        "x://a.com/fr/?u=y://b.com/de/": ("a.com", "/fr/", "com/fr/"),
        "http://a.com/FR/": ("a.com", "/FR/", None),
        "http://a.org?/": ("a.org", "", None),
        "http://a.org:80/": ("a.org:80", "/", None),
        "http://a.net/" + "x" * 100_000: ("a.net", "/" + "x" * 100_000, None),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None)),
    }
    rows = [
        (key, url, html)
        for url in expected
        for key, html in [(1, "<a " * 9999), (None, None)]
    ]
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES} | {None: ALLOW}

    result = classify_urls(
        make_pages_df(spark, rows * 2), URL_RULES, damping=0.5, tolerance=0.2
    )

    assert sorted_rows(result.drop("trust", "distrust")) == sort_nulls_first(
        (key, *expected[url], verdict_by_rule[expected[url][2]])
        for key, url, _ in rows * 2
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = {
        "good.test": ["friend.test", "careless.test"],
        "bad.test": ["victim.test"],
        "shill.test": ["BAD.test"],
        "careless.test": ["bad.test"],
        "fan.test": ["shill.test"],
        "friend.test": [],
        "victim.test": [],
        "new.shill.test": [],
    }
    rows = [
        (
            key,
            f"http://{host}/",
            "".join(f"<A class=x HREF='//{target}/a'>" for target in targets),
        )
        for key, (host, targets) in enumerate(links.items())
    ]
    rules = [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")]

    result = rows_of(
        classify_urls(make_pages_df(spark, rows), rules), "host", "verdict"
    )

    blocked = {host for host, verdict in result if verdict == BLOCK}
    assert blocked == {"bad.test", "shill.test", "fan.test", "new.shill.test"}


def test_pagerank_matches_exact_solution_within_tolerance(cluster):
    rng, num_hosts = random.Random(1), 40
    edges = {
        (rng.choice([0, rng.randrange(35)]), rng.randrange(num_hosts))
        for _ in range(150)
    }
    damped_transitions = np.zeros((num_hosts, num_hosts))
    for host, target in edges:
        damped_transitions[target, host] = 0.6 / sum(
            source == host for source, _ in edges
        )
    seeds = (np.arange(num_hosts) % 7 == 0) * 0.5
    exact = np.linalg.solve(np.eye(num_hosts) - damped_transitions, 0.4 * seeds)

    ranks = personalised_pagerank(
        cluster.createDataFrame(
            [(1, *edge) for edge in edges], "walk int, host int, target int"
        ),
        cluster.createDataFrame(
            [(1, *seed) for seed in enumerate(seeds.tolist())],
            "walk int, host int, score double",
        ),
        damping=0.6,
        tolerance=0.01,
    )

    scores = np.array(sorted_rows(ranks, "host", "score"))[:, 1]
    assert np.abs(scores - exact).sum() <= 0.01 * seeds.sum()


def test_pagerank_uses_skew_join_for_hot_host(cluster, monkeypatch, capsys):
    def execute_and_explain(df, _):
        df.toArrow()
        df.explain()

    monkeypatch.setattr(url_filter, "materialize", execute_and_explain)
    hosts = cluster.range(0, 90_000, 1, 8)
    edges = hosts.selectExpr(
        "1 AS walk", "if(id % 3 = 0, 0, id) AS host", "xxhash64(id) AS target"
    )
    seeds = hosts.selectExpr("1 AS walk", "id AS host", "1d AS score")

    personalised_pagerank(edges, seeds, damping=0.5, tolerance=0.2)

    final_plan = capsys.readouterr().out.split("\n+- == Initial Plan")[0]
    assert final_plan.count("skew=true") == 2


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages_df(spark, []), URL_RULES).isEmpty()


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "bad.test")
