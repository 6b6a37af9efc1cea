"""Test URL filtering against a brute-force check of every rule on every URL. The URLs are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from slatehouse.catalog import get_expected_sql
from slatehouse.llm.__main__ import main
from slatehouse.llm.queries import url_verdicts
from slatehouse.llm.urls import ALLOW, BLOCK, apply_url_rules, create_url_rules
from tests.llm.support import get_executed_plan
from tests.support import assert_matches_sql, to_multiset, make_df, collect_as_dict

PAGES_SCHEMA = "page_id long, url string"

EXPECTED_URL_VERDICTS = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "http://example.org": ("example.org", "", None, ALLOW),
    "HTTP://WWW.Example.ORG/en/12?x=/es/": (
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    "http://notexample.org/es/#a": ("notexample.org", "/es/", "org/", ALLOW),
    "x://Éa.com/DE/\n://b.com/de/": ("Éa.com", "/DE/\n://b.com/de/", None, ALLOW),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, ALLOW),
    "http://com?/de/": ("com", "", None, ALLOW),
    "://"
    + "a." * 50_000
    + "com/de/": ("a." * 50_000 + "com", "/de/", "com/de/", BLOCK),
}


def test_applies_crawl_policy_to_edge_case_urls(spark, tmp_path):
    pages_table = pa.table(
        {
            "page_id": range(len(EXPECTED_URL_VERDICTS)),
            "url": list(EXPECTED_URL_VERDICTS),
        }
    )
    pq.write_table(pages_table, tmp_path / "pages.parquet")
    verdicts_df = url_verdicts(spark, str(tmp_path))
    assert [row[1:] for row in sorted(verdicts_df.collect())] == list(
        EXPECTED_URL_VERDICTS.values()
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_executed_plan(verdicts_df)
    )
    assert_matches_sql(verdicts_df, get_expected_sql(url_verdicts), str(tmp_path))


def test_cli_writes_url_verdicts_for_sample_data(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "verdicts")
    main(["url_verdicts", sample_dir, output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), get_expected_sql(url_verdicts), sample_dir
    )


def test_applies_longest_matching_rule_despite_hash_prefix_collisions(
    spark, without_broadcasts
):
    rng = random.Random(1)

    def generate_url_parts():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    def get_expected_verdict(host, path):
        matching_rules = [
            (len(domain + path_prefix), len(domain), decision == BLOCK, decision)
            for decision, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return max(matching_rules)[-1] if matching_rules else "review"

    rules = [(rng.choice([ALLOW, BLOCK]), *generate_url_parts()) for _ in range(300)]
    rules = [rule for rule in rules if len(rule[1] + rule[2]) > 3]
    url_parts = [generate_url_parts() for _ in range(500)]
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(i, f"http://{''.join(parts)}") for i, parts in enumerate(url_parts)],
    )
    verdicts_df = apply_url_rules(
        pages_df, create_url_rules(spark, rules), default="review", prefix_bytes=1
    )
    expected = {i: get_expected_verdict(*parts) for i, parts in enumerate(url_parts)}
    assert (
        collect_as_dict(verdicts_df, "page_id", "verdict") == expected
        and len(set(expected.values())) == 3
    )


def test_handles_duplicates_nulls_column_name_collisions_and_empty_inputs(spark):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(1, "x://a.b"), (1, "x://a.b"), (None, "x://c")]
    )
    pages_df = pages_df.withColumns(dict(host=F.lit("b"), verdict=F.lit(0)))
    rules_df = create_url_rules(
        spark, [(BLOCK, "B", None), (None, "c", ""), (BLOCK, None, "")]
    )
    actual = to_multiset(apply_url_rules(pages_df, rules_df), "page_id", "verdict")
    assert actual == {(1, BLOCK): 2, (None, ALLOW): 1}
    assert to_multiset(apply_url_rules(pages_df, rules_df.limit(0)), "verdict") == {
        (ALLOW,): 3
    }
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
