import re
from collections import Counter

from pyspark.sql import functions as F

from roadplume.llm import queries, queries_sql, url_filter
from roadplume.llm.bloom import BlockedBloomFilter, BloomFilterSize
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import corpora

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key = F.concat(F.lit("site"), "id")
    bloom = BlockedBloomFilter.build(spark.range(5000), key)
    candidates_df = spark.range(55_000).filter(bloom.might_contain(key))
    assert candidates_df.filter("id < 5000").count() == 5000
    assert candidates_df.filter("id >= 5000").count() < 150


def test_parses_urls_and_applies_longest_matching_rule(spark):
    # Synthetic URLs.
    cases = [
        (
            "HTTP://WWW.Example.NET/en/a?x#y",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?to=/x", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("http://É.ORG/fr/\n#", "É.org", "/fr/\n", "org/fr/", "allow"),
        ("a://b/c://example.com/de/", "b", "/c://example.com/de/", None, "allow"),
        (
            "http://" + "a." * 50_000 + "net/",
            "a." * 50_000 + "net",
            "/",
            "net/",
            "block",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, [(None, url) for url, *_ in cases] * 2)
    pages_df = corpora.add_marker_columns(
        pages_df, "possible_hits", "lane", "host", "rule", "verdict"
    )
    verdicts_df = url_filter.apply_url_rules(
        pages_df, url_filter.create_rule_table(spark, queries.URL_RULES)
    )
    assert Counter(
        collect_sorted_rows(verdicts_df, "url", "host", "path", "rule", "verdict")
    ) == Counter(cases * 2)
    corpora.assert_columns_preserved(verdicts_df, "possible_hits", "lane")


def test_exact_join_removes_bloom_filter_false_positives(spark, rng, no_broadcasts):
    def generate_url_parts() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(1, 4)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))]
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_url_parts()) for _ in range(300)
    ]
    rules = [rule for rule in rules if len(rule[1]) > 1]
    url_parts = [generate_url_parts() for _ in range(600)] + [rules[0][1:]] * 300

    def get_expected_match(host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matching_rules)[2:] if matching_rules else ("block", None)

    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(i, "s://" + "".join(parts)) for i, parts in enumerate(url_parts)],
    )
    invalid_rules = [
        (None, "a", "/"),
        ("maybe", "b", "/"),
        ("allow", None, "/"),
        ("allow", "c.", "d/"),
    ]
    verdicts_df = url_filter.apply_url_rules(
        pages_df,
        make_df(spark, RULES_SCHEMA, rules + invalid_rules),
        default="block",
        bloom_size=BloomFilterSize(1, 1),
    )
    expected = [(i, *get_expected_match(*parts)) for i, parts in enumerate(url_parts)]
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict", "rule") == expected


def test_handles_empty_pages_and_rules(spark):
    empty_rules_df = url_filter.create_rule_table(spark, [])
    assert url_filter.apply_url_rules(
        make_df(spark, PAGES_SCHEMA, []), empty_rules_df
    ).isEmpty()
    verdicts_df = url_filter.apply_url_rules(
        make_df(spark, PAGES_SCHEMA, [(1, "a://b/")]), empty_rules_df
    )
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [(None, "allow")]


def test_verdicts_match_sql_without_python_udfs(spark, small_dir):
    verdicts_df = queries.url_verdicts(spark, small_dir)
    assert not re.search(
        "Python|Arrow|RDD|NestedLoop|html", corpora.get_physical_plan(verdicts_df)
    )
    assert_same_rows(
        verdicts_df,
        corpora.run_sql_on_table(small_dir, "pages", queries_sql.URL_VERDICTS),
    )
