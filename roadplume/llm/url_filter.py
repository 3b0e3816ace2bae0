"""URL allowlist and blocklist filtering, using only column expressions.

A rule is a canonical URL: a lower-case host and a path, such as ``example.net/en/``. For each page,
the candidate rule keys that would match it are checked against a Bloom filter of the rules. Pages
without a Bloom filter hit are never shuffled. The hits go through an exact hash join with the
rules to remove false positives.
"""

import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.llm import layout
from roadplume.llm.bloom import BlockedBloomFilter, BloomFilterSize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rule table for ``apply_url_rules`` from a short list of (verdict, host, path)."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(
            rule_array.cast("array<struct<verdict:string, host:string, path:string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    url_col: str = "url",
    bloom_size: BloomFilterSize = BloomFilterSize(),
) -> DataFrame:
    """Add each page's ``host`` and ``path``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has columns ``verdict``, ``host`` and ``path`` and may be of any size. A rule matches
    its host and all subdomains if its path is a prefix of the page's. The longest rule takes
    precedence, with ties broken by the longer host; a rule listed with both verdicts blocks. A null
    rule path is treated as empty and matches every path. Rules with no host, an unknown verdict or
    a non-empty path without a leading slash are ignored.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or has
    no ``://`` gets an empty host and path. Each input row, duplicate or not, yields one output row.
    """
    valid_rules = storage.materialize(_normalize_rules(rules), "url-rules")
    bloom = BlockedBloomFilter.build(valid_rules, F.col("rule"), bloom_size)
    # Both sets are bounded by the length of the longest rule.
    label_counts, path_lengths = valid_rules.agg(
        F.collect_set("label_count"), F.collect_set("path_length")
    ).first()

    url = F.coalesce(F.col(url_col), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    parsed = parsed.drop("rule", "verdict")
    hits_col = layout.unique_column_name(parsed, "possible_hits")
    rule_keys = _candidate_rule_keys(
        F.col("host"), F.col("path"), label_counts, path_lengths
    )
    probed = parsed.withColumn(
        hits_col, F.filter(rule_keys, lambda key: bloom.might_contain(key))
    )

    candidates = probed.filter(F.size(hits_col) > 0)
    matches = storage.materialize(
        _resolve_rule_matches(candidates, hits_col, valid_rules), "url-decisions"
    )
    joined = layout.lookup_join(
        candidates, matches, [hits_col], spread_by=layout.row_hash(parsed)
    )
    unmatched = probed.filter(F.size(hits_col) == 0)
    return (
        unmatched.unionByName(joined, allowMissingColumns=True)
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
        .drop(hits_col)
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & (host != "")
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    return (
        rules.filter(is_valid)
        .groupBy(
            F.concat(host, path).alias("rule"),
            F.size(F.split(host, r"\.")).alias("label_count"),
            F.length(path).alias("path_length"),
        )
        .agg(
            F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
    )


def _candidate_rule_keys(
    host: Column, path: Column, label_counts: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Combine all host suffixes and path prefixes of the given lengths, shortest host first."""
    suffixes = F.transform(
        layout.constant_array(sorted(label_counts), "int"),
        lambda label_count: F.call_function(
            "substring_index", host, F.lit("."), -label_count
        ),
    )
    lengths = F.filter(
        layout.constant_array(sorted(path_lengths), "int"),
        lambda length: length <= F.length(path),
    )
    return F.flatten(
        F.transform(
            F.array_distinct(suffixes),
            lambda suffix: F.transform(
                lengths, lambda n: F.concat(suffix, F.left(path, n))
            ),
        )
    )


def _resolve_rule_matches(
    candidates: DataFrame, hits_col: str, rules: DataFrame
) -> DataFrame:
    """Return the best rule for each distinct set of Bloom filter hits with a true match."""
    hits = candidates.select(hits_col).distinct()
    hits = hits.select(hits_col, F.posexplode(hits_col).alias("place", "rule"))
    matches = layout.lookup_join(
        hits, rules, ["rule"], hits_col, "inner", strategy="shuffle_hash"
    )
    best_match = F.max(F.struct(F.length("rule"), "place", "rule", "verdict")).alias(
        "best"
    )
    return (
        matches.groupBy(hits_col)
        .agg(best_match)
        .select(hits_col, "best.rule", "best.verdict")
    )
