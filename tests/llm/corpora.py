"""Helpers for building small test corpora from synthetic words and languages."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparing import run_sql

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

SYLLABLES = {
    "ka": ["ka", "ki", "to", "mu", "ra", "shi"],
    "ol": ["ol", "und", "berg", "ich", "sch", "ü"],
    "жи": ["жи", "ло", "ва", "ст", "ны", "ре"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "123 !?",
    "\0",
    "\u0301",
    "😀 𠀀",
    "İ ß\u00a0É",
    "a" * 70_000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_removed] = [
            f"edit{rng.randrange(10**6)}"
        ] * n_added
    return " ".join(words)


def documents(spark, texts) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def add_marker_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def assert_columns_preserved(result_df: DataFrame, *names: str) -> None:
    assert result_df.select(*[f"`{name}`" for name in names]).distinct().collect() == [
        names
    ]


def brute_force_components(ids, is_linked) -> list[tuple[int, int]]:
    """Return each row's (minimum ID in its connected component, degree) by testing every pair."""
    edges = [(a, b) for a in range(len(ids)) for b in range(a) if is_linked(a, b)]
    component_ids = list(ids)
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    degrees = Counter(node for edge in edges for node in edge)
    return [(component_ids[node], degrees[node]) for node in range(len(ids))]


def run_sql_on_table(data_dir, table_name: str, sql: str):
    return run_sql(
        data_dir, sql, **{table_name: pq.read_table(f"{data_dir}/{table_name}.parquet")}
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
