"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Each document gets the sampling rate closest to 1, in relative entropy, such that every source's
expected word count equals its target and no rate exceeds ``max_copies``. The convex dual has one
multiplier per source, and its solution is ``rate = min(max_copies, exp(multiplier * size))``.
Upsampling and downsampling therefore mostly affect long documents, and as many documents as
possible keep a rate near 1.

The multipliers are found with Newton's method. Each step is one aggregation that computes the
dual's gradient and diagonal Hessian. Rates are then rounded to copy counts by Pareto sampling
(Rosén, 1997), stopping when a source reaches its target. Only one row per source is ever collected
to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.llm import layout

Source = str | None

MAX_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 60
_PRIORITY_BINS = 2**14
_SOURCE_FIELDS = pa.struct(
    {
        "source": pa.string(),
        "size": pa.int64(),
        "target": pa.float64(),
        "multiplier": pa.float64(),
        "cutoff": pa.float64(),
    }
)


@dataclass(frozen=True)
class SourceMix:
    """A source's word count, target word count, dual variable and priority cutoff for rounding."""

    source: Source
    size: int
    target: float
    multiplier: float = 0.0
    cutoff: float = 1.0


@dataclass(frozen=True)
class MixPlan:
    """Sampling parameters for computing each document's copy count independently."""

    sources: Sequence[SourceMix]
    max_copies: int
    seed: int

    def apply(self, sized_docs: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``rate`` and ``copies`` to a result of ``with_sizes``.

        A document with no words gets one copy, unless its source is excluded. Rows with the same
        id and size get the same copy count. Sources missing from the plan get zero copies.
        """
        joined, mix_col = _with_source_mix(sized_docs, self.sources)
        mix = F.col(mix_col)
        rate = _sampling_rate(mix, self.max_copies)
        copies = F.floor(rate) + (_priority(rate, self.seed) < mix["cutoff"]).cast(
            "int"
        )
        columns = {
            "source_size": mix["size"],
            "target": mix["target"],
            "rate": rate,
            "copies": F.coalesce(copies, F.lit(0)).cast("int"),
        }
        return joined.withColumns(columns).drop(mix_col)


def with_sizes(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``size``, the number of words delimited by ASCII whitespace (0 for null text)."""
    word_count = F.regexp_count(text_col, F.lit(_WORD_PATTERN))
    return docs.withColumn("size", F.coalesce(word_count, F.lit(0)).cast("bigint"))


def build_size_table(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Materialize the ``doc_id``, ``source`` and ``size`` table used to plan a mix."""
    size_table = with_sizes(docs, text_col).select("doc_id", "source", "size")
    return storage.materialize(size_table, "mix-sizes")


def collect_source_sizes(size_table: DataFrame) -> dict[Source, int]:
    """Collect word counts per source, including null. Raise if ``MAX_SOURCES`` is exceeded."""
    totals = size_table.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; group them first."
        )
    return dict(totals)


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_copies: int,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, redistributing any excess over a source's cap by weight."""
    targets = dict.fromkeys(sizes, 0.0)
    included = [source for source in sizes if weights.get(source, 0) > 0]
    included.sort(
        key=lambda source: (sizes[source] / weights[source], source is None, source)
    )
    remaining_weight = math.fsum(weights[source] for source in included)
    for i, source in enumerate(included):
        capacity = max_copies * sizes[source]
        if budget * weights[source] <= capacity * remaining_weight:
            return targets | {
                src: budget * weights[src] / remaining_weight for src in included[i:]
            }
        targets[source] = float(capacity)
        budget -= capacity
        remaining_weight -= weights[source]
    return targets


def plan_mix(
    size_table: DataFrame,
    weights: Mapping[Source, float],
    *,
    volume: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with ``volume`` times the total word count of a ``build_size_table`` result.

    Sources without a positive weight are excluded. A source's word count differs from its target by
    at most half a document, counting rows with the same id and size as one document. The plan
    depends on the rows and the seed, not on row order. An empty table produces an empty plan.
    """
    if max_copies < 1 or volume < 0:
        raise ValueError(
            "max_copies must be at least 1 and volume must not be negative."
        )
    sizes = collect_source_sizes(size_table)
    targets = allocate_capped_targets(
        sizes, weights, volume * sum(sizes.values()), max_copies
    )
    sources = [
        SourceMix(source, size, targets[source]) for source, size in sizes.items()
    ]
    sources = _solve_dual(size_table, sources, max_copies)
    cutoffs = _find_rounding_cutoffs(size_table, MixPlan(sources, max_copies, seed))
    sources = [replace(mix, cutoff=cutoffs.get(mix.source, 1.0)) for mix in sources]
    return MixPlan(sources, max_copies, seed)


def sample_mix(docs: DataFrame, plan: MixPlan, text_col: str = "text") -> DataFrame:
    """Replicate each row of ``docs`` by its copy count in ``plan``, without shuffling the text."""
    packed = docs.select("doc_id", "source", F.struct("*").alias("document"))
    with_copies = plan.apply(with_sizes(packed, f"document.{text_col}"))
    replicated = with_copies.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    )
    return replicated.select("document.*")


def _with_source_mix(
    df: DataFrame, sources: Sequence[SourceMix]
) -> tuple[DataFrame, str]:
    """Join each row's ``SourceMix`` as a struct column; return the result and the column name."""
    mix_col = layout.unique_column_name(df, "mix")
    table = pa.table(
        {mix_col: pa.array([asdict(mix) for mix in sources], _SOURCE_FIELDS)}
    )
    mixes = F.broadcast(df.sparkSession.createDataFrame(table))
    return (
        df.join(mixes, F.col("source").eqNullSafe(F.col(mix_col)["source"]), "left"),
        mix_col,
    )


def _sampling_rate(mix: Column, max_copies: int) -> Column:
    log_rate = mix["multiplier"] * F.col("size")
    is_excluded = (mix["target"] == 0) & (mix["size"] > 0)
    is_capped = log_rate >= math.log(max_copies)
    return (
        F.when(is_excluded, 0.0)
        .when(is_capped, float(max_copies))
        .otherwise(F.exp(log_rate))
    )


def _priority(rate: Column, seed: int) -> Column:
    """Return a Pareto rank in (0, 1] that is below 0.5 with probability ``rate - floor(rate)``."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    fraction = rate - F.floor(rate)
    numerator = uniform * (1 - fraction)
    return numerator / (numerator + (1 - uniform) * fraction)


def _solve_dual(
    size_table: DataFrame, sources: list[SourceMix], max_copies: int
) -> list[SourceMix]:
    """Run Newton's method for all sources at once, bisecting when a step leaves its bracket."""
    max_multiplier = math.log(max_copies)
    mixes, brackets = {}, {}
    for mix in sources:
        saturated = mix.target >= max_copies * mix.size
        mixes[mix.source] = replace(
            mix, multiplier=max_multiplier if saturated else 0.0
        )
        if mix.target > 0 and not saturated:
            brackets[mix.source] = (
                min(math.log(mix.target / mix.size), 0.0),
                max_multiplier,
            )

    histogram = storage.materialize(
        size_table.groupBy("source", "size").count(), "mix-histogram"
    )
    for _ in range(_MAX_NEWTON_STEPS):
        if not brackets:
            break
        unsolved = [mixes[source] for source in brackets]
        for source, gradient, curvature in _compute_derivatives(
            histogram, unsolved, max_copies
        ):
            mix, (low, high) = mixes[source], brackets.pop(source)
            if abs(gradient) <= _TOLERANCE * mix.target:
                continue
            low, high = (
                (low, mix.multiplier) if gradient > 0 else (mix.multiplier, high)
            )
            estimate = mix.multiplier - gradient / curvature if curvature else math.nan
            estimate = estimate if low <= estimate <= high else (low + high) / 2
            mixes[source] = replace(mix, multiplier=estimate)
            brackets[source] = (low, high)
    return list(mixes.values())


def _compute_derivatives(
    histogram: DataFrame, sources: list[SourceMix], max_copies: int
) -> list[tuple[Source, float, float]]:
    """Return the dual's gradient and curvature per source, using exact sums for determinism."""
    joined, mix_col = _with_source_mix(histogram, sources)
    mix = F.col(mix_col)
    rate = _sampling_rate(mix, max_copies)
    expected_words = rate * F.col("size") * F.col("count")
    slope = F.when(rate < max_copies, expected_words * F.col("size")).otherwise(0)

    def exact_sum(value: Column) -> Column:
        return F.sum(value.cast("decimal(38, 9)")).cast("double")

    grouped = joined.filter(mix.isNotNull()).groupBy("source")
    return grouped.agg(
        exact_sum(expected_words) - F.max(mix["target"]), exact_sum(slope)
    ).collect()


def _find_rounding_cutoffs(size_table: DataFrame, plan: MixPlan) -> dict[Source, float]:
    """Find the priority cutoff for rounding up that brings each source closest to its target.

    A histogram of priorities locates the bin in which the target is reached. Only the documents in
    that bin are sorted, so a skewed source is never shuffled into a single task.
    """
    joined, mix_col = _with_source_mix(size_table, plan.sources)
    rate = _sampling_rate(F.col(mix_col), plan.max_copies)
    ranked = joined.select(
        "source",
        "size",
        F.col(mix_col)["target"].alias("target"),
        (F.floor(rate) * F.col("size")).alias("certain"),
        _priority(rate, plan.seed).alias("priority"),
    ).withColumn("cell", F.floor(F.col("priority") * _PRIORITY_BINS))

    source_window = Window.partitionBy("source")
    bins = ranked.groupBy("source", "target", "cell").agg(
        F.sum("size").alias("words"), F.sum("certain").alias("certain")
    )
    shortfall = F.greatest(
        F.col("target") - F.sum("certain").over(source_window), F.lit(0.0)
    )
    preceding_words = F.sum("words").over(source_window.orderBy("cell")) - F.col(
        "words"
    )
    cutoff_bins = (
        bins.withColumn("missing", shortfall - preceding_words)
        .filter(f"missing >= 0 AND missing < words AND cell < {_PRIORITY_BINS}")
        .select(F.struct("source", "cell").alias("place"), "missing")
    )

    candidates = (
        ranked.withColumn("place", F.struct("source", "cell"))
        .join(F.broadcast(cutoff_bins), "place")
        .groupBy("source", "cell", "missing", "priority")
        .agg(F.sum("size").alias("words"))
    )
    midpoint = (
        F.sum("words").over(source_window.orderBy("priority")) - F.col("words") / 2
    )
    bin_end = (F.col("cell") + 1) / _PRIORITY_BINS
    cutoff = F.when(midpoint > F.col("missing"), F.col("priority")).otherwise(bin_end)
    return dict(
        candidates.withColumn("stop", cutoff).groupBy("source").min("stop").collect()
    )
