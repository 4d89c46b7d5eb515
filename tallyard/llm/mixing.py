"""Weighted source mixing by hash-threshold sampling, without sorting the documents.

Each document gets a sampling hash (the ``lot`` column). All documents of a source are repeated for
a whole number of epochs, and those whose hash is below the source's threshold get one extra copy.
A larger budget only raises thresholds, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyard.llm.tables import text_or_empty
from tallyard.operators.joins import Lookup, lookup_join
from tallyard.operators.ordering import with_position
from tallyard.sources.scratch import materialize, materialize_with_metrics

# The sampling hash has LOT_BITS bits; each histogram pass resolves BUCKET_BITS of them.
LOT_BITS, BUCKET_BITS = 60, 12

_QUOTA_COLUMNS = ["key", "budget", "source_size", "target", "epochs"]


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))


def _key() -> Column:
    """Wrap ``source`` in an array to get a null-safe join key."""
    return array("source").alias("key")


def _lot(seed: int) -> Column:
    hashed = xxhash64(lit(seed), "doc_id", "text")
    return shiftrightunsigned(hashed, 64 - LOT_BITS).alias("lot")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    sources = materialize(
        docs.select(isnull("source").alias("is_null"), "source").distinct()
    )
    weight = lit([float(weight) for weight in weights])[col("position") % len(weights)]
    return with_position(sources, ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


def _allocate_target_tokens(
    sources: DataFrame, tokens: float, max_epochs: int
) -> Column:
    """Allocate ``tokens`` by weight, repeatedly redistributing any excess over a source's cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= tokens_per_weight * weight
        capped = when(is_capped, cap).otherwise(0)
        uncapped = when(~is_capped, weight)
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(capped), F.sum(uncapped)
        ).first()
        updated = (
            (tokens - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if updated <= tokens_per_weight:
            return least(cap, tokens_per_weight * weight)
        tokens_per_weight = updated


def _find_boundary_buckets(
    doc_sizes: DataFrame, quotas: Lookup, shift: int
) -> DataFrame:
    """Narrow each unresolved threshold to the ``2**shift``-wide bucket that fills the quota."""
    offset = col("lot") - col("threshold")
    candidates = quotas.join_to(doc_sizes.select("key", "lot", "size"), ["key"]).filter(
        col("is_open") & offset.between(0, 2 ** (shift + BUCKET_BITS) - 1)
    )
    bucket = shiftright("lot", shift).alias("bucket")
    histogram = candidates.groupBy(*_QUOTA_COLUMNS, "missing", bucket).agg(
        F.sum("size").alias("size"),
        F.min("lot").alias("low"),
        F.max("lot").alias("high"),
    )
    cumulative_window = Window.partitionBy("key", "budget").orderBy("bucket")
    remaining = col("missing") - F.sum("size").over(cumulative_window) + col("size")
    boundary = histogram.withColumn("missing", remaining).filter(
        "0 <= missing AND missing < size"
    )
    is_open = col("low") < col("high")
    nearest = col("low") + (2 * col("missing") >= col("size")).cast("bigint")
    threshold = when(is_open, shiftleft("bucket", shift)).otherwise(nearest)
    return boundary.select(
        *_QUOTA_COLUMNS,
        "missing",
        threshold.alias("threshold"),
        is_open.alias("is_open"),
    )


def _find_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    target = F.round("target").cast("bigint")
    size = greatest("source_size", lit(1))
    quotas = targets.withColumn("epochs", call_function("div", target, size)).select(
        *_QUOTA_COLUMNS,
        (target % size).alias("missing"),
        lit(0).cast("bigint").alias("threshold"),
        (target % size > 0).alias("is_open"),
    )
    resolved, shift = [], LOT_BITS
    while True:
        lookup = Lookup(quotas, n_open=count_if("is_open"))
        resolved.append(
            lookup.table.filter("NOT is_open").select(*_QUOTA_COLUMNS, "threshold")
        )
        if not lookup.measured["n_open"]:
            return reduce(DataFrame.unionByName, resolved)
        shift -= BUCKET_BITS
        quotas = _find_boundary_buckets(doc_sizes, lookup, shift)


@dataclass(frozen=True)
class MixPlan:
    """Sampling thresholds computed by :func:`plan_mix`, one row per source and budget."""

    docs: DataFrame
    sized: DataFrame
    thresholds: DataFrame
    budgets: Sequence[float]
    seed: int

    def _with_copies(self, rows: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not {budget}"
            )
        joined = lookup_join(
            rows, self.thresholds.filter(col("budget") == budget), ["key"]
        )
        extra_copy = (col("lot") < col("threshold")).cast("int")
        return joined.withColumn("copies", col("epochs").cast("int") + extra_copy)

    def amounts(self, budget: float = 1.0) -> DataFrame:
        """Return each row's size, source size and target, sampled size and number of copies."""
        sampled_size = (col("copies") * col("size")).alias("taken")
        with_copies = self._with_copies(self.sized, budget)
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_size, "copies"
        )

    def documents(self, budget: float = 1.0) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy."""
        rows = self.docs.select(struct("*").alias("row"), _key(), _lot(self.seed))
        repeats = explode(array_repeat(lit(0), "copies"))
        return self._with_copies(rows, budget).select("row", repeats).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix per budget, sampling each ``source`` according to its ``weight`` in ``weights``.

    A budget is a fraction of the total corpus ``size``, which defaults to the word count. No
    document is sampled more than ``max_epochs`` times; a capped source's shortfall is redistributed
    to the others by weight. Each source ends up within half a document of its rounded target.
    Sampling depends only on ``seed``, ids and texts, not on partitioning.

    A null source is treated as a regular source. Sources with a missing, null or negative weight
    are excluded; if a source has several weights, the maximum is used. Null or empty text has size
    0, and sources of size 0 are excluded. Long texts are never truncated. Rows with the same id
    (null or not) and text have the same hash and are sampled together as one document.
    :meth:`MixPlan.documents` preserves all other columns, regardless of their names. Empty input
    produces an empty mix.
    """
    size = zeroifnull(word_count() if size is None else size).cast("bigint")
    doc_sizes = materialize(
        docs.select("doc_id", _key(), _lot(seed), size.alias("size"))
    )
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = source_sizes.join(weights, "key", "left")
    sources, metrics = materialize_with_metrics(
        weighted.withColumn("weight", greatest("weight", lit(0.0))),
        tokens=zeroifnull(F.sum("source_size")),
    )
    quotas = [
        struct(
            lit(float(budget)).alias("budget"),
            _allocate_target_tokens(
                sources, budget * metrics["tokens"], max_epochs
            ).alias("target"),
        )
        for budget in set(budgets)
    ]
    targets = sources.select("key", "source_size", inline(array(*quotas)))
    return MixPlan(
        docs, doc_sizes, _find_sampling_thresholds(doc_sizes, targets), budgets, seed
    )
