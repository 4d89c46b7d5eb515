"""Fuzzy matching of names that differ in only one short token, such as a chain's numbered stores.

Such names skew any character-based blocking key. Since two of them differ only in that token, they
match if and only if their tokens have a long enough common subsequence. Joining on those few
subsequences finds every match without pairwise comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    length,
    lit,
    overlay,
    posexplode,
    sequence,
    split,
    transform,
    when,
)

from tallyard.operators.joins import lookup_join
from tallyard.operators.keyed import latest_per_key
from tallyard.sources.scratch import materialize

# Longer tokens have too many subsequences, and smaller chains are cheap to compare pairwise.
MAX_TOKEN, MIN_NAMES = 12, 32


def find_chain_members(forms: DataFrame) -> DataFrame:
    """Return the largest ``chain`` and varying ``token`` of each ``id`` whose ``form`` is in a chain."""
    tokenized = forms.select("id", "form", split("form", " ").alias("tokens"))
    masked_tokens = transform(
        "tokens", lambda token, i: when(i != col("pos"), token).otherwise("")
    )
    candidates = (
        tokenized.select("*", posexplode("tokens").alias("pos", "token"))
        .filter(length("token") <= MAX_TOKEN)
        .select("id", "token", array_join(masked_tokens, " ").alias("chain"))
    )
    chains = candidates.groupBy("chain").agg(
        count("*").alias("chain_size"), collect_set(length("token")).alias("lengths")
    )
    members = lookup_join(
        candidates, chains.filter(col("chain_size") >= MIN_NAMES), ["chain"]
    )
    return latest_per_key(members, ["id"], ["chain_size", "chain"])


def _subsequences(token: Column, deletions: Column) -> Column:
    def get_single_deletions(text: Column) -> Column:
        positions = sequence(lit(1), length(text))
        return transform(positions, lambda pos: overlay(text, lit(""), pos, 1))

    def expand_deletions(variants: Column, _: Column) -> Column:
        return array_distinct(flatten(transform(variants, get_single_deletions)))

    return aggregate(
        array_repeat(lit(0), deletions.cast("int")), array(token), expand_deletions
    )


def find_chain_links(members: DataFrame, threshold: int) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect all matching members of each chain."""
    token_len = length("token")
    other_len = col("other")
    chain_len = length("chain")
    min_common_len = greatest(
        ceil(threshold * (2 * chain_len + token_len + other_len) / 200) - chain_len,
        lit(0),
    )
    entries = materialize(
        members.withColumn("other", explode("lengths"))
        .filter(min_common_len <= least(token_len, other_len))
        .select(
            "id",
            token_len.alias("own"),
            "chain",
            least(token_len, other_len).alias("shorter"),
            greatest(token_len, other_len).alias("longer"),
            explode(_subsequences(col("token"), token_len - min_common_len)).alias(
                "common"
            ),
        )
    )
    bucket_keys = ["chain", "shorter", "longer", "common"]
    # A bucket is specific to a pair of token lengths, so it yields edges only if both are present.
    has_match = expr("count(*) > 1 AND min(own) = shorter AND max(own) = longer").alias(
        "connects"
    )
    pivots = (
        entries.groupBy(bucket_keys)
        .agg(F.min("id").alias("b"), has_match)
        .filter("connects")
    )
    return lookup_join(entries, pivots, bucket_keys).select(col("id").alias("a"), "b")
