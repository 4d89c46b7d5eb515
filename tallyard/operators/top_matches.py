"""Top-k similarity join: find each query name's best matches, pruning pairs that cannot qualify.

Cheap upper bounds on the scores drive two passes over the tiles. The first scores a few seed pairs,
whose ``k``-th best score is a lower bound on the true ``k``-th best. The second scores only pairs
whose upper bound reaches their query name's lower bound, and skips tiles that have no such pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from tallyard.functions.similarity import SCORES
from tallyard.operators.joins import Lookup
from tallyard.operators.matching import Comparison

# The first pass scores ``SEEDS_PER_RANK * k`` pairs per query name and tile.
SEEDS_PER_RANK = 2


def find_top_k_candidates(comparison: Comparison, score_col: str, k: int) -> DataFrame:
    """Return a superset of each query name's top ``k`` pairs by score, including ties.

    ``score_col`` is one of :data:`SCORES` or their mean, ``ratio_avg``.
    """
    name_col = comparison.wanted_name
    score_indices = (
        list(range(len(SCORES)))
        if score_col == "ratio_avg"
        else [SCORES.index(score_col)]
    )

    def select_seed_pairs(upper_bounds: np.ndarray, _: pa.Table) -> np.ndarray:
        sorted_indices = np.argsort(
            -upper_bounds[score_indices].sum(axis=0, dtype=np.int16), kind="stable"
        )
        is_seed = np.zeros(sorted_indices.shape, bool)
        np.put_along_axis(
            is_seed, sorted_indices[:, : SEEDS_PER_RANK * k], True, axis=1
        )
        return is_seed

    def select_candidate_pairs(upper_bounds: np.ndarray, names: pa.Table) -> np.ndarray:
        return (
            upper_bounds[score_indices].mean(axis=0)
            >= names["floor"].to_numpy()[:, None]
        )

    rank = row_number().over(Window.partitionBy(name_col).orderBy(desc(score_col)))
    ranked_seeds = comparison.scored(choose=select_seed_pairs).withColumn("place", rank)
    lower_bounds = ranked_seeds.filter(col("place") == k).select(
        name_col, col(score_col).alias("floor")
    )
    names_with_bounds = comparison.names.table.join(
        lower_bounds, name_col, "left"
    ).fillna(0, "floor")
    return comparison.scored(Lookup(names_with_bounds), select_candidate_pairs)
