"""Chosen-path trees for bucketing similar sets into small nodes.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018). Each node
samples MinHash tokens by hashing its path, and routes sets to child nodes by their values for those
tokens. The probability that two sets match on a token equals their Jaccard similarity. Only nodes
too large for an all-pairs comparison are split again, so most sets stop at the first level.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import accumulate, count
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.shingles import TOKENS
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.staging import stage

# Below the root, each node makes two selections of three tokens. A pair with similarity 0.8 then
# shares one child on average, while a pair with 0.4 is separated seven times out of eight.
_SELECTIONS = 2
_TOKENS_PER_SELECTION = 3
# At or above this fraction of the threshold, further splitting saves almost no comparisons.
_DENSE_NODE_SIMILARITY = 0.75
_SIMILARITY_TOKENS = 32
# Fraction of the false-negative budget spent on prefiltering pairs by their sketches.
_SCREENING_SHARE = 0.01


@dataclass(frozen=True)
class Forest:
    """A forest of independent trees, sized to find a pair at ``threshold`` with probability ``recall``.

    The guarantee holds for a pair that traverses all ``levels``. Recall is much higher for pairs that
    stop earlier or are more similar. A leaf holds up to ``leaf_sets`` sets and about
    ``leaf_shingles`` shingles, which bounds the memory used per comparison.
    """

    threshold: float = 0.8
    recall: float = 0.999
    levels: int = 3
    leaf_sets: int = 250
    leaf_shingles: int = 500_000

    def __post_init__(self):
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in [0.5, 1] and the recall in (0, 1)"
            )
        if self.levels < 1 or not 2 <= self.leaf_sets <= self.leaf_shingles:
            raise ValueError("a tree needs a level, and a leaf needs room for two sets")

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly on the boundary."""
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching tokens for a candidate pair to be verified."""
        miss_budget = (1 - self.recall) * _SCREENING_SHARE
        return sum(
            miss_prob <= miss_budget
            for miss_prob in accumulate(self._agreement_chances())
        )

    @property
    def trees(self) -> int:
        """The minimum number of trees to reach the recall, given that all sample the same tokens."""
        outcomes = list(enumerate(self._agreement_chances()))[self.least_agreement :]
        miss_distribution = [
            (prob, 1 - self._survival(num_matches / TOKENS))
            for num_matches, prob in outcomes
        ]
        return next(
            num_trees
            for num_trees in count(1)
            if sum(
                prob * (1 - miss_prob**num_trees)
                for prob, miss_prob in miss_distribution
            )
            >= self.recall
        )

    def descend(self, sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Route sets (``n_shingles``, ``tokens`` and any other columns) through all trees.

        The first result has one row per set and leaf ``node`` it reaches. The second, if any, holds
        the members of dense nodes: oversized nodes whose sets are too similar to separate by
        splitting, or that are on the last level. Each has its ``load`` and its node's ``node_load``.
        """
        uncapped_load = F.greatest(
            "n_shingles", F.lit(self.leaf_shingles // self.leaf_sets)
        )
        load = F.least(uncapped_load, F.lit(self.leaf_shingles // 2))
        root = sets.withColumns({"node": F.lit(0).cast("long"), "load": load})
        members = _split_nodes(root, self.trees, 1)
        leaf_dfs = []
        dense_dfs = []
        for level in range(1, self.levels + 1):
            node_loads = members.groupBy("node").agg(F.sum("load").alias("node_load"))
            oversized_nodes = stage(
                node_loads.filter(F.col("node_load") > self.leaf_shingles)
            )
            leaf_dfs.append(lookup_join(members, oversized_nodes, ["node"], "anti"))
            if not oversized_nodes.row_count:
                break
            oversized_members = stage(
                lookup_join(members, oversized_nodes, ["node"], "inner")
            ).rows
            splittable_nodes = (
                stage(self._mixed_nodes(oversized_members))
                if level < self.levels
                else None
            )
            if not (splittable_nodes and splittable_nodes.row_count):
                dense_dfs.append(oversized_members)
                break
            if splittable_nodes.row_count < oversized_nodes.row_count:
                dense_dfs.append(
                    lookup_join(oversized_members, splittable_nodes, ["node"], "anti")
                )
            parents = lookup_join(
                oversized_members, splittable_nodes, ["node"], "semi"
            ).drop("node_load")
            members = stage(
                _split_nodes(parents, _SELECTIONS, _TOKENS_PER_SELECTION)
            ).rows
        return reduce(DataFrame.union, leaf_dfs), (
            reduce(DataFrame.union, dense_dfs) if dense_dfs else None
        )

    def _mixed_nodes(self, members: DataFrame) -> DataFrame:
        """Return the nodes whose average pairwise similarity is well below the threshold.

        The average is estimated by mapping one bit of a token to +1 or -1 and squaring its mean.
        """
        signs = (
            F.get("tokens", n).bitwiseAND(1) * 2 - 1 for n in range(_SIMILARITY_TOKENS)
        )
        squared_means = F.transform(
            F.array(*map(F.avg, signs)), lambda mean: mean * mean
        )
        similarity_sum = F.aggregate(squared_means, F.lit(0.0), lambda acc, x: acc + x)
        similarities = members.groupBy("node").agg(
            (similarity_sum / _SIMILARITY_TOKENS).alias("likeness")
        )
        return similarities.filter(
            F.col("likeness") < _DENSE_NODE_SIMILARITY * self.threshold
        )

    def _agreement_chances(self) -> list[float]:
        """Return the binomial distribution of the matching token count for a pair at the threshold."""
        p = self.threshold
        return [
            comb(TOKENS, n) * p**n * (1 - p) ** (TOKENS - n) for n in range(TOKENS + 1)
        ]

    def _survival(self, match_rate: float) -> float:
        """Return the probability that a pair still shares a node on the last level of one tree."""
        survival_prob = 1.0
        for _ in range(self.levels - 1):
            survival_prob = (
                1
                - (1 - survival_prob * match_rate**_TOKENS_PER_SELECTION) ** _SELECTIONS
            )
        return match_rate * survival_prob


def _split_nodes(
    members: DataFrame, num_selections: int, tokens_per_selection: int
) -> DataFrame:
    def compute_child_id(selection: int) -> Column:
        path_hash = F.xxhash64("node", F.lit(selection))
        token_indices = (
            F.pmod(F.hash(path_hash, F.lit(i)), F.lit(TOKENS))
            for i in range(tokens_per_selection)
        )
        return F.xxhash64(path_hash, *(F.get("tokens", i) for i in token_indices))

    child_ids = F.explode(F.array(*map(compute_child_id, range(num_selections))))
    return members.withColumn("node", child_ids)
