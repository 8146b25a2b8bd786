"""Exact interventional Shapley values of a tree model's margin, precomputed as lookup tables.

A hybrid sample takes some features from the explained row and the rest from a background row. It reaches a leaf only if
every feature on the leaf's path comes from a row that satisfies the path's conditions. The Shapley values of that game
have a closed form (Lundberg et al., 2020, "From local explanations to global understanding with explainable AI for
trees") and depend on both rows only through their outcome bytes, so a histogram of outcome bytes can represent a
background dataset of any size.
"""

from functools import cache
from itertools import product
from math import comb

import numpy as np

from fraudlens.models.ensemble import OUTCOMES, Model
from fraudlens.schemas import FEATURES


def contribution_tables(model: Model, background: np.ndarray) -> np.ndarray:
    """Compute feature contributions by leaf group and outcome byte, given each byte's background frequency."""
    tables = np.zeros((len(model.groups), len(FEATURES), len(OUTCOMES)))
    for group, outcome_freqs, table in zip(model.groups, background, tables):
        for leaf in group.leaves:
            agreement = group.agreement(leaf)
            if not agreement:
                continue
            patterns = sum(
                agrees << bit for bit, agrees in enumerate(agreement.values())
            )
            pattern_freqs = np.bincount(
                patterns, outcome_freqs, minlength=2 ** len(agreement)
            )
            table[list(agreement)] += (
                leaf.value
                * (_unit_leaf_shapley_values(len(agreement)) @ pattern_freqs)[
                    :, patterns
                ]
            )
    return np.ascontiguousarray(tables.transpose(0, 2, 1))


@cache
def _unit_leaf_shapley_values(size: int) -> np.ndarray:
    """Compute Shapley values for a leaf of value 1, indexed by feature and the row and background agreement masks."""
    full_mask = 2**size - 1
    values = np.zeros((size, full_mask + 1, full_mask + 1))
    for row_mask, background_mask in product(range(full_mask + 1), repeat=2):
        if row_mask | background_mask != full_mask:
            continue
        required = row_mask & ~background_mask
        excluded = background_mask & ~row_mask
        num_combinations = comb((required | excluded).bit_count(), required.bit_count())
        for bit in range(size):
            for members, sign in ((required, 1), (excluded, -1)):
                if members >> bit & 1:
                    values[bit, row_mask, background_mask] = sign / (
                        members.bit_count() * num_combinations
                    )
    return values
