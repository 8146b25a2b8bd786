"""Synthetic decision trees and edge-case feature values that exercise their split thresholds."""

import random

import numpy as np

from fraudlens.schemas import FEATURES

_POINTS = [-1, 0, 0.1, 1, 2, 2.5, 3]


def leaf(tree_no: int, node_no: int, value: float) -> dict:
    split_defaults = {
        "feature": "",
        "threshold": 0.0,
        "categories": [],
        "missing_left": False,
        "left_no": -1,
        "right_no": -1,
    }
    node_key = {"model_version": "v4", "tree_no": tree_no, "node_no": node_no}
    return node_key | {"node_kind": "leaf", "leaf_value": value} | split_defaults


def make_random_trees(num_trees: int, depth: int) -> list[dict]:
    rng, nodes = random.Random(depth), []
    for tree_no in range(num_trees):
        for node_no in range(2 ** (depth + 1) - 1):
            node = leaf(tree_no, node_no, rng.uniform(-1, 1))
            if node_no < 2**depth - 1:
                node |= {
                    "node_kind": rng.choice(["number", "category"]),
                    "feature": rng.choice(FEATURES),
                    "threshold": rng.choice(_POINTS),
                    "categories": rng.sample(range(-1, 4), rng.randrange(4)),
                    "missing_left": rng.random() < 0.5,
                    "left_no": 2 * node_no + 1,
                    "right_no": 2 * node_no + 2,
                }
            nodes.append(node)
    return nodes


def make_edge_case_features(num_rows: int) -> np.ndarray:
    values = np.array([*_POINTS, -0.0, 0.5, np.nan, np.inf, -np.inf], dtype=np.float32)
    return np.random.default_rng(num_rows).choice(values, (num_rows, len(FEATURES)))
