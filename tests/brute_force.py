"""Slow and obvious versions of the model arithmetic, to hold the jobs against."""

import math
import re
from collections import Counter
from datetime import date, timedelta

import numpy as np

from fraudlens.schemas import CATEGORICAL_FEATURES, FEATURES


def parse_integer(text, ending=""):
    found = re.fullmatch(rf"([+-]?[0-9]+(_[0-9]+)*){ending}", str(text).strip())
    return int(found[1]) if found and -(2**63) <= int(found[1]) < 2**63 else None


def encode(rows) -> np.ndarray:
    def position(text, names):
        name = (text or "").strip().upper()
        return names.index(name) if name in names else None

    def features(row):
        return [
            parse_integer(row["age"], r"(\.0+)?"),
            (
                None
                if row["gender"] is None
                else position(row["gender"], ["", "MALE", "FEMALE"]) or 0
            ),
            parse_integer(row["location"]),
            position(row["subscription_type"], ["FREE", "STANDARD", "PREMIUM"]),
            parse_integer(row["tenure_months"], r"(\.0+)?"),
            position(row["income_bracket"], ["LOW", "MED", "HIGH"]),
            row["event_created_at_ts"] and row["event_created_at_ts"].timestamp(),
            row["transaction_value"],
            position(row["channel_type"], ["ONLINE", "IN-STORE"]),
        ]

    with np.errstate(over="ignore"):
        return np.array([features(row) for row in rows], dtype=np.float32)


def margins(nodes: list[dict], features: np.ndarray) -> np.ndarray:
    """Send the rows down every tree."""
    by_number = {(node["tree_no"], node["node_no"]): node for node in nodes}
    columns = np.ascontiguousarray(features.T, dtype=np.float64)
    total = np.zeros(len(features))

    def descend(node, rows):
        if node["node_kind"] == "leaf":
            total[rows] += node["leaf_value"]
            return
        values = columns[FEATURES.index(node["feature"])][rows]
        passes = (
            values < node["threshold"]
            if node["node_kind"] == "number"
            else np.isin(values, node["categories"])
        )
        left = np.where(np.isnan(values), node["missing_left"], passes)
        descend(by_number[node["tree_no"], node["left_no"]], rows[left])
        descend(by_number[node["tree_no"], node["right_no"]], rows[~left])

    for root in nodes:
        if root["node_no"] == 0:
            descend(root, np.arange(len(features)))
    return total


def compute_shapley_values(
    nodes: list[dict], features: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Shapley values from the worth of all 512 coalitions."""
    size = len(FEATURES)
    members = (np.arange(2**size)[:, None] >> np.arange(size)) % 2 == 1
    mixed = np.where(
        members[None, :, None], features[:, None, None], background[None, None]
    )
    worth = (
        margins(nodes, mixed.reshape(-1, size)).reshape(mixed.shape[:3]).mean(axis=2)
    )
    values = np.zeros(features.shape)
    for coalition, player in zip(*np.nonzero(~members)):
        weight = 1 / (size * math.comb(size - 1, members[coalition].sum()))
        values[:, player] += weight * (
            worth[:, coalition + 2**player] - worth[:, coalition]
        )
    return values


def compute_baseline_row(features: np.ndarray) -> np.ndarray:
    row = []
    for name, column in zip(FEATURES, features.T):
        values = sorted(column[~np.isnan(column)]) or [np.nan]
        row.append(
            Counter(values).most_common(1)[0][0]
            if name in CATEGORICAL_FEATURES
            else values[(len(values) - 1) // 2]
        )
    return np.array([row], dtype=np.float32)


def get_week_start(row: dict) -> date:
    return row["captured_at"].date() - timedelta(days=row["captured_at"].weekday())


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
