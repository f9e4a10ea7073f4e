"""Scoring many centroid sets against the points in one pass."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from centrifuge.plans.kernel import STAT_CHANGED, STAT_COUNT, STAT_SQ_DISTANCE, KernelModel, partial_statistics


def evaluate_sets(points: DataFrame, sets: list[tuple[np.ndarray, np.ndarray]], compare_previous: bool = False,
                  features_col: str = "features") -> list[dict]:
    """For each ``(ids, centroids)`` set: sizes, WCSS and, optionally, label changes.

    With ``compare_previous`` the entry for set i also counts the points whose
    nearest centroid id differs between set i - 1 and set i (None for set 0).
    All sets are scored in the same scan.
    """
    models = []
    for i, (ids, cents) in enumerate(sets):
        prev = sets[i - 1] if compare_previous and i > 0 else (None, None)
        models.append(KernelModel(i, None, cents.shape[1], ids, cents, prev_ids=prev[0], prev_centroids=prev[1],
                                  with_sums=False))
    rows = partial_statistics(points, models, features_col).collect()
    out = [{"sizes": {}, "sq": {}, "changed": None if not compare_previous or i == 0 else 0.0} for i in range(len(sets))]
    for r in rows:
        entry = out[r["model"]]
        if r["stat"] == STAT_COUNT:
            entry["sizes"][r["cluster_id"]] = r["value"]
        elif r["stat"] == STAT_SQ_DISTANCE:
            entry["sq"][r["cluster_id"]] = r["value"]
        elif r["stat"] == STAT_CHANGED and entry["changed"] is not None:
            entry["changed"] += r["value"]
    for entry in out:
        entry["wcss"] = float(sum(entry["sq"].values()))
        entry["n_points"] = int(round(sum(entry["sizes"].values())))
        if entry["changed"] is not None:
            entry["changed"] = int(round(entry["changed"]))
    return out
