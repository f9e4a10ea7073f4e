"""An independent, single-machine Lloyd loop used only to check the Spark engine."""

import numpy as np


def lloyd(x, k, max_iter=30, tol=1e-3, stop="absolute", empty="keep", init=None):
    x = np.asarray(x, dtype=np.float64)
    n, d = x.shape
    cents = x[:k].copy() if init is None else np.asarray(init, dtype=np.float64).copy()
    ids = list(range(len(cents)))
    threshold = tol ** 2 * k * d if stop == "absolute" else tol * np.var(x, axis=0).mean()
    prev_labels = None
    it = 0
    converged = False
    while True:
        dist = np.stack([((x - c) ** 2).sum(axis=1) for c in cents], axis=1)
        labels = dist.argmin(axis=1)
        new = cents.copy()
        keep = np.ones(len(cents), dtype=bool)
        for j in range(len(cents)):
            members = x[labels == j]
            if len(members):
                new[j] = members.mean(axis=0)
            elif empty == "drop":
                keep[j] = False
        shift = float(((new - cents) ** 2).sum(axis=1)[keep].sum())
        changed = None if prev_labels is None else int((np.array(ids)[labels] != np.array(prev_ids)[prev_labels]).sum())
        prev_labels, prev_ids = labels, list(ids)
        cents = new[keep]
        ids = [i for i, kept in zip(ids, keep) if kept]
        it += 1
        if stop == "absolute":
            done = shift < threshold
        else:
            done = shift <= threshold or changed == 0
        if done:
            converged = True
            break
        if max_iter is not None and it >= max_iter:
            break
    dist = np.stack([((x - c) ** 2).sum(axis=1) for c in cents], axis=1)
    labels = dist.argmin(axis=1)
    sizes = np.bincount(labels, minlength=len(cents))
    return {"ids": ids, "centroids": cents, "iterations": it, "converged": converged, "sizes": sizes,
            "wcss": float(dist.min(axis=1).sum())}
