"""Iterative plans: the partial-sum kernel, the Lloyd loop, sweeps and histories."""
