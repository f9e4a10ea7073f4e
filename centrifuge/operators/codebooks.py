"""Compressing vectors: each block of neighbouring features is replaced by the id of its nearest codebook entry.

A codebook holds the final centroids of one fit over all points' values in its block.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrifuge.operators.assignment import nearest_struct
from centrifuge.plans.lloyd import FitResult, FitSpec, fit_many


def _block(number: int, width: int):
    return F.slice("features", number * width + 1, width)


def fit_codebooks(points: DataFrame, id_col: str, blocks: int, width: int, k: int = 16, max_iter: int = 30) -> list[FitResult]:
    """One fit per block of ``width`` features; all blocks share each pass over the points."""
    parts = F.posexplode(F.array(*(_block(b, width) for b in range(blocks)))).alias("block", "features")
    specs = [FitSpec(k=k, max_iter=max_iter, group=b, dim=width) for b in range(blocks)]
    return fit_many(points.select(id_col, parts), specs, id_col=id_col, group_col="block")


def encode(points: DataFrame, id_col: str, codebooks: list[FitResult]) -> DataFrame:
    """``(id, codes, sq_error)``: the nearest entry of each block and the squared distance to what the codes stand for."""
    near = [f"near{b}" for b in range(len(codebooks))]
    found = points.select(id_col, *(nearest_struct(_block(b, book.dim), book.centroid_pairs()).alias(near[b])
                                    for b, book in enumerate(codebooks)))
    return found.select(id_col, F.array(*(F.col(n)["cluster_id"] for n in near)).alias("codes"),
                        reduce(add, (F.col(n)["sq_distance"] for n in near)).alias("sq_error"))
