"""Typed point tables: embeddings, typed vectors, wide specimen measures, order lines, parts.

Each builder validates, widens to ``array<double>`` and keeps the column that
orders the points for seeding.  Filters and projections are plain Catalyst
expressions, so they reach the Parquet scan (pruned columns, pushed filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrifuge.functions.numbers import is_finite
from centrifuge.functions.vectors import as_double_vector, is_valid_vector, leading, vector_problem

EMBEDDING_DIM = 64
VECTOR_DIM = 16
SPECIMEN_MEASURES = ["outer_len", "outer_wid", "inner_len", "inner_wid"]
LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
LINEITEM_ORDER = ["l_orderkey", "l_linenumber"] + LINEITEM_MEASURES


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def embedding_points(embeddings: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Valid embeddings as points ``(vec_id, features, label)``, features widened to double."""
    widened = as_double_vector(F.col("embedding"))
    return (embeddings.select("vec_id", widened.alias("features"), "label")
            .filter(is_valid_vector(F.col("features"), dim)))


def valid_vector_points(vector_points: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Typed points with exactly ``dim`` finite features: ``(point_id, features, label)``."""
    return (vector_points.select("point_id", "features", "label")
            .filter(is_valid_vector(F.col("features"), dim)))


def vector_point_rejects(vector_points: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Typed points that are not valid, with ``point_id`` and a reason."""
    reason = vector_problem(F.col("features"), dim)
    return vector_points.select("point_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def leading_dimensions(points: DataFrame, dim: int, width: int | None = None, features_col: str = "features") -> DataFrame:
    """Keep only the first ``dim`` features.  A ``dim`` above the width is an error."""
    if dim < 1:
        raise ValueError("dim must be at least 1")
    if width is not None and dim > width:
        raise ValueError(f"dim {dim} exceeds the feature width {width}")
    checked = F.when(F.size(features_col) >= dim, leading(F.col(features_col), dim)).otherwise(
        F.raise_error(F.lit(f"a feature vector is shorter than dim {dim}")))
    return points.withColumn(features_col, checked)


def specimen_vectors(specimens: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Specimens as points ``(specimen_id, features, label, site, measured_at)``.

    Rows loaded twice (same ``specimen_id``) count once; rows with a null in a
    chosen column are left out; other values are kept as they are.
    """
    cols = cols or SPECIMEN_MEASURES
    unknown = [c for c in cols if c not in SPECIMEN_MEASURES]
    if unknown:
        raise ValueError(f"not measure columns: {unknown}")
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    # Copies share specimen_id and every value, so a hash distinct over the raw
    # columns removes them before the vector is built.
    rows = specimens.filter(complete).select("specimen_id", *cols, "species", "site", "measured_at").distinct()
    return rows.select("specimen_id", F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
                       F.col("species").alias("label"), "site", "measured_at")


def select_features(df: DataFrame, cols: list, id_col: str) -> DataFrame:
    """Build ``features`` from columns chosen by name or position, cast to double."""
    names = [df.columns[c] if isinstance(c, int) else c for c in cols]
    return df.select(F.col(id_col), F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
                     *[c for c in df.columns if c not in names and c != id_col])


def lineitem_points(lineitem: DataFrame) -> DataFrame:
    """Order lines with four finite measures: order columns, ``features`` and the return flag."""
    ok = F.lit(True)
    for c in LINEITEM_MEASURES:
        ok = ok & is_finite(F.col(c))
    return (lineitem.filter(ok)
            .select("l_orderkey", "l_linenumber", *LINEITEM_MEASURES, "l_returnflag",
                    F.array(*[F.col(c) for c in LINEITEM_MEASURES]).alias("features")))


def part_points(part: DataFrame) -> DataFrame:
    """Parts with a size and a finite price: ``(p_partkey, features=[size, price])``."""
    return (part.filter(F.col("p_size").isNotNull() & is_finite(F.col("p_retailprice")))
            .select("p_partkey", F.array(F.col("p_size").cast("double"), F.col("p_retailprice")).alias("features")))
