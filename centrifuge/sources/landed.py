"""Landed text lines: labelled comma-separated points, unlabelled space-separated
points and headerless positional tables.

Every rule is a Catalyst expression; the only shuffle is the hash
de-duplication of lines delivered twice (same ``line_id``), after which each
line is parsed exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrifuge.functions.numbers import (
    NON_FINITE_PATTERN,
    field_problem,
    is_blank,
    is_decimal,
    trim_ws,
)

LABELED_FIELDS = 5
UNLABELED_FIELDS = 3

LANDED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def read_landed(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a landed-lines table with an explicit schema, keeping only ``columns``."""
    schema = LANDED_SCHEMA
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def _field(fields: Column, j: int) -> Column:
    return F.try_element_at(fields, F.lit(j + 1))


def _staged_fields(lines: DataFrame, value_col: str, sep: str, n_fields: int, numeric: int, trim: bool) -> DataFrame:
    """Split once, trim each numeric field once, then judge the fields.

    Every step is its own projection over named columns; Catalyst keeps an
    expensive column computed once when later steps refer to it several
    times, so no regular expression runs twice on the same field.
    """
    value = F.col(value_col)
    staged = (lines.withColumn("_parts", F.split(value, sep, -1))
              .withColumn("blank", is_blank(value)))
    staged = staged.withColumn("n_fields", F.when(F.col("blank"), F.lit(0)).otherwise(F.size("_parts")))
    cells = []
    for j in range(numeric):
        cell = _field(F.col("_parts"), j)
        cells.append((trim_ws(cell) if trim else cell).alias(f"_t{j}"))
    staged = staged.select("*", *cells)
    reason = (F.when(F.col("blank"), F.lit(None).cast("string"))
              .when(F.col("n_fields") != n_fields, F.lit("field_count"))
              .otherwise(F.coalesce(*[field_problem(F.col(f"_t{j}")) for j in range(numeric)])))
    staged = staged.withColumn("reason", reason)
    features = F.when(~F.col("blank") & F.col("reason").isNull(),
                      F.array(*[F.col(f"_t{j}").try_cast("double") for j in range(numeric)]))
    return staged.withColumn("features", features)


def _drop_work(df: DataFrame, numeric: int) -> DataFrame:
    return df.drop("_parts", *[f"_t{j}" for j in range(numeric)])


def classify_labeled(lines: DataFrame, value_col: str = "value", n_fields: int = LABELED_FIELDS) -> DataFrame:
    """Add ``blank``, ``n_fields``, ``reason``, ``features`` and ``label`` to each line.

    A non-blank line is valid when splitting at every comma gives exactly
    ``n_fields`` fields and each field but the last, trimmed, is a finite
    decimal number.  ``reason`` is null for valid and blank lines, otherwise
    ``field_count``, or the problem of the first failing numeric field
    (``not_a_number`` / ``not_finite``).  ``label`` is the last field untouched.
    """
    staged = _staged_fields(lines, value_col, ",", n_fields, n_fields - 1, trim=True)
    staged = staged.withColumn("label", F.when(F.col("features").isNotNull(), _field(F.col("_parts"), n_fields - 1)))
    return _drop_work(staged, n_fields - 1)


def keep_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows meeting ``condition``, selected by a generator rather than a filter.

    A filter on a parsed column would be pushed below the parsing projections
    and re-evaluate the whole parse inside its condition; producing zero or
    one row per input with ``inline`` keeps the parse computed once.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per delivered line: copies of a line are identical rows.

    A hash distinct over the raw columns (a partial distinct per task, then
    one shuffle) before parsing, so each line is parsed once.
    """
    return lines.distinct()


def labeled_points(lines: DataFrame, value_col: str = "value", id_col: str = "line_id",
                   n_fields: int = LABELED_FIELDS, extra: list[str] | None = None) -> DataFrame:
    """Valid labelled lines as points ``(line_id, features, label)``, one per ``line_id``."""
    extra = extra or []
    parsed = classify_labeled(distinct_lines(lines.select(id_col, value_col, *extra)), value_col, n_fields)
    return keep_where(parsed, F.col("features").isNotNull(), [id_col, "features", "label", *extra])


def labeled_rejects(lines: DataFrame, value_col: str = "value", id_col: str = "line_id",
                    n_fields: int = LABELED_FIELDS) -> DataFrame:
    """Non-blank lines that are not valid points, one per ``line_id``, with the reason."""
    parsed = classify_labeled(distinct_lines(lines.select(id_col, "file_name", "line_no", value_col)), value_col,
                              n_fields)
    return keep_where(parsed, F.col("reason").isNotNull(), [id_col, "file_name", "line_no", value_col, "reason"])


def classify_unlabeled(lines: DataFrame, value_col: str = "value", n_fields: int = UNLABELED_FIELDS) -> DataFrame:
    """Add ``blank``, ``reason`` and ``features`` for space-separated lines.

    Lines are split at every single space (a tab is not a separator and two
    spaces in a row make an empty token); a line is valid with exactly
    ``n_fields`` tokens that are all finite decimal numbers.
    """
    return _drop_work(_staged_fields(lines, value_col, " ", n_fields, n_fields, trim=False), n_fields).drop("n_fields")


def unlabeled_points(lines: DataFrame, value_col: str = "value", id_col: str = "line_id",
                     n_fields: int = UNLABELED_FIELDS) -> DataFrame:
    """Valid space-separated lines as points ``(line_id, features)``, one per ``line_id``."""
    parsed = classify_unlabeled(distinct_lines(lines.select(id_col, value_col)), value_col, n_fields)
    return keep_where(parsed, F.col("features").isNotNull(), [id_col, "features"])


def unlabeled_invalid_count(lines: DataFrame, value_col: str = "value", id_col: str = "line_id") -> int:
    """Number of distinct non-blank lines that are not valid points."""
    parsed = classify_unlabeled(distinct_lines(lines.select(id_col, value_col)), value_col)
    return keep_where(parsed, F.col("reason").isNotNull(), [id_col]).count()


# --- text files -------------------------------------------------------------------------


def _ordered_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with an id that orders lines as in the files.

    Text sources have no row index, so the id is (file path, split start,
    position inside the task): ordering by it gives file order, line by line,
    across any number of files and splits.
    """
    df = spark.read.text(path)
    return df.select(
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                 F.monotonically_increasing_id().alias("pos")).alias("id"),
        F.col("value"),
    )


def usual_field_count(lines: DataFrame, value_col: str = "value", separator: str = ",") -> int:
    """The number of fields that most non-blank lines have (the larger one on a tie; 0 without lines)."""
    counts = (lines.filter(~is_blank(F.col(value_col))).groupBy(F.size(F.split(F.col(value_col), separator, -1)).alias("n"))
              .count().orderBy(F.desc("count"), F.desc("n")))
    first = counts.first()
    return first["n"] if first else 0


def read_labeled_points(spark: SparkSession, path: str, n_fields: int | None = None) -> DataFrame:
    """Scan comma-separated labelled text: ``(id, features, label)`` for valid lines.

    Without ``n_fields``, lines have the number of fields that most of them have.

    Blank lines are skipped; lines that are not valid points are left out
    (see :func:`read_labeled_rejects`).  ``id`` orders the lines as written.
    """
    lines = _ordered_text(spark, path)
    parsed = classify_labeled(lines, "value", n_fields or max(2, usual_field_count(lines)))
    return keep_where(parsed, F.col("features").isNotNull(), ["id", "features", "label"])


def read_labeled_rejects(spark: SparkSession, path: str, n_fields: int | None = None) -> DataFrame:
    """Lines of labelled text that are not blank and not valid, with the reason."""
    lines = _ordered_text(spark, path)
    parsed = classify_labeled(lines, "value", n_fields or max(2, usual_field_count(lines)))
    return keep_where(parsed, F.col("reason").isNotNull(), ["id", "value", "reason"])


def read_unlabeled_points(spark: SparkSession, path: str, n_fields: int | None = None) -> DataFrame:
    """Scan space-separated unlabelled text: ``(id, features)`` for valid lines.

    Without ``n_fields``, lines have the number of fields that most of them have.
    """
    lines = _ordered_text(spark, path)
    parsed = classify_unlabeled(lines, "value", n_fields or max(1, usual_field_count(lines, separator=" ")))
    return keep_where(parsed, F.col("features").isNotNull(), ["id", "features"])


# --- headerless positional tables -------------------------------------------------------

# Besides decimals, only these spellings make a column numeric.
NUMERIC_TEXT_PATTERN = r"(?i)^[+-]?(NaN|Infinity)\z"


def positional_fields(lines: DataFrame, n_columns: int = LABELED_FIELDS, value_col: str = "value") -> DataFrame:
    """Columns ``_c0.._c{n-1}``: the first n comma-separated fields; missing or empty is null."""
    fields = F.split(F.col(value_col), ",", -1)
    cols = []
    for j in range(n_columns):
        f = _field(fields, j)
        cols.append(F.when(F.length(f) > 0, f).alias(f"_c{j}"))
    return lines.select(*[c for c in lines.columns if c != value_col], *cols)


def _numeric_text(c: Column) -> Column:
    t = trim_ws(c)
    return is_decimal(t) | t.rlike(NUMERIC_TEXT_PATTERN)


def infer_positional_types(table: DataFrame, n_columns: int = LABELED_FIELDS) -> DataFrame:
    """Profile ``_c0..``: one row per column with name, position, type and non_null.

    A column is ``double`` when every non-null value, trimmed, is a decimal
    number or a NaN/infinity spelling, otherwise ``string``.  One aggregation
    pass, partial per task.
    """
    aggs = []
    for j in range(n_columns):
        c = F.col(f"_c{j}")
        aggs.append(F.count(c).alias(f"n{j}"))
        aggs.append(F.coalesce(F.bool_and(F.when(c.isNotNull(), _numeric_text(c))), F.lit(True)).alias(f"d{j}"))
    row = table.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(f"_c{j}").alias("name"), F.lit(j).alias("position"),
                 F.when(F.col(f"d{j}"), F.lit("double")).otherwise(F.lit("string")).alias("type"),
                 F.col(f"n{j}").alias("non_null"))
        for j in range(n_columns)
    ]))
    return row.select(stack.alias("c")).select("c.name", "c.position", "c.type", "c.non_null")


def typed_positional_table(table: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each ``_cJ`` to its inferred type; doubles are parsed from the trimmed text."""
    cols = []
    for c in table.columns:
        if types.get(c) == "double":
            text = trim_ws(F.col(c))
            cols.append(F.coalesce(text.try_cast("double"), F.when(text.rlike("(?i)nan"), F.lit(float("nan")))).alias(c))
        else:
            cols.append(F.col(c))
    return table.select(*cols)


def read_csv_table(spark: SparkSession, path: str, n_columns: int | None = None) -> DataFrame:
    """Scan headerless comma-separated text into positional columns with inferred types.

    Without ``n_columns``, the table has as many columns as its longest line has fields.
    """
    lines = _ordered_text(spark, path).filter(~is_blank(F.col("value")))
    if n_columns is None:
        n_columns = lines.agg(F.max(F.size(F.split("value", ",", -1)))).first()[0] or 1
    fields = positional_fields(lines, n_columns)
    types = {r["name"]: r["type"] for r in infer_positional_types(fields, n_columns).collect()}
    return typed_positional_table(fields, types)
