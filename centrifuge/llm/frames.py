"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from centrifuge.session import checkpoint_dir


def settled(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once into the shared checkpoint folder and cut its lineage there."""
    context = frame.sparkSession.sparkContext
    folder = checkpoint_dir(frame.sparkSession)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return frame.checkpoint()


def text_udf(function: Callable[[bytes], tuple], returns: str):
    """A column function that applies ``function`` to the UTF-8 bytes of each text.

    ``function`` returns one value per field of the struct ``returns``; a null
    text counts as empty.  The result is marked non-deterministic so that Spark
    evaluates it once, also where a later filter reads it.
    """
    fields = StructType.fromDDL(returns)
    kinds = [to_arrow_type(field.dataType) for field in fields]

    def measured(texts: pa.Array) -> pa.Array:
        rows = [function(text or b"") for text in texts.cast(pa.binary()).to_pylist()]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], fields.names)

    measured.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(measured, fields).asNondeterministic()
