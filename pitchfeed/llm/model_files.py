"""Save and load fitted models and suffix indexes, so that a later job can apply them to new documents.

A model is stored as a small Parquet table with one row per field, on any file system that Spark supports. It contains
only arrays and JSON, so loading never executes code. An index references its level directories, which must be retained.
"""

import io
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Row, SparkSession

from pitchfeed.llm.language_id import ByteNetwork
from pitchfeed.llm.quality import OrdinalModel
from pitchfeed.llm.suffix_index import Level, SuffixIndex
from pitchfeed.llm.toxicity import SubwordModel

Model = ByteNetwork | OrdinalModel | SubwordModel | SuffixIndex

_MODEL_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "field": pa.string(),
        "array": pa.binary(),
        "json": pa.string(),
    }
)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Write ``model`` to the directory ``path``. Fails without overwriting if the directory already exists."""
    class_name = type(model).__name__
    fields = [
        {"kind": class_name, "field": name, **_serialize_field(value)}
        for name, value in model._asdict().items()
    ]
    spark.createDataFrame(pa.Table.from_pylist(fields, _MODEL_SCHEMA)).coalesce(
        1
    ).write.parquet(path)


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    """Load a model exactly as :func:`save_model` wrote it. Raises ``ValueError`` if it is not a ``model_cls``."""
    rows = (
        spark.read.parquet(path)
        .filter(f"kind = '{model_cls.__name__}'")
        .select(*_MODEL_SCHEMA.names)
        .collect()
    )
    if not rows:
        raise ValueError(f"{path} holds no {model_cls.__name__}")
    model = model_cls(**{row["field"]: _deserialize_field(row) for row in rows})
    return (
        model._replace(levels=tuple(map(Level._make, model.levels)))
        if model_cls is SuffixIndex
        else model
    )


def _serialize_field(value: object) -> dict[str, bytes | str]:
    if not isinstance(value, np.ndarray):
        return {"json": json.dumps(value)}
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return {"array": buffer.getvalue()}


def _deserialize_field(row: Row) -> object:
    return (
        json.loads(row["json"])
        if row["array"] is None
        else np.load(io.BytesIO(row["array"]), allow_pickle=False)
    )
