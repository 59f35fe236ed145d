"""Persist trained models so that all batches of a corpus are scored consistently.

A model is stored as a small warehouse table with one row per field. Arrays use NumPy's file format
and all other fields use JSON, so loading a model never executes code from the file.
"""

from __future__ import annotations

import io
import json

import numpy as np
import pyarrow as pa

from fieldcheck.llm.language import LanguageModel
from fieldcheck.llm.pii.network import Network
from fieldcheck.runtime.control import collect_bounded
from fieldcheck.storage.warehouse import Warehouse

Model = LanguageModel | Network | np.ndarray

_TABLE_NAME = "models"
_MODEL_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "field": pa.string(),
        "array": pa.binary(),
        "json": pa.string(),
    }
)
_BUILDERS = {
    "LanguageModel": LanguageModel,
    "Network": Network,
    "ndarray": lambda values: values,
}


def save(warehouse: Warehouse, name: str, model: Model) -> None:
    """Save a language model, a tagger, or an array of importance ratios or markers.

    An existing model with the same name is replaced once the write completes.
    """
    model_type = type(model).__name__
    if model_type not in _BUILDERS:
        raise TypeError(f"a {model_type} is no model that can be stored")
    fields = {"values": model} if isinstance(model, np.ndarray) else vars(model)
    rows = [
        {"kind": model_type, "field": field, **_serialize_field(value)}
        for field, value in fields.items()
    ]
    model_df = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(rows, _MODEL_SCHEMA)
    )
    warehouse.write(model_df.coalesce(1), _TABLE_NAME, model=name)


def load(warehouse: Warehouse, name: str) -> Model:
    """Load the latest model saved as ``name``. Raises ``FileNotFoundError`` if there is none."""
    rows = collect_bounded(warehouse.read(_TABLE_NAME, model=name), "fields of a model")
    fields = {
        row["field"]: _deserialize_field(row["array"], row["json"]) for row in rows
    }
    return _BUILDERS[rows[0]["kind"]](**fields)


def _serialize_field(value: object) -> dict[str, bytes | str]:
    if not isinstance(value, np.ndarray):
        return {"json": json.dumps(value)}
    buffer = io.BytesIO()
    np.save(buffer, value, allow_pickle=False)
    return {"array": buffer.getvalue()}


def _deserialize_field(array_bytes: bytes | None, json_text: str | None) -> object:
    if array_bytes is not None:
        return np.load(io.BytesIO(array_bytes), allow_pickle=False)
    value = json.loads(json_text)
    return tuple(value) if isinstance(value, list) else value
