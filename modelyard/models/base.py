"""Base class for fitted models: a dataclass that supports ``pyspark.ml`` persistence."""

import dataclasses
import importlib
import io
import json
import logging
import re
from collections.abc import Iterable
from typing import Any

import numpy as np
from pyspark.ml import Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from modelyard.plans.folders import Folder

# pyspark.ml reads a pipeline stage's class name from this path.
METADATA_PATH = "metadata/part-00000"

# Logger for training metrics. A hyperparameter tuner can parse trial metrics from its output.
training_log = logging.getLogger("modelyard.training")
training_log.setLevel(logging.INFO)


class NoRowsError(ValueError):
    """Raised when there are no usable training rows."""


def count_training_rows(df: DataFrame, description: str) -> int:
    """Return the training row count, raising ``NoRowsError`` if it is 0."""
    n_rows = df.count()
    if n_rows == 0:
        raise NoRowsError(f"no {description}")
    return n_rows


@dataclasses.dataclass(eq=False)
class FittedModel(Model, MLWritable, MLReadable):
    """Subclasses declare their state as fields and implement ``_transform``.

    A field may hold JSON values, arrays, dataclasses, a DataFrame (for state that grows with the data) or
    another ``MLWritable`` model. All fields are persisted by ``save`` and restored by ``load``, including within a
    ``PipelineModel``. A model holding only plain values may also implement ``predict_rows`` to score an Arrow table
    inside a task; a ``ModelStore`` can then apply it without loading it on the driver.
    """

    @property
    def kind(self) -> str:
        """The model type name used in reports."""
        return type(self).__name__

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


def save_and_reload[M: MLWritable](model: M, folder: Folder, name: str = "model") -> M:
    """Save and reload the model, so that scores are guaranteed to come from the published artifact."""
    return type(model).load(folder.save_model(name, model))


def get_import_path(obj: Any) -> str:
    """Return the fully qualified import path of a class or function."""
    if not obj.__qualname__.isidentifier():
        raise ValueError(
            f"{obj.__qualname__} cannot be saved; define it at the top level of a module"
        )
    return f"{obj.__module__}.{obj.__qualname__}"


def import_from_path(import_path: str) -> Any:
    module, _, attribute = import_path.rpartition(".")
    return getattr(importlib.import_module(module), attribute)


def serialize_to_json(value: Any) -> str:
    """Serialise plain values, or models and dataclasses containing them, to JSON. Round-trips without Spark."""
    return json.dumps(_encode(value, None, ""))


def deserialize_from_json(json_str: str) -> Any:
    return _decode(json.loads(json_str), None)


def _encode(value: Any, folder: Folder | None, field_path: str) -> Any:
    """Encode a value for JSON. Data that JSON cannot hold is written to ``folder``, named after its field path."""

    def encode_items(items: Iterable[tuple[object, Any]]) -> dict:
        return {
            key: _encode(item, folder, f"{field_path}-{key}" if field_path else key)
            for key, item in items
        }

    if isinstance(value, DataFrame):
        name = _escape_file_name(field_path)
        return {
            "table": name,
            "schema": folder.write_table(name, value).schema.jsonValue(),
        }
    if isinstance(value, np.ndarray):
        name = f"{_escape_file_name(field_path)}.npy"
        buffer = io.BytesIO()
        np.save(buffer, value, allow_pickle=False)
        folder.write_bytes(name, buffer.getvalue())
        return {"array": name}
    if dataclasses.is_dataclass(value):
        fields = (
            (field.name, getattr(value, field.name))
            for field in dataclasses.fields(value)
        )
        return {"class": get_import_path(type(value)), "fields": encode_items(fields)}
    if isinstance(value, MLWritable):
        folder.save_model(_escape_file_name(field_path), value)
        return {
            "class": get_import_path(type(value)),
            "model": _escape_file_name(field_path),
        }
    if isinstance(value, dict):
        return {"entries": encode_items(value.items())}
    if isinstance(value, list | tuple):
        return list(encode_items(enumerate(value)).values())
    return {"function": get_import_path(value)} if callable(value) else value


def _decode(value: Any, folder: Folder | None) -> Any:
    match value:
        case {"table": name, "schema": schema}:
            return folder.read_table(name, StructType.fromJson(schema))
        case {"array": name}:
            return np.load(io.BytesIO(folder.read_bytes(name)), allow_pickle=False)
        case {"class": name, "fields": fields}:
            return import_from_path(name)(
                **{key: _decode(item, folder) for key, item in fields.items()}
            )
        case {"class": name, "model": model_dir}:
            return import_from_path(name).load(folder.path_of(model_dir))
        case {"entries": entries}:
            return {key: _decode(item, folder) for key, item in entries.items()}
        case {"function": name}:
            return import_from_path(name)
        case list():
            return [_decode(item, folder) for item in value]
    return value


def _escape_file_name(field_path: str) -> str:
    return re.sub(r"[^A-Za-z0-9_-]", lambda match: f".{ord(match[0])}.", field_path)


class _ModelWriter(MLWriter):
    def __init__(self, model: FittedModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        folder = Folder(self.sparkSession, path)
        folder.write_json(METADATA_PATH, _encode(self.model, folder, ""), indent=None)


class _ModelReader(MLReader):
    def load(self, path: str) -> FittedModel:
        folder = Folder(self.sparkSession, path)
        return _decode(folder.read_json(METADATA_PATH), folder)
