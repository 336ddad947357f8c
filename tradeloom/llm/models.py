"""Save and load a fitted model as a single JSON file, so it can be fitted once and applied to many corpora."""

from __future__ import annotations

import json
from dataclasses import asdict, is_dataclass
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from tradeloom.paths import ClusterPath

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a toxicity, text or importance model to a new file on the cluster's storage."""
    payload = json.dumps(
        asdict(model),
        default=lambda array: {"dtype": array.dtype.name, "values": array.tolist()},
    )
    ClusterPath(spark, path).write_text(payload)


def load_model(spark: SparkSession, model_cls: type[Model], path: str) -> Model:
    return _deserialize(model_cls, json.loads(ClusterPath(spark, path).read_text()))


def _deserialize(cls: type, data):
    if is_dataclass(cls):
        return cls(
            **{
                name: _deserialize(field_type, data[name])
                for name, field_type in get_type_hints(cls).items()
            }
        )
    return np.array(data["values"], data["dtype"]) if cls is np.ndarray else data
