"""Mixins that give dataclasses the ``Param`` and persistence APIs of a ``pyspark.ml`` stage.

A stage is saved as a one-row header dataset with its title, class name and JSON-encoded fields.
Fields that grow with the data, such as a forest's nodes, are saved alongside it as Parquet tables.
Loading never executes stored code.
"""

import json
from collections.abc import Mapping
from dataclasses import fields, replace
from typing import Self

import numpy as np
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fraudsift.runtime import create_local_df
from fraudsift.sources.outputs import OutputFolder

_HEADER_SCHEMA = "title string, model_class string, parameters string"


class FieldParams(Params):
    """Exposes each dataclass field as a ``Param`` via ``getParam``; the field holds the value."""

    @property
    def params(self) -> list[Param]:
        return [self.getParam(field.name) for field in fields(self)]

    def hasParam(self, paramName: str) -> bool:
        return any(field.name == paramName for field in fields(self))

    def getParam(self, paramName: str) -> Param:
        if not self.hasParam(paramName):
            raise ValueError(f"{type(self).__name__} has no setting {paramName!r}")
        return Param(self, paramName, f"a setting of {type(self).__name__}")

    def isSet(self, param: str | Param) -> bool:
        return self._resolveParam(param) in self.params

    def getOrDefault(self, param: str | Param) -> object:
        return getattr(self, self._resolveParam(param).name)

    def set(self, param: Param, value: object) -> None:
        setattr(self, self._resolveParam(param).name, value)

    def explainParam(self, param: str | Param) -> str:
        return (
            f"{self._resolveParam(param).name} (current: {self.getOrDefault(param)!r})"
        )

    def extractParamMap(
        self, extra: Mapping[Param, object] | None = None
    ) -> dict[Param, object]:
        return {param: self.getOrDefault(param) for param in self.params} | dict(
            extra or {}
        )

    def copy(self, extra: Mapping[Param, object] | None = None) -> Self:
        overrides = {
            key.name: value
            for key, value in (extra or {}).items()
            if key.parent == self.uid
        }
        copied = replace(self, **overrides)
        copied.uid = self.uid
        return copied


class PersistableStage(MLReadable, MLWritable):
    """Adds ``save`` and ``load`` to a stage, standalone or as part of a pipeline."""

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


def save_fields(
    output: OutputFolder, name: str, stage: PersistableStage, title: str | None = None
) -> None:
    """Overwrite the stage stored as dataset ``name``; writing the header commits the save."""

    def encode_field(field_name: str, value: object) -> object:
        if isinstance(value, DataFrame):
            table_name = f"{name}/{field_name}"
            output.write(table_name, value)
            version = output.location(table_name).rpartition("/")[2]
            return {
                "$table": f"{field_name}/{version}",
                "schema": value.schema.jsonValue(),
            }
        return value

    def encode_array(array: np.ndarray) -> dict:
        return {"$array": array.tolist(), "dtype": array.dtype.name}

    parameters = {
        f.name: encode_field(f.name, getattr(stage, f.name)) for f in fields(stage)
    }
    class_name = type(stage).__name__
    header = (
        title or class_name,
        class_name,
        json.dumps(parameters, default=encode_array),
    )
    output.write(name, create_local_df(output.spark, [header], _HEADER_SCHEMA))


def load_fields(output: OutputFolder, name: str) -> tuple[str, dict[str, object]]:
    """Return the class name and field values of the latest stage saved as ``name``."""

    def decode_value(value: dict) -> object:
        if "$array" in value:
            return np.array(value["$array"], dtype=value["dtype"])
        if "$table" in value:
            reader = output.spark.read.schema(StructType.fromJson(value["schema"]))
            return reader.parquet(f"{output.path}/{name}/{value['$table']}")
        return value

    [header] = (
        output.spark.read.schema(_HEADER_SCHEMA)
        .parquet(output.location(name))
        .collect()
    )
    return header.model_class, json.loads(header.parameters, object_hook=decode_value)


class _StageWriter(MLWriter):
    def __init__(self, stage: PersistableStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)
        save_fields(OutputFolder(self.sparkSession, path), "fields", self._stage)


class _StageReader(MLReader):
    def __init__(self, stage_class: type[PersistableStage]):
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> PersistableStage:
        stage = self._stage_class(
            **load_fields(OutputFolder(self.sparkSession, path), "fields")[1]
        )
        stage.uid = DefaultParamsReader.loadMetadata(path, self.sparkSession)["uid"]
        return stage
