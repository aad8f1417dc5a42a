"""Base class for pipeline steps that are fitted on one DataFrame and applied to others."""

import json
from dataclasses import dataclass, fields

from pyspark.ml import Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from riskloom.sources import files

# Path where Spark ML expects the single-line JSON metadata that identifies a saved stage's class.
_METADATA = "metadata/part-00000"


@dataclass(eq=False)
class FittedStep(Transformer, MLReadable, MLWritable):
    """A Spark ML transformer that stores its state in dataclass fields.

    Steps can be chained and saved with MLlib models in a ``PipelineModel``. DataFrame fields are
    saved as Parquet to keep lookup tables distributed, nested steps recursively, the rest as JSON.
    """

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    def write(self) -> MLWriter:
        return _StepWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StepReader(cls)


class _StepWriter(MLWriter):
    def __init__(self, step: FittedStep) -> None:
        super().__init__()
        self.step = step

    def saveImpl(self, path: str) -> None:
        class_name = f"{self.step.__module__}.{type(self.step).__name__}"
        state = {"class": class_name, "values": {}, "tables": [], "steps": []}
        for field in fields(self.step):
            value = getattr(self.step, field.name)
            if isinstance(value, DataFrame):
                value.write.parquet(f"{path}/{field.name}")
                state["tables"].append(field.name)
            elif isinstance(value, FittedStep):
                value.write().session(self.sparkSession).save(f"{path}/{field.name}")
                state["steps"].append(field.name)
            else:
                state["values"][field.name] = value
        files.create_text(self.sparkSession, f"{path}/{_METADATA}", json.dumps(state))


class _StepReader(MLReader):
    def __init__(self, step_class: type[FittedStep]) -> None:
        super().__init__()
        self.step_class = step_class

    def load(self, path: str) -> FittedStep:
        spark = self.sparkSession
        state = json.loads(files.read_text(spark, f"{path}/{_METADATA}"))
        tables = {
            name: spark.read.parquet(f"{path}/{name}") for name in state["tables"]
        }
        steps = {
            name: DefaultParamsReader.loadParamsInstance(f"{path}/{name}", spark)
            for name in state["steps"]
        }
        return self.step_class(**state["values"], **tables, **steps)
