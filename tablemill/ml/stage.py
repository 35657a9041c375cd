"""Base class for this package's fitted pipeline stages."""

from typing import Any

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage with JSON-serializable state, so it can be saved and loaded with its ``PipelineModel``."""

    state = Param(
        Params._dummy(), "state", "everything the stage needs to transform rows"
    )

    def __init__(self, **state: Any):
        super().__init__()
        self._set(state=state)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(self.state)[name]
