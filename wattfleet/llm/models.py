"""Broadcast fitted models to executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_model[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast an object of bounded size along with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. A plain broadcast would pickle its class by reference only."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
