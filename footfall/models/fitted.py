"""Make fitted models serializable so they can be sent to executors."""

from pyspark.ml import Model
from pyspark.sql import SparkSession

from footfall.folders import create_scratch_folder


def drop_training_summary(spark: SparkSession, model: Model) -> Model:
    """Drop a model's training summary by saving the model to the shared folder and reloading it.

    The summary references the session, which would then be serialized into every task. Spark 4.1
    cannot serialize a session in which any job has used an ``Observation``.
    """
    path = f"{create_scratch_folder(spark, 'model')}/fitted"
    model.save(path)
    return type(model).load(path)
