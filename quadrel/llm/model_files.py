"""Save and load trained classifiers, so later batches are scored by the same model without retraining."""

from dataclasses import fields
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from quadrel.llm.language_id import LanguageModel
from quadrel.llm.toxicity import ToxicityModel
from quadrel.storage import VersionedFolder


def publish_model(
    spark: SparkSession, model: LanguageModel | ToxicityModel, root: str
) -> None:
    """Publish a model as the current version under `root`, stored as a Parquet table of arrays in `.npy` format."""
    table = pa.table(
        {name: [_to_bytes(values)] for name, values in vars(model).items()}
    )
    with VersionedFolder(spark, root).publish() as version_dir:
        spark.createDataFrame(table).write.parquet(version_dir)


def load_model[Model: (LanguageModel, ToxicityModel)](
    spark: SparkSession, model_cls: type[Model], root: str
) -> Model:
    """Load the current model version under `root`. Pickle is disabled, so a stored model cannot execute code."""
    serialized = (
        spark.read.parquet(VersionedFolder(spark, root).current()).first().asDict()
    )
    if set(serialized) != {field.name for field in fields(model_cls)}:
        raise ValueError(f"{root} does not hold a {model_cls.__name__}.")
    arrays = (
        (field, np.load(BytesIO(serialized[field.name]), allow_pickle=False))
        for field in fields(model_cls)
    )
    return model_cls(
        *(
            values if field.type is np.ndarray else tuple(values.tolist())
            for field, values in arrays
        )
    )


def _to_bytes(values: np.ndarray | tuple[str, ...]) -> bytes:
    buffer = BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
