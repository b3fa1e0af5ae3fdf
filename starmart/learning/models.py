"""Fit, save and reload the linear models."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

from starmart.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


def fit(
    estimator: Estimator,
    train_df: DataFrame,
    categories: Sequence[str],
    numbers: Sequence[str],
) -> PipelineModel | None:
    """Fit ``estimator`` to the ``label`` column, or return None if ``train_df`` is empty.

    ``categories`` are low-cardinality columns, such as shipping method or country, and are one-hot
    encoded. Nulls and values not seen during training share an "other" category.
    """
    if train_df.isEmpty():
        log.warning("no examples to fit %s to", type(estimator).__name__)
        return None
    index_cols = [f"{category}_index" for category in categories]
    onehot_cols = [f"{category}_flags" for category in categories]
    stages = [
        StringIndexer(
            inputCols=list(categories), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(
            inputCols=index_cols,
            outputCols=onehot_cols,
            dropLast=False,
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=[*onehot_cols, *numbers], outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(train_df)


def save_and_score(
    model: PipelineModel, df: DataFrame, model_dir: str | None
) -> DataFrame:
    """Save the model to a new folder (in scratch space by default), reload it and score ``df``.

    Scoring with the reloaded copy ensures that the saved model reproduces the scores exactly.
    """
    model_path = model_dir or new_scratch_path(df.sparkSession, "model")
    model.save(model_path)
    return PipelineModel.load(model_path).transform(df)
