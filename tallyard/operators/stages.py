"""Feature encoding as MLlib pipeline stages, so that it is saved and loaded with the model."""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, lit, map_from_arrays, zeroifnull

from tallyard.operators.classifiers import MAX_TRAINING_ROWS, fit
from tallyard.operators.columns import require_columns
from tallyard.operators.encoding import Encoding


class _EncoderColumnsMixin(Params, DefaultParamsReadable, DefaultParamsWritable):
    textCols = Param(
        Params._dummy(), "textCols", "the categories, which are one-hot encoded"
    )
    numberCols = Param(
        Params._dummy(), "numberCols", "the numbers, which are standardized"
    )

    def __init__(self, textCols: Sequence[str] = (), numberCols: Sequence[str] = ()):
        super().__init__()
        self._set(textCols=list(textCols), numberCols=list(numberCols))

    def _columns(self) -> tuple[list[str], list[str]]:
        return self.getOrDefault(self.textCols), self.getOrDefault(self.numberCols)


class TableEncoderModel(_EncoderColumnsMixin, Model):
    """Adds a ``features`` vector: one-hot encoded categories, then standardized numeric columns.

    Null categories are imputed with the mode and null numbers with the mean. Unseen categories are
    encoded as all zeros. Only column expressions are used, so streaming DataFrames are supported.
    """

    learned = Param(
        Params._dummy(), "learned", "the values, modes and moments, as JSON"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        categorical_cols, numeric_cols = self._columns()
        require_columns(dataset, [*categorical_cols, *numeric_cols])
        encoding = Encoding(**json.loads(self.getOrDefault(self.learned)))
        scaled = array(
            *[zeroifnull(encoding.standardized(name)) for name in numeric_cols]
        )
        one_hot_arrays = [encoding.one_hot([name]) for name in categorical_cols]
        features = concat(
            *[part.cast("array<double>") for part in (*one_hot_arrays, scaled)]
        )
        return dataset.withColumn("features", array_to_vector(features))


class TableEncoder(_EncoderColumnsMixin, Estimator):
    """Fits an :class:`Encoding` to the categorical and numeric columns of the training data."""

    def _fit(self, dataset: DataFrame) -> TableEncoderModel:
        encoding = Encoding.learn(dataset, *self._columns())
        return TableEncoderModel(*self._columns())._set(
            learned=json.dumps(asdict(encoding))
        )


def fit_pipeline_model(
    encoder: TableEncoder,
    classifier: Estimator,
    train_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    max_rows: int = MAX_TRAINING_ROWS,
) -> PipelineModel:
    """Fit the encoder and classifier, and combine them with a label decoder in a ``PipelineModel``.

    Unlike the result of ``Pipeline.fit``, the model has no stage that reads the label column, and
    :func:`fit` makes its classifier reproducible across runs.
    """
    encoder_model = encoder.fit(train_df)
    indexer = StringIndexer(
        inputCol=label_col, outputCol="_class", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train_df)
    encoded = indexer_model.transform(encoder_model.transform(train_df))
    examples = encoded.withColumn("features", vector_to_array("features"))
    # A fitted model's summary references the SparkSession, so only a copy can be serialized to tasks.
    classifier_model = fit(classifier, examples, keys, "_class", max_rows).copy()
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer_model.labels
    )
    return PipelineModel([encoder_model, classifier_model, label_decoder])


def with_predictions(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``features`` array, a ``probabilities`` map keyed by class, and the ``predicted`` class.

    Ties between equally probable classes are broken alphabetically.
    """
    labels = lit(model.stages[-1].getLabels())
    return model.transform(df).select(
        *df.columns,
        vector_to_array("features").alias("features"),
        map_from_arrays(labels, vector_to_array("probability")).alias("probabilities"),
        "predicted",
    )
