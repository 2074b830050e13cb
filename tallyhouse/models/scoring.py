"""Feature scaling and scoring helpers shared by the supervised models."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, log1p

from tallyhouse.sources.scratch import scratch_folder


def log_scale(column: Column | str) -> Column:
    """Return ``log(1 + column)``, treating null and negative values as 0."""
    return log1p(greatest(column, lit(0.0)))


def with_probability(
    fit_model: Callable[[DataFrame], PipelineModel],
    training_df: DataFrame,
    label_col: str,
    scoring_df: DataFrame,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a classifier on the boolean ``label_col`` and add ``probability`` to ``scoring_df``.

    The model is saved to ``model_dir``, which must not exist yet, or by default under the shared
    checkpoint directory. If ``training_df`` does not contain both classes, no model is fitted and
    every row gets the smoothed base rate.
    """
    row_count, positive_count = training_df.agg(count("*"), count_if(label_col)).first()
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            "probability", lit((positive_count + 1) / (row_count + 2))
        )
    model_dir = model_dir or scratch_folder(scoring_df.sparkSession, "model")
    fit_model(training_df.withColumn("label", col(label_col).cast("double"))).save(
        model_dir
    )
    # Reload the model before scoring. A freshly fitted classifier captures its training session in
    # every task closure, and a session that has observed metrics cannot be serialized.
    scored = PipelineModel.load(model_dir).transform(scoring_df)
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )
