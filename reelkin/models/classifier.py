"""Logistic regression, stored as one row per class: ``label``, ``intercept`` and ``weights``."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
    transform,
)

from reelkin.functions.vectors import dot
from reelkin.operators.frames import create_literal_df
from reelkin.storage.folders import materialize


def fit_classifier(
    examples: DataFrame, regularization: float = 0.01, iterations: int = 20
) -> DataFrame:
    """Fit a multiclass model on a low-cardinality integer ``label``, ``features``, ``weight``."""
    examples = materialize(
        examples.selectExpr("int(label) AS label", "features", "weight")
    )
    labels = examples.agg(sort_array(collect_set("label"))).first()[0]
    if len(labels) < 2:
        # With fewer than two classes, fall back to a constant prediction.
        classes = [(max(labels, default=0), 0.0, [0.0])]
    else:
        estimator = LogisticRegression(
            family="multinomial",
            regParam=regularization,
            maxIter=iterations,
            weightCol="weight",
        )
        encoded_columns = {
            "label": array_position(lit(labels), col("label")) - 1,
            "features": array_to_vector("features"),
        }
        model = estimator.fit(examples.withColumns(encoded_columns))
        intercepts = model.interceptVector.toArray()
        weights = model.coefficientMatrix.toArray()
        classes = list(zip(labels, intercepts.tolist(), weights.tolist()))
    schema = "label int, intercept double, weights array<double>"
    rows = [dict(zip(("label", "intercept", "weights"), values)) for values in classes]
    return create_literal_df(examples.sparkSession, schema, rows).coalesce(1)


def with_class_scores(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``class_scores``, each class's ``margin`` and ``label``, computed from ``features``."""
    classes = model.agg(collect_list(struct("label", "intercept", "weights"))).scalar()

    def score_class(params: Column) -> Column:
        margin = params["intercept"] + coalesce(
            dot(params["weights"], col("features")), lit(0.0)
        )
        return struct(margin.alias("margin"), params["label"].alias("label"))

    with_classes = df.withColumn("class_scores", classes)
    return with_classes.withColumn(
        "class_scores", transform("class_scores", score_class)
    )


def predicted_label() -> Column:
    """Return the label with the highest margin in ``class_scores``."""
    return array_max("class_scores")["label"]


def label_probability(label: int) -> Column:
    """Return a label's softmax probability from ``class_scores``, or 0 if unseen in training."""
    exp_margin = "exp(one.margin - array_max(class_scores).margin)"
    numerator = f"aggregate(class_scores, 0D, (total, one) -> total + if(one.label = {label}, {exp_margin}, 0))"
    return expr(
        f"{numerator} / aggregate(class_scores, 0D, (total, one) -> total + {exp_margin})"
    )
