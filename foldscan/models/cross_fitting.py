"""Out-of-fold scoring: each row is scored by a classifier that was not trained on its label."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    lit,
    pmod,
    xxhash64,
    zip_with,
)

from foldscan.storage import checkpoint_rows


def out_of_fold_scores(
    df: DataFrame, features_col: str, label_col: str, unit: Column, n_folds: int = 3
) -> DataFrame:
    """Add ``score``, the logistic regression probability that the boolean ``label_col`` is true.

    ``features_col`` must be a numeric array without nulls. Rows with a null label are scored but not
    used for training. Rows are assigned to folds by hashing ``unit``, and each fold is scored by a model
    trained on the other folds. Rows with the same ``unit`` therefore share a model, and the scores of
    labelled rows can be used for evaluation without label leakage.
    """
    with_folds = df.withColumn("_fold", pmod(xxhash64(unit), lit(n_folds)).cast("int"))
    # Training scans these rows many times, so rebalance the partitions first.
    df = checkpoint_rows(with_folds.hint("rebalance", "_fold"))
    labelled = df.filter(col(label_col).isNotNull())
    class_counts = {
        (fold, label): n
        for fold, label, n in labelled.groupBy("_fold", label_col).count().collect()
    }

    def fit_fold_scorer(fold: int) -> Column:
        n_negative, n_positive = (
            sum(class_counts.get((i, label), 0) for i in range(n_folds) if i != fold)
            for label in (False, True)
        )
        if not (n_negative and n_positive):
            return lit((n_positive + 1) / (n_negative + n_positive + 2))
        training = labelled.filter(col("_fold") != fold).select(
            array_to_vector(col(features_col)).alias("features"),
            col(label_col).cast("double").alias("label"),
        )
        # With few features, Newton's method converges in a handful of passes; gradient methods need dozens.
        model = GeneralizedLinearRegression(
            family="binomial", regParam=0.002, maxIter=8, tol=0.01
        ).fit(training)
        products = zip_with(
            features_col,
            lit(model.coefficients.toArray().tolist()),
            lambda x, weight: x * weight,
        )
        margin = aggregate(
            products, lit(model.intercept), lambda total, product: total + product
        )
        return 1 / (1 + exp(-margin))

    with ThreadPoolExecutor(n_folds) as pool:
        scores = list(
            pool.map(
                inheritable_thread_target(df.sparkSession)(fit_fold_scorer),
                range(n_folds),
            )
        )
    return df.withColumn("score", array(*scores)[col("_fold")]).drop("_fold")
