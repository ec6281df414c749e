"""Predict a product's category from its name."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.star.dimensions import product_dimension
from starloom.sources.extract import read_extract

TRAINING_CUTOFF = date(2024, 1, 1)
# Feature hashing keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 2**16


def predict_categories(
    products: DataFrame, trained_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train naive Bayes on the names of older labeled products and predict the category of all other products.

    Scored products that already have a category serve as a holdout set for evaluating the predictions.
    """
    words = F.regexp_extract_all(
        F.lower(F.ifnull("product_name", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(products.withColumn("words", words))
    is_training = F.expr(
        f"(category IS NOT NULL AND start_date < DATE '{trained_before}') IS TRUE"
    )
    training_df = features_df.filter(is_training)
    scoring_df = features_df.filter(~is_training)

    indexer = StringIndexer(
        inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_df)
    if indexer.labels:
        model = NaiveBayes(smoothing=0.01).fit(indexer.transform(training_df))
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        )
        scoring_df = label_decoder.transform(model.transform(scoring_df))
    else:
        scoring_df = scoring_df.selectExpr("*", "string(NULL) AS predicted_category")
    return scoring_df.select(
        "product_key", "product_number", "category", "predicted_category"
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for products unmatched in the category lookup, and for newer products as a holdout set."""
    return predict_categories(product_dimension(read_extract(spark, data_dir)))
