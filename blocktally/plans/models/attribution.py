"""Predict a builder key's organisation from its block features.

An organisation uses the same software and order flow across its keys, which is reflected in its
`extra_data` tags and block sizes. A multinomial logistic regression is trained on the keys that
the alias table maps to exactly one organisation.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocktally.functions.labels import name_stem
from blocktally.plans.registry.orgs import with_alias_dedup_on_shuffle, registered
from blocktally.workspace import checkpoint

# Keys ending in these hex digits (25% of all keys) are held out from training.
HOLDOUT_KEY_SUFFIXES = ("0", "1", "2", "3")

# Size features are log ratios to a typical block, so 0 is a sensible default for missing values.
TYPICAL_TRANSACTIONS = 150
TYPICAL_GAS_PER_TRANSACTION = 100_000

FEATURES = ("software", "transactions", "gas_per_transaction", "empty_blocks")
N_HASHED_FEATURES = 512


def build_key_features(deliveries: DataFrame) -> DataFrame:
    """Build one row of `FEATURES` per key using only its deliveries. All features are nullable."""
    feature_exprs = {
        "transactions": f"ln(num_tx / {TYPICAL_TRANSACTIONS})",
        "gas_per_transaction": f"ln(try_divide(gas_used, num_tx) / {TYPICAL_GAS_PER_TRANSACTION})",
        "empty_blocks": "double(num_tx = 0)",
    }
    software_stats = (
        deliveries.filter("builder_pubkey IS NOT NULL")
        .groupBy(
            "builder_pubkey",
            F.nullif(name_stem("extra_data"), F.lit("")).alias("software"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.expr(f"sum({expr}) AS sum_{name}")
                for name, expr in feature_exprs.items()
            ),
            *(
                F.expr(f"count({expr}) AS n_{name}")
                for name, expr in feature_exprs.items()
            ),
        )
    )
    return software_stats.groupBy("builder_pubkey").agg(
        F.expr(
            "min_by(software, struct(software IS NULL, -n_rows, software)) AS software"
        ),
        *(
            F.expr(f"try_divide(sum(sum_{name}), sum(n_{name})) AS {name}")
            for name in feature_exprs
        ),
    )


def known_orgs(builders: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return (builder_pubkey, known_org) for keys whose descriptions map to exactly one alias."""
    return (
        with_alias_dedup_on_shuffle(registered(builders), aliases)
        .filter("alias_org IS NOT NULL")
        .groupBy("builder_pubkey")
        .agg(
            F.min("alias_org").alias("known_org"), F.max("alias_org").alias("greatest")
        )
        .filter("known_org = greatest")
        .drop("greatest")
    )


def train(training_data: DataFrame) -> PipelineModel:
    """Fit the classifier on `build_key_features` rows labelled with `known_org`."""
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            outputCol="features",
            numFeatures=N_HASHED_FEATURES,
        ),
        StringIndexer(inputCol="known_org", outputCol="label"),
        LogisticRegression(family="multinomial", regParam=0.01, maxIter=20),
    ]
    return Pipeline(stages=stages).fit(training_data)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `predicted_org` and its probability, `confidence`, to `build_key_features` output."""
    hasher, indexer, classifier = model.stages
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_org", labels=indexer.labelsArray[0]
    )
    predictions = label_converter.transform(
        classifier.transform(hasher.transform(features))
    )
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return predictions.select(
        *features.columns, "predicted_org", confidence.alias("confidence")
    )


def attribute_orgs(
    deliveries: DataFrame, builders: DataFrame, aliases: DataFrame, model_path: str
) -> DataFrame:
    """Train a model and predict the organisation of every key with deliveries.

    Returns (builder_pubkey, known_org, held_out, predicted_org, confidence).

    The model is saved to `model_path`, which must not already exist. Score new keys with
    `score(PipelineModel.load(model_path), build_key_features(deliveries))`. If the training set
    is empty, predictions are null and no model is saved.
    """
    features = checkpoint(
        build_key_features(deliveries)
        .join(known_orgs(builders, aliases), "builder_pubkey", "left")
        .withColumn(
            "held_out", F.right("builder_pubkey", F.lit(1)).isin(*HOLDOUT_KEY_SUFFIXES)
        )
    )
    training_data = features.filter("known_org IS NOT NULL AND NOT held_out")
    if training_data.isEmpty():
        predictions = features.selectExpr(
            "*", "string(NULL) AS predicted_org", "double(NULL) AS confidence"
        )
    else:
        train(training_data).save(model_path)
        # Reload the model to drop its training summary, which would be serialised to tasks.
        predictions = score(PipelineModel.load(model_path), features)
    return predictions.select(
        "builder_pubkey", "known_org", "held_out", "predicted_org", "confidence"
    )
