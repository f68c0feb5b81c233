"""Resolve free-text carrier names to carriers, using parcel scans as training labels."""

import logging
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame

from shopgauge.functions.shipping import VALID_WAYBILL
from shopgauge.functions.sql import ascii_lower, literal, named
from shopgauge.operators.joins import join_summary
from shopgauge.operators.tracking import with_carrier
from shopgauge.session import materialize

logger = logging.getLogger(__name__)

_NUM_HASH_FEATURES = 1 << 14
# Keep smoothing low so that unseen features do not dominate for carriers with few parcels.
_SMOOTHING = 0.01


def _build_examples(
    sales_orders: DataFrame, scans: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Label each waybill and entered name with the scanning carrier and first filing date, `dated`."""
    carrier_names = carriers.groupBy("express_code").agg(
        *named(name="min(express_company)")
    )
    actual_carriers = (
        scans.where(VALID_WAYBILL)
        .join(carrier_names.where("name IS NOT NULL"), "express_code")
        .groupBy("express_id")
        .agg(*named(actual_carrier="min(name)"))
    )
    return (
        sales_orders.where(
            f"{VALID_WAYBILL} AND express_company != '' AND dt IS NOT NULL"
        )
        .groupBy("express_id", "express_company")
        .agg(*named(dated="min(dt)"))
        .join(actual_carriers, "express_id")
    )


def _with_features(spellings: DataFrame) -> DataFrame:
    """Add hashed `features` from each name's character unigrams, bigrams and full string."""
    lower_name = ascii_lower("express_company")
    ngram_exprs = (
        f"regexp_extract_all({lower_name}, '(?s)(?=(.{{{length}}})).')"
        for length in (1, 2)
    )
    terms_expr = (
        f"concat({', '.join(ngram_exprs)}, array(concat('==', express_company)))"
    )
    hashing_tf = HashingTF(
        inputCol="pieces",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(spellings.selectExpr("*", f"{terms_expr} AS pieces"))


def _classify_spellings(train_df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add `predicted_carrier` to distinct spellings."""
    classes = sorted(
        row[0] for row in train_df.select("actual_carrier").distinct().collect()
    )
    if not classes:
        logger.warning(
            "no scanned waybill before the cutoff; using the fixed rewrite rules"
        )
        return with_carrier(spellings).withColumnRenamed("carrier", "predicted_carrier")
    classes_expr = f"array({', '.join(map(literal, classes))})"
    weighted_examples = train_df.groupBy("express_company", "actual_carrier").agg(
        *named(
            weight="count(*)",
            label=f"array_position({classes_expr}, actual_carrier) - 1",
        )
    )
    model = NaiveBayes(weightCol="weight", smoothing=_SMOOTHING).fit(
        _with_features(weighted_examples)
    )
    return model.transform(_with_features(spellings)).selectExpr(
        "express_company", f"{classes_expr}[INT(prediction)] AS predicted_carrier"
    )


def predict_carriers(
    sales_orders: DataFrame, scans: DataFrame, carriers: DataFrame, cutoff: date
) -> DataFrame:
    """Return `predicted_carrier` per waybill and entered name first filed on or after `cutoff`.

    Naive Bayes over character n-grams handles unseen spellings. Training and inference run on
    distinct spellings, of which there are far fewer than orders.
    """
    examples = materialize(_build_examples(sales_orders, scans, carriers))
    train_df = examples.where(f"dated < {literal(cutoff)}")
    test_df = examples.where(f"dated >= {literal(cutoff)}")
    predictions = _classify_spellings(
        train_df, test_df.select("express_company").distinct()
    )
    return join_summary(test_df, predictions, ["express_company"]).select(
        "express_id", "express_company", "actual_carrier", "predicted_carrier"
    )
