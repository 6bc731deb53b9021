"""Return-prediction model frame and learners (`pyspark.ml`).

The saved `PipelineModel` is self-contained: a `SQLTransformer` casts the
categorical predictors to text and fills missing numbers (with a missing-value
indicator), `StringIndexer`s turn text into codes in binary string order with
one extra code for NULL and unseen values, and a `VectorAssembler` feeds the
learner. Scoring a raw training-table row therefore needs only `transform`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL = "is_returned"
KEY = "ID_RigheOrdini"
IDENTIFIERS = ("ID_RigheOrdini", "order_date", "order_no", "product_code")
BEHAVIOUR = ("zoomOpenCount", "returnPolicyCount")

CATEGORICAL = (
    "Nazioni_ID",
    "Macro",
    "item_gender",
    "user_gender",
    "gender_match",
    "TipoSpedizione_ID_Cliente",
    "PaymentType_ID",
    "Freeshipping_ID",
    "FlagRegalo",
    "is_first_order",
    "TipoUtenti_ID",
    "device",
)
NUMERIC = (
    "OrderValue",
    "discount",
    "order_seq",
    "days_since_last",
    "days_since_first",
    "basket_size",
    "has_repeat_product",
    "prior_returns",
    "has_prior_return",
)

# Missing numbers become this value plus a 0/1 indicator; trees split it off. A linear
# model takes 0 instead, as its scaling would follow the value.
MISSING_NUMBER = -1.0e9

# Every partition of a fit sends statistics of all open tree nodes, however few rows it
# has, so more partitions than the rows need only add work.
ROWS_PER_PARTITION = 50_000
LEAST_PARTITIONS = 8


def _prep_sql(numeric: tuple[str, ...], missing: float) -> str:
    cats = ", ".join(f"CAST(`{c}` AS STRING) AS `{c}__txt`" for c in CATEGORICAL)
    nums = ", ".join(
        f"COALESCE(CAST(`{c}` AS DOUBLE), {missing}) AS `{c}__num`, "
        f"CAST(`{c}` IS NULL AS DOUBLE) AS `{c}__na`"
        for c in numeric
    )
    return f"SELECT *, {cats}, {nums} FROM __THIS__"


def feature_stages(numeric: tuple[str, ...] = NUMERIC, one_hot: bool = False) -> list:
    """Transformers and estimators that turn a training-table row into `features`."""
    prep = SQLTransformer(statement=_prep_sql(numeric, 0.0 if one_hot else MISSING_NUMBER))
    indexer = StringIndexer(
        inputCols=[f"{c}__txt" for c in CATEGORICAL],
        outputCols=[f"{c}__idx" for c in CATEGORICAL],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    stages = [prep, indexer]
    cat_cols = [f"{c}__idx" for c in CATEGORICAL]
    if one_hot:
        # Arithmetic drops the indexers' label metadata, whose names may be empty
        # strings; the encoder then sizes each column from the data instead.
        codes = ", ".join(f"`{c}__idx` + 0.0 AS `{c}__code`" for c in CATEGORICAL)
        stages.append(SQLTransformer(statement=f"SELECT *, {codes} FROM __THIS__"))
        enc = OneHotEncoder(
            inputCols=[f"{c}__code" for c in CATEGORICAL],
            outputCols=[f"{c}__vec" for c in CATEGORICAL],
            handleInvalid="keep",
            dropLast=False,
        )
        stages.append(enc)
        cat_cols = [f"{c}__vec" for c in CATEGORICAL]
    num_cols = [f"{c}__num" for c in numeric] + [f"{c}__na" for c in numeric]
    stages.append(VectorAssembler(inputCols=cat_cols + num_cols, outputCol="features", handleInvalid="keep"))
    return stages


def labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def max_categories(prep_model: PipelineModel) -> int:
    for st in prep_model.stages:
        if hasattr(st, "labelsArray"):
            return max(len(a) for a in st.labelsArray) + 1
    return 2


def forest(seed: int = 1234, num_trees: int = 50, max_depth: int = 12, max_bins: int = 64) -> RandomForestClassifier:
    """Random forest with per-row class weights (the balanced-classes setting).

    Each row keeps the node it has reached in every tree, so a level of the trees costs one
    step per row instead of a walk from the root. The fitted forest is the same."""
    return RandomForestClassifier(
        labelCol="label",
        featuresCol="features",
        weightCol="weight",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=5,
        featureSubsetStrategy="sqrt",
        subsamplingRate=1.0,
        cacheNodeIds=True,
        seed=seed,
    )


def learner(family: str, params: dict, seed: int, max_bins: int):
    if family == "random_forest":
        return forest(seed, params.get("numTrees", 50), params.get("maxDepth", 12), max_bins)
    if family == "gradient_boosted_trees":
        return GBTClassifier(
            labelCol="label",
            featuresCol="features",
            weightCol="weight",
            maxIter=params.get("maxIter", 30),
            maxDepth=params.get("maxDepth", 5),
            stepSize=params.get("stepSize", 0.1),
            maxBins=max_bins,
            seed=seed,
        )
    if family == "logistic_regression":
        return LogisticRegression(
            labelCol="label",
            featuresCol="features",
            weightCol="weight",
            regParam=params.get("regParam", 0.01),
            elasticNetParam=params.get("elasticNetParam", 0.0),
            maxIter=100,
        )
    raise ValueError(family)


def fit_partitions(train: DataFrame) -> int:
    """How many partitions a fit uses: as many as its rows need, and no more than the
    session's number of shuffle partitions."""
    most = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(most, max(LEAST_PARTITIONS, -(-train.count() // ROWS_PER_PARTITION)))


def fit_model(
    train: DataFrame,
    family: str = "random_forest",
    params: dict | None = None,
    seed: int = 1234,
    numeric: tuple[str, ...] = NUMERIC,
    partitions: int | None = None,
) -> PipelineModel:
    """Fit feature stages and a learner on weighted training rows.

    Rows are hash-partitioned by key into `partitions` (`fit_partitions` if not given)
    and sorted, so the forest's seeded bootstrap sees the same partitions on every run:
    equal settings repeat the fit exactly."""
    partitions = partitions or fit_partitions(train)
    one_hot = family == "logistic_regression"
    rows = labelled(train)
    prep = Pipeline(stages=feature_stages(numeric, one_hot)).fit(rows)
    bins = max(32, max_categories(prep))
    est = learner(family, params or {}, seed, bins)
    placed = rows.repartition(partitions, KEY).sortWithinPartitions(KEY)
    # A learner reads its rows several times, so their features are built once and kept.
    features = prep.transform(placed).select("label", "weight", "features").persist()
    try:
        model = est.fit(features)
    finally:
        features.unpersist()
    return PipelineModel(stages=[*prep.stages, model])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `score`: predicted probability of a return."""
    out = model.transform(df)
    return out.withColumn("score", vector_to_array("probability")[1].cast("double"))
