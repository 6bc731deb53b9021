"""Return-prediction jobs: training table, split, weights, model fit, scoring,
evaluation, a shuffle-and-refit feature test and a small model search."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions import discount_rate, gender_match
from shopsignal.operators import metrics as MT
from shopsignal.operators import model as MD
from shopsignal.operators import sampling as SP
from shopsignal.operators import star as ST
from shopsignal.plans.customers import behaviour_table
from shopsignal.plans.storage import materialize, new_location, write_table
from shopsignal.plans.store import _valid_lines, history_table, line_features
from shopsignal.sources import Tables

TRAINING_COLUMNS = (
    "ID_RigheOrdini",
    "order_date",
    "order_no",
    "product_code",
    "is_returned",
    "Nazioni_ID",
    "OrderValue",
    "Macro",
    "item_gender",
    "user_gender",
    "gender_match",
    "TipoSpedizione_ID_Cliente",
    "PaymentType_ID",
    "Freeshipping_ID",
    "FlagRegalo",
    "discount",
    "order_seq",
    "days_since_last",
    "days_since_first",
    "is_first_order",
    "basket_size",
    "TipoUtenti_ID",
    "has_repeat_product",
    "prior_returns",
    "has_prior_return",
    "device",
    "zoomOpenCount",
    "returnPolicyCount",
)

SPLIT_P = 0.9
SEED = 1234


def training_frame(
    t: Tables,
    scope: ST.LineScope = ST.LineScope(),
    history: ST.HistoryScope = ST.HistoryScope(),
    behaviour: DataFrame | None = None,
    purchases: DataFrame | None = None,
    more: tuple[str, ...] = (),
) -> DataFrame:
    """One row per in-scope line with basket, history, discount, gender and behaviour
    features. History attaches by order number, taking the purchase with the
    lowest sequence number, so split shipments never multiply a line. `purchases` may
    replace the history table; its columns named in `more` are attached too."""
    lines = line_features(t, scope)
    h = purchases if purchases is not None else history_table(t, history)
    first = h.groupBy("order_no").agg(
        F.min(
            F.struct("order_seq", "customer_id", "order_date", "promo", "device", "days_since_last",
                     "days_since_first", "prior_returns", *more)
        ).alias("_h")
    ).select(
        F.col("order_no").alias("_ono"),
        F.col("_h.order_seq").alias("order_seq"),
        F.col("_h.device").alias("device"),
        F.col("_h.days_since_last").alias("days_since_last"),
        F.col("_h.days_since_first").alias("days_since_first"),
        F.col("_h.prior_returns").alias("prior_returns"),
        *[F.col(f"_h.{c}").alias(c) for c in more],
        F.lit(True).alias("_has_history"),
    )
    b = behaviour if behaviour is not None else behaviour_table(t.web_sessions)
    b = b.select(
        F.col("emailHashed").alias("_em"), F.col("transactionId").alias("_tx"), "zoomOpenCount", "returnPolicyCount"
    )
    d = lines.join(first, lines["order_no"] == first["_ono"], "left")
    d = d.join(b, (d["customer_id"] == b["_em"]) & (d["order_no"] == b["_tx"]), "left")
    d = d.withColumns(
        {
            "is_returned": F.col("FlagReso"),
            "discount": discount_rate(),
            "gender_match": gender_match("user_gender", "user_gender", "item_gender"),
            "is_first_order": F.when(F.col("_has_history"), (F.col("order_seq") == 1).cast("int")),
            "has_prior_return": F.when(F.col("prior_returns") > 0, 1)
            .when(F.col("prior_returns") == 0, 0)
            .cast("int"),
        }
    )
    return d.select(*TRAINING_COLUMNS, *more)


def training_table(t: Tables) -> DataFrame:
    return training_frame(t)


def return_training_table(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The return model's input, one row per in-scope line; written and returned."""
    tt = training_frame(Tables(spark, root))
    return write_table(tt, new_location(spark, "return_training_table", out_root))


def _labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    tt = materialize(training_frame(Tables(spark, root)))
    return tt.where(F.col("is_returned").isNotNull())


def stratified_split(spark: SparkSession, root: str, p: float = SPLIT_P, seed: int = SEED) -> DataFrame:
    """Seeded 90/10 split of labelled training rows, exact per class."""
    rows = _labelled_rows(spark, root)
    return SP.stratified_split(rows, "is_returned", MD.KEY, p, seed).select(MD.KEY, "is_returned", "is_train")


def class_balance_weights(spark: SparkSession, root: str, p: float = SPLIT_P, seed: int = SEED) -> DataFrame:
    """Per-class weights giving both return classes equal total mass in training."""
    split = SP.stratified_split(_labelled_rows(spark, root), "is_returned", MD.KEY, p, seed)
    return SP.class_weights(split, "is_returned").select("is_returned", "train_rows", "weight")


def model_frame_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Code dictionaries of the categorical predictors: distinct texts in binary
    order get 0, 1, 2, ...; NULL, where it occurs, gets the next code. The same
    order and NULL code as the model's `StringIndexer`s."""
    tt = materialize(training_frame(Tables(spark, root)))
    parts = []
    for c in MD.CATEGORICAL:
        parts.append(tt.select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")).distinct())
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    from pyspark.sql import Window

    w = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_last())
    ranked = values.withColumn("_r", F.row_number().over(w) - 1).withColumn(
        "_n", F.count("value").over(Window.partitionBy("column_name"))
    )
    return ranked.select(
        "column_name", "value", F.when(F.col("value").isNull(), F.col("_n")).otherwise(F.col("_r")).cast("int").alias("code")
    )


def _split_weighted(rows: DataFrame, p: float, seed: int) -> DataFrame:
    split = SP.stratified_split(rows, "is_returned", MD.KEY, p, seed)
    return materialize(SP.with_class_weights(split, "is_returned"))


def fit_and_evaluate(
    spark: SparkSession,
    data: DataFrame,
    numeric: tuple[str, ...] = MD.NUMERIC,
    family: str = "random_forest",
    params: dict | None = None,
    seed: int = SEED,
):
    """Fit on training rows only; return (model, holdout scores, auc, best f1)."""
    model = MD.fit_model(data.where("is_train"), family, params, seed, numeric)
    hold = MD.score(model, data.where(~F.col("is_train"))).select(MD.KEY, "is_returned", "score")
    hold = materialize(hold)
    return model, hold, MT.auc_value(hold, "score", "is_returned"), MT.best_f1(hold, "score", "is_returned")


def _model_setting(root: str) -> str:
    """The session setting that names the latest return model of one data folder."""
    return f"shopsignal.return_model.{root.rstrip('/')}"


def return_prediction(
    spark: SparkSession, root: str, out_root: str | None = None, p: float = SPLIT_P, seed: int = SEED
) -> DataFrame:
    """Split, fit a balanced 50-tree forest, score the holdout and record AUC and
    best F1. Saves the model, the holdout scores and a one-row metrics table."""
    data = _split_weighted(_labelled_rows(spark, root), p, seed)
    model, hold, auc, f1 = fit_and_evaluate(spark, data, seed=seed)
    model_path = new_location(spark, "return_model", out_root)
    model.write().save(model_path)
    scores = write_table(hold, new_location(spark, "return_holdout_scores", out_root))
    metrics = spark.createDataFrame(
        [(model_path, auc, f1)], "model_path string, auc double, best_f1 double"
    )
    write_table(metrics, new_location(spark, "return_model_metrics", out_root))
    spark.conf.set(_model_setting(root), model_path)
    return scores


def return_scores(spark: SparkSession, root: str, model_path: str | None = None, out_root: str | None = None) -> DataFrame:
    """Score every in-scope line (labelled or not) with a saved return model.
    Without `model_path` the model that `return_prediction` saved last in this session
    for the same data folder is used, fitting one first if there is none."""
    if model_path is None:
        model_path = spark.conf.get(_model_setting(root), None)
        if model_path is None:
            return_prediction(spark, root, out_root)
            model_path = spark.conf.get(_model_setting(root))
    model = PipelineModel.load(model_path)
    tt = training_frame(Tables(spark, root))
    scored = MD.score(model, tt).select(MD.KEY, "score")
    return write_table(scored, new_location(spark, "return_scores", out_root))


def permute_columns(
    spark: SparkSession, root: str, columns: tuple[str, ...] = MD.BEHAVIOUR, seed: int = SEED
) -> DataFrame:
    """The training table's chosen columns shuffled independently, values kept."""
    tt = materialize(training_frame(Tables(spark, root)))
    return SP.permute_columns(tt.select(MD.KEY, *columns), MD.KEY, columns, seed)


def permutation_retrain(
    spark: SparkSession,
    root: str,
    columns: tuple[str, ...] = MD.BEHAVIOUR,
    out_root: str | None = None,
    p: float = SPLIT_P,
    seed: int = SEED,
) -> DataFrame:
    """What the behaviour features add: best holdout F1 before and after shuffling
    them, refitting on the same split. Negative change means they help."""
    numeric = MD.NUMERIC + tuple(c for c in columns if c not in MD.NUMERIC)
    data = _split_weighted(_labelled_rows(spark, root), p, seed)
    _, _, auc1, f1 = fit_and_evaluate(spark, data, numeric, seed=seed)
    shuffled = materialize(SP.permute_columns(data, MD.KEY, columns, seed))
    _, _, auc2, f1s = fit_and_evaluate(spark, shuffled, numeric, seed=seed)
    runs = spark.createDataFrame(
        [("as_is", auc1, f1), ("shuffled", auc2, f1s)], "fit string, auc double, best_f1 double"
    )
    write_table(runs, new_location(spark, "permutation_retrain_runs", out_root))
    row = spark.createDataFrame([(f1, f1s)], "f1 double, f1_shuffled double")
    return row.withColumn(
        "f1_change_pct",
        F.round((F.try_divide(F.col("f1_shuffled"), F.when(F.col("f1") != 0, F.col("f1"))) - 1) * 100, 2),
    )


# Settings tried per family; small on purpose, as every one is a fit.
SEARCH_GRID = {
    "gradient_boosted_trees": [{"maxIter": 30, "maxDepth": 4}, {"maxIter": 60, "maxDepth": 6}],
    "logistic_regression": [{"regParam": 0.01}, {"regParam": 0.1, "elasticNetParam": 0.5}],
    "random_forest": [{"numTrees": 50, "maxDepth": 12}, {"numTrees": 50, "maxDepth": 6}],
}


def model_search(
    spark: SparkSession,
    root: str,
    out_root: str | None = None,
    most_rows: int = 500_000,
    p: float = SPLIT_P,
    seed: int = SEED,
) -> DataFrame:
    """Leaderboard of classifier families on one split. Each family's settings are
    chosen on a seeded validation split of the training rows only; the best
    setting is refitted on the training rows and scored on the whole holdout. Fits use at
    most about `most_rows` labelled training rows, a seeded share of each class: with the
    fixed number of fits that bounds the time, and no clock decides what is tried."""
    data = _split_weighted(_labelled_rows(spark, root), p, seed)
    train = data.where("is_train").drop("is_train")
    rows = train.count()
    if rows > most_rows:
        share = SP.stratified_split(train, "is_returned", MD.KEY, Fraction(most_rows, rows), seed + 2)
        train = materialize(share.where("is_train").drop("is_train"))
        data = train.withColumn("is_train", F.lit(True)).unionByName(data.where("not is_train"))
    inner = materialize(SP.stratified_split(train, "is_returned", MD.KEY, p, seed + 1))
    board = []
    best = None
    for family, grid in SEARCH_GRID.items():
        chosen, chosen_auc = grid[0], None
        for params in grid:
            _, _, auc, _ = fit_and_evaluate(spark, inner, family=family, params=params, seed=seed)
            if chosen_auc is None or (auc is not None and auc > chosen_auc):
                chosen, chosen_auc = params, auc
        model, _, auc, f1 = fit_and_evaluate(spark, data, family=family, params=chosen, seed=seed)
        board.append((family, auc, f1))
        if best is None or (auc or 0) > (best[1] or 0):
            best = (model, auc)
    best[0].write().save(new_location(spark, "return_model_search_best", out_root))
    df = spark.createDataFrame(board, "family string, auc double, best_f1 double")
    from pyspark.sql import Window

    ranked = df.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("auc"), F.asc("family"))).cast("int")
    )
    return write_table(ranked, new_location(spark, "model_search_leaderboard", out_root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the discount as a stand-in score against the return flag."""
    lines = _valid_lines(Tables(spark, root), ("Stato",)).withColumn("discount", discount_rate())
    return MT.roc_auc(lines, "discount", "FlagReso")


def threshold_max_f1(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and F1 at every discount threshold, marking the best F1."""
    lines = _valid_lines(Tables(spark, root), ("Stato",)).withColumn("discount", discount_rate())
    return MT.threshold_table(lines, "discount", "FlagReso")


def behaviour_return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Return rate of in-scope lines by product zooms and return-policy views in
    the purchase session."""
    tt = training_frame(Tables(spark, root))
    zoom = F.col("zoomOpenCount")
    bucket = (
        F.when(zoom.isNull(), "none").when(zoom >= 4, "4+").otherwise(zoom.cast("string")).alias("zoom_bucket")
    )
    policy = F.when(F.col("returnPolicyCount").isNotNull(), F.col("returnPolicyCount") > 0).alias("policy_viewed")
    agg = tt.groupBy(bucket, policy).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("is_returned").alias("flagged_lines"),
        F.count_if(F.col("is_returned") == 1).alias("returned_lines"),
    )
    return agg.withColumn("return_rate", F.try_divide(F.col("returned_lines").cast("double"), F.col("flagged_lines")))
