"""ML models on the shop's history. Predictive models train only on data before a cutoff date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopweave.functions.clock import to_day, seconds_between
from shopweave.functions.money import sum_money
from shopweave.functions.text import loose_key
from shopweave.operators.frames import join_summary, spread, top_per_key, union_all
from shopweave.operators.ordering import build_ordered_groups
from shopweave.operators.sales import (
    catalog,
    select_with_join_key,
    get_sold_orders,
    sold_lines,
)
from shopweave.sources.scratch import new_scratch_path, stage
from shopweave.sources.tables import Source, open_tables

# Hashing categorical features to a fixed width bounds the model size and handles unseen values.
_NUM_HASHED_FEATURES = 1 << 13
# L2 penalties, in rows: about this many observations halve a rare value's shrinkage towards zero.
_CANCELLATION_L2_PENALTY = 8.0
_DELIVERY_L2_PENALTY = 0.5
_DEFAULT_DELIVERY_HOURS = 72.0
# Smoothing pseudo-counts that down-weight estimates based on only a few rows.
_CLUSTER_SMOOTHING = 20
_TOKEN_SMOOTHING = 20
_WEEKDAY_SMOOTHING = 2_000
# A product's score is divided by its number of buyers raised to this power.
_POPULARITY_DISCOUNT = 0.3
_ALS_MAX_ITER = 5
# Cluster ids start at 1; this id is reserved for the global ranking across all buyers.
_GLOBAL_CLUSTER = 0
# Exponential decay half-lives, in weeks, for the forecast's level and weekday seasonality.
_LEVEL_HALF_LIFE = 4
_SEASONALITY_HALF_LIFE = 52


def recommend_products(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 10, 1),
    count: int = 10,
    tastes: int = 24,
) -> DataFrame:
    """Recommend to each pre-cutoff buyer the products purchased by others in their cluster.

    Implicit ALS fits ``tastes`` latent factors, and each buyer's largest factor is their cluster.
    A product's score is its purchase rate in that cluster, smoothed towards its global rate.
    Popular products are penalized so that users do not all get the same recommendations.

    The top-k is exact without scoring every user-product pair: for a user with n purchased
    products, it lies within the first n + count entries of the cluster and global rankings.
    """
    history = sold_lines(open_tables(spark, source)).where(
        _before("order_date", cutoff)
    )
    purchases = stage(history.select("user_id", "product_id").distinct())
    users = stage(_with_taste(purchases, tastes))
    discount = F.pow("buyers", -_POPULARITY_DISCOUNT)
    prior = F.col("buyers") * _CLUSTER_SMOOTHING / max(users.count(), 1)
    buyer_counts = stage(
        purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    cluster_counts = (
        purchases.join(users, "user_id")
        .groupBy("taste", "product_id")
        .agg(F.expr("count(*) fans"))
    )
    global_counts = buyer_counts.withColumns(
        {"taste": F.lit(_GLOBAL_CLUSTER), "fans": F.lit(0)}
    )
    cluster_scores = union_all(
        [cluster_counts.join(buyer_counts, "product_id"), global_counts]
    ).select("taste", "product_id", (-discount * (F.col("fans") + prior)).alias("lag"))
    rankings = (
        build_ordered_groups(stage(cluster_scores), ["taste"], ["lag", "product_id"])
        .numbered("place")
        .rows
    )

    # The planner estimates the exploded candidates at the size of users and would broadcast them.
    scored = (
        users.withColumn("taste", F.explode(F.array("taste", F.lit(_GLOBAL_CLUSTER))))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("products") + count)))
        .transform(join_summary, rankings.hint("shuffle_hash"), ["taste", "place"])
        .join(purchases, ["user_id", "product_id"], "left_anti")
        .groupBy("user_id", "product_id")
        .agg(
            F.max(-F.col("lag") / (F.col("peers") + _CLUSTER_SMOOTHING)).alias("score")
        )
    )
    top_products = top_per_key(
        scored, ["user_id"], [F.desc("score"), "product_id"], count, "rec_rank"
    )
    return top_products.select("user_id", "rec_rank", "product_id", "score")


def _with_taste(purchases: DataFrame, tastes: int) -> DataFrame:
    """Return each buyer's ``products`` count, cluster (``taste``) and cluster size (``peers``)."""
    users = purchases.groupBy("user_id").agg(F.count("*").alias("products"))
    if purchases.isEmpty():
        return users.withColumns({"taste": F.lit(0), "peers": F.lit(0)})
    # ALS requires 32-bit ids. A hash collision only makes the colliding ids share their factors.
    ratings = purchases.selectExpr(
        "hash(user_id) user", "hash(product_id) item", "float(1) rating"
    )
    num_blocks = purchases.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=tastes, maxIter=_ALS_MAX_ITER, implicitPrefs=True, nonnegative=True, seed=0
    )
    factors = als.setNumBlocks(num_blocks).fit(ratings).userFactors
    clusters = factors.selectExpr(
        "id", "array_position(features, array_max(features)) AS taste"
    )
    users = stage(users.join(clusters, F.hash("user_id") == F.col("id")).drop("id"))
    return join_summary(
        users, users.groupBy("taste").agg(F.count("*").alias("peers")), ["taste"]
    )


def predict_cancellation(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict the cancellation probability of finished orders from checkout-time features only.

    Fits a logistic regression on the order total, account age, city and the method of the first
    payment attempt.
    """
    tables = open_tables(spark, source)
    first_attempts = (
        tables["payment"]
        .groupBy("order_id")
        .agg(F.min_by("method", F.struct("created_at", "id")).alias("method"))
    )
    account_age_days = seconds_between("created_at", "order_date") / 86_400
    orders = stage(
        tables["orders"]
        .withColumnRenamed("id", "order_id")
        .where("status IN ('CANCELLED', 'DELIVERED')")
        .join(first_attempts, "order_id", "left")
        .join(
            select_with_join_key(tables["users"], "user_id", "created_at"),
            "user_id",
            "left",
        )
        .join(
            select_with_join_key(tables["address"], "address_id", "city"),
            "address_id",
            "left",
        )
        .select(
            "order_id",
            _before("order_date", cutoff).alias("known"),
            (F.col("status") == "CANCELLED").alias("cancelled"),
            F.round(_log1p_amount(F.col("total")), 1).alias("log_total"),
            (F.col("total") <= 0).alias("free"),
            F.floor(2 * _log1p_amount(account_age_days))
            .cast("string")
            .alias("account_age"),
            _normalize_categorical("city"),
            _normalize_categorical("method"),
        )
    )
    feature_cols = ["log_total", "free", "account_age", "city", "method"]
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=feature_cols, outputCol="features"
    )
    # Aggregate orders with identical features and label into one weighted row.
    label = F.col("cancelled").cast("double").alias("label")
    train_df = stage(orders.where("known").groupBy(*feature_cols, label).count())
    num_samples = train_df.agg(F.sum("count")).first()[0]

    test_df = orders.where("NOT known")
    if not num_samples:
        return test_df.select("order_id", "cancelled", F.lit(0.5).alias("probability"))
    model = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_CANCELLATION_L2_PENALTY / num_samples,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    ).fit(hasher.transform(train_df))
    # Save and reload to drop the training summary, whose session is not always serializable.
    model_path = new_scratch_path(spark, "cancellation-model")
    model.save(model_path)
    predictions = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(test_df)
    )
    return predictions.select(
        "order_id", "cancelled", vector_to_array("probability")[1].alias("probability")
    )


def predict_delivery_hours(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict transit hours for shipments sent on or after the cutoff, delivered or not.

    Ridge regression on the log duration gives each carrier and city a multiplicative factor.
    """
    tables = open_tables(spark, source)
    hours = seconds_between("shipped_at", "delivered_at") / 3_600
    shipments = stage(
        tables["shipment"]
        .dropna(subset="shipped_at")
        .join(
            select_with_join_key(tables["orders"], "order_id", "address_id"),
            "order_id",
            "left",
        )
        .join(
            select_with_join_key(tables["address"], "address_id", "city"),
            "address_id",
            "left",
        )
        .select(
            F.col("id").alias("shipment_id"),
            "shipped_at",
            "delivered_at",
            F.when((F.col("status") == "DELIVERED") & (hours > 0), hours).alias(
                "actual_hours"
            ),
            _normalize_categorical("shipping_method"),
            _normalize_categorical("city"),
        )
    )
    feature_cols = ["shipping_method", "city"]
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=feature_cols, outputCol="features"
    )
    # The mean and count per route are sufficient statistics for least squares.
    train_df = shipments.where(
        _before("delivered_at", cutoff) & F.isnotnull("actual_hours")
    )
    route_stats = stage(
        train_df.groupBy(*feature_cols).agg(
            F.avg(F.ln("actual_hours")).alias("label"), F.count("*").alias("count")
        )
    )
    num_samples = route_stats.agg(F.sum("count")).first()[0]

    test_df = shipments.where(~_before("shipped_at", cutoff))
    estimate = F.lit(_DEFAULT_DELIVERY_HOURS)
    if num_samples:
        model = LinearRegression(
            weightCol="count",
            regParam=_DELIVERY_L2_PENALTY / num_samples,
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
        ).fit(hasher.transform(route_stats))
        test_df = model.transform(hasher.transform(test_df))
        estimate = F.exp("prediction")
    return test_df.select(
        "shipment_id", "actual_hours", estimate.alias("predicted_hours")
    )


def forecast_category_demand(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Forecast daily units per category starting at the cutoff, alongside the actual units sold.

    The forecast is the category's recent weekly level multiplied by its weekday seasonality.
    Seasonality is smoothed towards the shop-wide pattern, which dominates for categories with few
    sales. All days before the cutoff contribute, with exponentially decaying weights.
    """
    tables = open_tables(spark, source)
    first_sale = (
        get_sold_orders(tables).agg(F.min(to_day("order_date"))).first()[0] or cutoff
    )
    start = min(first_sale, cutoff - timedelta(weeks=1))
    end = cutoff + timedelta(days=days)
    sales = (
        sold_lines(tables)
        .where(_before("order_date", end))
        .join(catalog(tables), "product_id")
        .groupBy("category_id", to_day("order_date").alias("sale_date"))
        .agg(F.sum("quantity").alias("actual_units"))
    )
    dates = F.explode(F.sequence(F.lit(start), F.lit(end - timedelta(days=1))))
    calendar = select_with_join_key(tables["category"], "category_id").withColumn(
        "sale_date", dates
    )
    daily_sales = stage(
        calendar.join(sales, ["category_id", "sale_date"], "left").fillna(0)
    )

    def decay_weight(half_life: int) -> Column:
        age_weeks = F.floor((F.datediff(F.lit(cutoff), "sale_date") - 1) / 7)
        return F.when(age_weeks >= 0, F.pow(0.5, age_weeks / half_life)).otherwise(0)

    def sum_weighted_units(half_life: int) -> Column:
        return F.sum(decay_weight(half_life) * F.greatest("actual_units", F.lit(0)))

    # These windows see one row per category and day, so their size is independent of sales volume.
    weekday = F.dayofweek("sale_date")
    seasonal_units = sum_weighted_units(_SEASONALITY_HALF_LIFE)
    window_by = Window.partitionBy
    global_share = (seasonal_units.over(window_by(weekday)) + 1) / (
        daily_sales.agg(seasonal_units).scalar() + 7
    )
    weekday_units = (
        seasonal_units.over(window_by("category_id", weekday))
        + _WEEKDAY_SMOOTHING * global_share
    )
    weekday_share = weekday_units / (
        seasonal_units.over(window_by("category_id")) + _WEEKDAY_SMOOTHING
    )
    effective_weeks = (
        F.sum(decay_weight(_LEVEL_HALF_LIFE)).over(window_by("category_id")) / 7
    )
    weekly_level = (
        sum_weighted_units(_LEVEL_HALF_LIFE).over(window_by("category_id"))
        / effective_weeks
    )
    forecast = daily_sales.withColumn("forecast_units", weekly_level * weekday_share)
    return forecast.where(F.col("sale_date") >= cutoff)


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM) with k-means.

    The three features are log-transformed and standardized so that none dominates.
    """
    sold_orders = get_sold_orders(open_tables(spark, source))
    last_day = F.max(to_day("order_date"))
    buyers = stage(
        sold_orders.groupBy("user_id")
        .agg(
            last_day.alias("last_day"),
            F.count("*").alias("sale_count"),
            sum_money("total").alias("spent"),
        )
        .withColumn(
            "recency_days",
            F.datediff(sold_orders.select(last_day).scalar(), "last_day"),
        )
        .select("user_id", "recency_days", "sale_count", "spent")
    )
    features = [_log1p_amount(F.col(name)) for name in buyers.columns[1:]]
    stats = buyers.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return buyers.withColumn("segment", F.lit(0))
    scaled = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    features_df = buyers.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=segments, seed=seed, maxIter=30, tol=1e-2, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def suggest_subcategory(
    spark: SparkSession, source: Source, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict a subcategory for each product created on or after the cutoff, using naive Bayes.

    The features are the name tokens, brand, size and price bucket. The model is a DataFrame that
    is joined to the products, so the vocabulary size is not limited.
    """
    name_tokens = F.regexp_extract_all(loose_key("name"), F.lit(r"\p{L}+"), 0)
    attribute_tokens = F.array(
        F.concat(F.lit("brand:"), _normalize_categorical("brand")),
        F.concat_ws(":", F.lit("size:"), _normalize_categorical("size")),
        F.concat(F.lit("price:"), F.floor(2 * _log1p_amount(F.col("price")))),
    )
    products = spread(open_tables(spark, source)["product"])
    tokens = F.array_union(name_tokens, F.array_compact(attribute_tokens)).alias(
        "tokens"
    )
    products = stage(products.select("id", "subcategory_id", "created_at", tokens))
    train_df = products.where(_before("created_at", cutoff))
    train_df = train_df.selectExpr("subcategory_id AS label", "tokens")
    test_df = products.where(~_before("created_at", cutoff))

    prior = F.count("*") / max(train_df.count(), 1)
    priors = stage(train_df.groupBy("label").agg(prior.alias("prior")))
    # Counts are smoothed towards the prior, so an unseen token-label pair adds zero to the score.
    # Decimal sums are independent of row order, so identical products get identical predictions.
    decimal_type = "decimal(18,9)"
    token_weight = F.log1p(F.col("count") / (_TOKEN_SMOOTHING * F.col("prior"))).cast(
        decimal_type
    )
    model = (
        train_df.select("label", F.explode("tokens").alias("token"))
        .groupBy("token", "label")
        .count()
        .join(priors, "label")
        .select(
            "token",
            "label",
            F.ln("prior").cast(decimal_type).alias("bias"),
            token_weight.alias("evidence"),
        )
    )
    predictions = (
        test_df.select("id", F.explode("tokens").alias("token"))
        .join(model, "token")
        .groupBy("id", "label")
        .agg((F.max("bias") + F.sum("evidence")).alias("score"))
        .groupBy("id")
        .agg(F.max(F.struct("score", "label"))["label"].alias("label"))
    )
    most_frequent_label = priors.select(
        F.max(F.struct("prior", "label"))["label"]
    ).scalar()
    return test_df.join(predictions, "id", "left").select(
        F.col("id").alias("product_id"),
        "subcategory_id",
        F.coalesce("label", most_frequent_label).alias("suggested_id"),
    )


def _before(timestamp_col: str, day: date) -> Column:
    return F.col(timestamp_col) < F.lit(day).cast("timestamp_ntz")


def _log1p_amount(amount: Column) -> Column:
    """Return ``log(1 + amount)``, treating negative and null amounts as 0."""
    return F.log1p(F.greatest(amount, F.lit(0)))


def _normalize_categorical(text: str) -> Column:
    return F.ltrim(loose_key(text)).alias(text)
