"""Learned jobs on rental history, built with Spark ML so training and scoring stay distributed.

* :func:`renter_activity_model` - which renters are active, from behaviour only.
* :func:`film_demand_forecast` - next month's rentals per film from lagged monthly counts.
* :func:`film_recommendations` - five unrented films per renter from implicit-feedback ALS.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelflow.functions.dates import month_start
from reelflow.operators.links import unique_payments
from reelflow.tables import read_tables

# --------------------------------------------------------------------------
# renter activity


def renter_features(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Behavioural features per renter from rentals and (distinct) payments.

    Recency is measured against the latest rental time in the data, a single
    scalar computed by one aggregate.
    """
    ref = rental.agg(F.max("rental_date")).collect()[0][0]
    ref_lit = F.lit(ref).cast("timestamp_ntz")

    def days_before(ts):
        return F.datediff(F.to_date(ref_lit), F.to_date(ts))

    rentals = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        days_before(F.max("rental_date")).alias("recency_days"),
        days_before(F.min("rental_date")).alias("tenure_days"),
        F.count_if(days_before("rental_date") <= 90).alias("rentals_90d"),
        F.count_if(days_before("rental_date") <= 365).alias("rentals_365d"),
        F.avg(F.col("return_date").isNull().cast("double")).alias("unreturned_share"),
    )
    paid = (
        unique_payments(payment.select("payment_id", "customer_id", "amount"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("double").alias("paid"))
    )
    return rentals.join(paid, "customer_id", "left").na.fill(0, ["payments", "paid"])


ACTIVITY_FEATURES = ["rentals", "recency_days", "tenure_days", "rentals_90d", "rentals_365d",
                     "unreturned_share", "payments", "paid", "log_recency", "log_rentals"]


def renter_activity_model(renter: DataFrame, rental: DataFrame, payment: DataFrame,
                          holdout_mod: int = 5) -> DataFrame:
    """Train on labelled renters with ``customer_id % holdout_mod != 0``; score the held-out labelled ones.

    Labels are ``active = 1`` (positive) and ``active = 0`` (negative); other
    flags are unused. Features come from rentals and payments only. Renters with
    no rentals get all-zero behaviour and a maximal recency.
    """
    feats = renter_features(rental, payment)
    labelled = (
        renter.where(F.col("active").isin(0, 1))
        .select("customer_id", F.col("active").cast("double").alias("label"))
        .join(feats, "customer_id", "left")
    )
    labelled = labelled.na.fill({"rentals": 0, "rentals_90d": 0, "rentals_365d": 0, "unreturned_share": 0.0,
                                 "payments": 0, "paid": 0.0, "tenure_days": 0, "recency_days": 100_000})
    labelled = (
        labelled.withColumn("log_recency", F.log1p(F.greatest(F.col("recency_days"), F.lit(0))))
        .withColumn("log_rentals", F.log1p("rentals"))
    )
    train = labelled.where(F.col("customer_id") % holdout_mod != 0)
    score = labelled.where(F.col("customer_id") % holdout_mod == 0)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=ACTIVITY_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(train)
    return model.transform(score).select(
        "customer_id", vector_to_array("probability")[1].cast("double").alias("p_active"))


def renter_activity_model_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "renter", "rental", "payment")
    return renter_activity_model(t["renter"], t["rental"], t["payment"])


# --------------------------------------------------------------------------
# film demand

LAG_FEATURES = ["lag1", "lag2", "lag3", "mean3", "mean6", "mean12", "age_months"]


def monthly_film_series(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                        until_month: str | None = None) -> tuple[DataFrame, object]:
    """Zero-filled monthly rental counts per film plus one future month, with lag features.

    Each film's months run from its first rented month to one month past the
    last month of data; the months are generated per film (no join of films
    against a calendar). Lags are windows over a film's own months only.
    """
    monthly = (
        rental.select("inventory_id", month_start("rental_date").alias("month"))
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id"), "film_id")
        .groupBy("film_id", "month").agg(F.count(F.lit(1)).alias("rentals"))
    )
    if until_month is not None:
        monthly = monthly.where(F.col("month") <= F.lit(until_month).cast("date"))
    last = monthly.agg(F.max("month")).collect()[0][0]
    horizon = F.add_months(F.lit(last), 1)
    series = (
        monthly.groupBy("film_id").agg(F.min("month").alias("first"))
        .select("film_id", "first", F.explode(F.sequence("first", horizon, F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .join(monthly, ["film_id", "month"], "left")
        .withColumn("rentals", F.when(F.col("month") <= F.lit(last), F.coalesce("rentals", F.lit(0))))
    )
    w = Window.partitionBy("film_id").orderBy("month")

    def mean_of(n):
        return F.coalesce(F.avg("rentals").over(w.rowsBetween(-n, -1)), F.lit(0.0))

    feats = (
        series.withColumn("lag1", F.coalesce(F.lag("rentals", 1).over(w), F.lit(0)).cast("double"))
        .withColumn("lag2", F.coalesce(F.lag("rentals", 2).over(w), F.lit(0)).cast("double"))
        .withColumn("lag3", F.coalesce(F.lag("rentals", 3).over(w), F.lit(0)).cast("double"))
        .withColumn("mean3", mean_of(3))
        .withColumn("mean6", mean_of(6))
        .withColumn("mean12", mean_of(12))
        .withColumn("age_months", F.months_between("month", "first").cast("double"))
    )
    return feats, last


def film_demand_forecast(rental: DataFrame, inventory: DataFrame, film: DataFrame,
                         until_month: str | None = None) -> DataFrame:
    """Forecast rentals per film for the month after the data (or after ``until_month``).

    A linear model over lagged counts and moving averages is trained on every
    (film, month) with at least one month of history, then applied to the
    future month, for films never rented with all counts zero. Forecasts are
    clipped at zero.
    """
    feats, last = monthly_film_series(rental, inventory, film, until_month)
    assembler = VectorAssembler(inputCols=LAG_FEATURES, outputCol="features")
    train = assembler.transform(feats.where(F.col("rentals").isNotNull() & (F.col("age_months") >= 1)))
    future = feats.where(F.col("rentals").isNull()).select("film_id", "month", *LAG_FEATURES)
    never_rented = film.select("film_id").distinct().join(future, "film_id", "left_anti").select(
        "film_id", F.add_months(F.lit(last), 1).alias("month"), *(F.lit(0.0).alias(name) for name in LAG_FEATURES))
    future = assembler.transform(future.unionByName(never_rented))
    model = LinearRegression(featuresCol="features", labelCol="rentals", regParam=0.01).fit(train)
    return model.transform(future).select(
        "film_id",
        F.col("month").alias("forecast_month"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_rentals"),
        F.col("lag1").cast("bigint").alias("last_month_rentals"),
    )


def film_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory", "film")
    return film_demand_forecast(t["rental"], t["inventory"], t["film"])


# --------------------------------------------------------------------------
# recommendations

def rental_interactions(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """``(customer_id, film_id, rentals)``: how often each renter rented each known film."""
    return (
        rental.select("customer_id", "inventory_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id"), "film_id")
        .groupBy("customer_id", "film_id").agg(F.count(F.lit(1)).alias("rentals"))
    )


def rank_films(inter: DataFrame, film: DataFrame) -> DataFrame:
    """``(film_id, place)``: films by rentals, most first, then by id; places count from 1.

    The sort stays spread over its partitions. Only their sizes come to the driver.
    """
    counts = inter.groupBy("film_id").agg(F.sum("rentals").alias("rentals"))
    films = film.select("film_id").where("film_id is not null").distinct().join(counts, "film_id", "left")
    ordered = films.orderBy(F.desc(F.coalesce("rentals", F.lit(0))), "film_id").withColumn("id", F.monotonically_increasing_id())
    ordered = ordered.select("film_id", F.shiftright("id", 33).alias("part"), F.col("id").bitwiseAND(F.lit((1 << 33) - 1)).alias("row"))
    ordered = ordered.checkpoint(eager=True)
    before, starts = 0, []
    for part, size in sorted(ordered.groupBy("part").count().collect()):
        starts.append((part, before))
        before += size
    parts = F.broadcast(film.sparkSession.createDataFrame(starts, "part long, before long"))
    return ordered.join(parts, "part").select("film_id", (F.col("before") + F.col("row") + 1).alias("place"))


def film_recommendations(rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame, k: int = 5) -> DataFrame:
    """``(customer_id, rank, film_id)``: the ``k`` films most rented by everyone that the renter never rented.

    A renter of n films finds them among the first ``k + n`` places, so the rows
    compared grow with the histories, not with renters times films. Renters
    without rentals get the first ``k`` films.
    """
    inter = rental_interactions(rental, inventory, film).where("customer_id is not null").checkpoint(eager=True)
    ranked = rank_films(inter, film)
    known = inter.groupBy("customer_id").agg(F.count("*").alias("seen"))
    everyone = renter.select("customer_id").unionByName(rental.select("customer_id")).where("customer_id is not null").distinct()
    places = everyone.join(known, "customer_id", "left").select(
        "customer_id", F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce("seen", F.lit(0)) + k)).alias("place"))
    unseen = places.join(ranked, "place").join(inter, ["customer_id", "film_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return unseen.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "customer_id", F.col("rank").cast("bigint").alias("rank"), "film_id")


def film_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, "rental", "inventory", "film", "renter")
    return film_recommendations(t["rental"], t["inventory"], t["film"], t["renter"])
