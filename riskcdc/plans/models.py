"""Models over the rating feeds: level and trigger-flag classifiers, escalation risk, customer
segments, score anomalies and a delta-volume forecast.

Features are built with DataFrame aggregations per rating ref or customer; models are Spark ML
estimators, so training and scoring run on the executors. Every model is trained on ratings
first loaded up to a cut-off day and scores the ratings after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import IndexToString, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskcdc.functions.days import as_date, load_day
from riskcdc.functions.ratings import FACTOR_TYPES, is_valid_level, level_rank
from riskcdc.plans.calendar import CAPTURE_END, CAPTURE_START, TRAINING_END
from riskcdc.plans.evidence_reports import ref_levels
from riskcdc.plans.reports import backfill_delta
from riskcdc.session import new_work_dir
from riskcdc.sources import tables

SEED = 20250301
FLAG_COLUMNS = ("traffic_violation_flag", "license_flag", "illegal_parking_flag", "age_f")
# Factor types whose values are numbers (months, credit score).
NUMERIC_FACTOR_TYPES = ("TENURE MONTHS", "CREDIT BAND")


def flag_features(flags: DataFrame) -> DataFrame:
    """Per ref: mean score and violation score, share of 'Y' per flag, and row count."""
    aggs = [
        F.avg("score").alias("f_score"),
        F.avg("traffic_violation_score").alias("f_violation"),
        F.count(F.lit(1)).alias("f_rows"),
    ]
    aggs += [F.avg((F.col(c) == "Y").cast("double")).alias(f"f_{c}_y") for c in FLAG_COLUMNS]
    return flags.groupBy(F.col("curr_rating_ref_i").alias("ref")).agg(*aggs)


def factor_features(factors: DataFrame) -> DataFrame:
    """Per ref: the latest code of each factor type (categorical) and the latest value of the
    numeric types, from one pivot with a fixed list of types."""
    latest = F.max(F.struct(F.col("load_timestamp"), F.col("evaluation_code"), F.col("evaluation_value")))
    wide = factors.groupBy(F.col("ure_rating_ref_i").alias("ref")).pivot(
        "evaluation_type_code", list(FACTOR_TYPES)
    ).agg(latest)
    cols = [F.col("ref")]
    for t in FACTOR_TYPES:
        key = t.lower().replace(" ", "_")
        cols.append(F.coalesce(F.col(f"`{t}`.evaluation_code"), F.lit("(none)")).alias(f"c_{key}"))
        if t in NUMERIC_FACTOR_TYPES:
            cols.append(F.col(f"`{t}`.evaluation_value").try_cast("double").alias(f"n_{key}"))
    return wide.select(*cols)


def _categorical_codes():
    return [f"c_{t.lower().replace(' ', '_')}" for t in FACTOR_TYPES]


def _numeric_features():
    base = ["f_score", "f_violation", "f_rows"] + [f"f_{c}_y" for c in FLAG_COLUMNS]
    return base + [f"n_{t.lower().replace(' ', '_')}" for t in NUMERIC_FACTOR_TYPES]


def _impute(df: DataFrame, cols: list[str], value: float = -1.0) -> DataFrame:
    return df.fillna(value, subset=cols)


def _stored(examples: DataFrame, name: str) -> DataFrame:
    """``examples`` written to a new work folder, as every pass of a training reads them again."""
    path = new_work_dir(examples.sparkSession, name)
    examples.write.parquet(path)
    return examples.sparkSession.read.schema(examples.schema).parquet(path)


def _ref_first_day(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(F.col("curr_rating_ref_i").alias("ref")).agg(
        F.min(load_day("load_timestamp")).alias("first_day"),
        F.min("customer_age").alias("age"),
        F.min("customer_gender").alias("gender"),
    )


def rating_level_classifier(spark, folder, training_end=TRAINING_END) -> DataFrame:
    """Predict a rating's level from its flags, its factors and the customer's age and gender;
    trained on refs first loaded up to ``training_end``, scoring the later ones."""
    s = tables.snapshots(spark, folder)
    labelled = ref_levels(s).join(_ref_first_day(s), "ref")
    data = (
        labelled.join(flag_features(tables.flags(spark, folder)), "ref", "left")
        .join(factor_features(tables.factors(spark, folder)), "ref", "left")
        .withColumn("gender", F.coalesce("gender", F.lit("U")))
        .withColumn("age", F.coalesce(F.col("age").cast("double"), F.lit(-1.0)))
    )
    cats = _categorical_codes() + ["gender"]
    data = data.fillna("(none)", subset=cats)
    nums = _numeric_features() + ["age"]
    data = _stored(_impute(data, nums), "level-features")
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
        VectorAssembler(inputCols=nums + [f"{c}_v" for c in cats], outputCol="features", handleInvalid="keep"),
        StringIndexer(inputCol="level", outputCol="label", stringOrderType="alphabetAsc"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8, seed=SEED),
    ]
    cut = as_date(training_end)
    train = data.where(F.col("first_day") <= F.lit(cut))
    test = data.where(F.col("first_day") > F.lit(cut))
    model = Pipeline(stages=stages).fit(train)
    labels = model.stages[-2].labels
    scored = model.transform(test)
    back = IndexToString(inputCol="prediction", outputCol="predicted_level", labels=labels)
    return back.transform(scored).select(F.col("ref").alias("curr_rating_ref_i"), "predicted_level")


def trigger_flag_model(spark, folder, training_end=TRAINING_END) -> DataFrame:
    """Predict the trigger flag ('Y'/'N') the rating system sets, from the rating level and the
    ref's flags.

    One prediction per pair of ref and level that was first loaded after ``training_end``. The flag of a
    pair can change from day to day, so the model learns from every row loaded up to then.
    """
    cut = F.lit(as_date(training_end))
    key = [F.col("curr_rating_ref_i").alias("ref"), "curr_rating_value"]
    rows = tables.snapshots(spark, folder).where(F.col("trigger_flag").isin("Y", "N")).withColumn("loaded", load_day("load_timestamp"))
    learned = rows.where(F.col("loaded") <= cut).groupBy(*key, "trigger_flag").agg(F.count("*").cast("double").alias("weight"))
    later = rows.groupBy(*key).agg(F.min("loaded").alias("first_day")).where(F.col("first_day") > cut)
    nums = ["f_score", "f_violation", "f_rows"] + [f"f_{c}_y" for c in FLAG_COLUMNS]

    def with_features(pairs: DataFrame) -> DataFrame:
        data = pairs.join(flag_features(tables.flags(spark, folder)), "ref", "left")
        return _impute(data.withColumn("value", F.coalesce("curr_rating_value", F.lit("(null)"))), nums)

    stages = [
        StringIndexer(inputCol="value", outputCol="value_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["value_i"], outputCols=["value_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=nums + ["value_v"], outputCol="features", handleInvalid="keep"),
    ]
    label = StringIndexer(inputCol="trigger_flag", outputCol="label", stringOrderType="alphabetAsc")
    train = with_features(learned)
    label = label.fit(train)
    regression = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100, regParam=0.05)
    scored = Pipeline(stages=[*stages, regression]).fit(label.transform(train)).transform(with_features(later))
    back = IndexToString(inputCol="prediction", outputCol="predicted_flag", labels=label.labels)
    return back.transform(scored).select(F.col("ref").alias("curr_rating_ref_i"), "curr_rating_value", "predicted_flag")


def _customer_ratings(snapshots: DataFrame) -> DataFrame:
    """Distinct valid ratings per customer with their time and first load day, and the next
    rating's level and first load day (NULL for the latest)."""
    r = (
        snapshots.where(is_valid_level() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.col("curr_rating_ref_i").alias("ref"), F.col("curr_rating_value").alias("level"))
        .agg(
            F.min("curr_rating_timestamp").alias("rated_at"),
            F.min(load_day("load_timestamp")).alias("first_day"),
        )
    )
    w = Window.partitionBy("customer_id").orderBy(F.col("first_day"), F.col("rated_at"), F.col("ref"))
    return r.select(
        "*",
        F.lead("level").over(w).alias("next_level"),
        F.lead("first_day").over(w).alias("next_day"),
        F.lead("ref").over(w).isNull().alias("is_latest"),
    )


def escalation_predictor(spark, folder, training_end=TRAINING_END) -> DataFrame:
    """Probability that each customer's latest valid rating is followed by a higher one.

    Trained on consecutive rating pairs that were both loaded up to ``training_end``
    (label: the next level ranks higher); features are the current level and the rating's
    flags. Output: one row per customer with its latest rating.
    """
    s = tables.snapshots(spark, folder)
    r = _customer_ratings(s).join(flag_features(tables.flags(spark, folder)), "ref", "left")
    nums = ["f_score", "f_violation", "f_rows"] + [f"f_{c}_y" for c in FLAG_COLUMNS]
    r = _impute(r.withColumn("rank", level_rank("level").cast("double")), nums)
    labelled = r.where(F.col("next_day") <= F.lit(as_date(training_end)))
    labelled = labelled.withColumn("label", (level_rank("next_level") > level_rank("level")).cast("double"))
    assembler = VectorAssembler(inputCols=["rank"] + nums, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, lr]).fit(labelled)
    latest = r.where("is_latest")
    scored = model.transform(latest)
    prob = F.element_at(vector_to_array(F.col("probability")), 2)
    return scored.select(
        "customer_id",
        F.col("ref").alias("curr_rating_ref_i"),
        F.col("level").alias("curr_rating_value"),
        prob.alias("escalation_probability"),
        (F.col("prediction") == 1.0).alias("predicted_escalation"),
    )


def customer_segments(spark, folder, k=4) -> DataFrame:
    """Cluster customers into ``k`` risk segments by their flag and factor profile.

    Profile per customer: mean flags score and violation score, share of 'Y' per flag, number
    of distinct ratings and of factor rows, and the mean level rank. Segments are numbered
    by the mean level rank of their members, 0 for the lowest risk.
    """
    s = tables.snapshots(spark, folder).where(F.col("customer_id").isNotNull())
    owner = s.select("customer_id", F.col("curr_rating_ref_i").alias("ref")).distinct()
    ratings = s.where(is_valid_level()).groupBy("customer_id").agg(
        F.countDistinct("curr_rating_ref_i").alias("p_ratings"),
        F.avg(level_rank("curr_rating_value")).alias("p_rank"),
    )
    fl = owner.join(tables.flags(spark, folder).withColumnRenamed("curr_rating_ref_i", "ref"), "ref")
    flags = fl.groupBy("customer_id").agg(
        F.avg("score").alias("p_score"),
        F.avg("traffic_violation_score").alias("p_violation"),
        *[F.avg((F.col(c) == "Y").cast("double")).alias(f"p_{c}") for c in FLAG_COLUMNS],
    )
    fac = (
        tables.factors(spark, folder)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("p_factor_rows"))
    )
    prof = ratings.join(flags, "customer_id", "left").join(fac, "customer_id", "left")
    feats = ["p_ratings", "p_rank", "p_score", "p_violation", "p_factor_rows"] + [f"p_{c}" for c in FLAG_COLUMNS]
    prof = prof.fillna(0.0, subset=feats)
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=feats, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=SEED, maxIter=40),
        ]
    )
    clustered = pipe.fit(prof).transform(prof)
    order = clustered.groupBy("cluster").agg(F.avg("p_rank").alias("_r"))
    w = Window.orderBy("_r", "cluster")
    ranks = order.withColumn("segment", (F.row_number().over(w) - 1).cast("int"))
    out = clustered.join(F.broadcast(ranks.select("cluster", "segment")), "cluster")  # k rows
    return out.select(
        "customer_id", "segment", F.col("p_rank").alias("mean_level_rank"), F.col("p_score").alias("mean_score"),
        F.col("p_violation").alias("mean_violation"), F.col("p_ratings").alias("ratings"),
    )


def score_anomalies(spark, folder, threshold=3.5) -> DataFrame:
    """Flags rows whose score or violation score is far from what is usual for the rating's
    level: robust z-scores against the level's median and median absolute deviation."""
    levels = ref_levels(tables.snapshots(spark, folder))
    fl = tables.flags(spark, folder)
    j = fl.join(levels, fl["curr_rating_ref_i"] == levels["ref"], "inner")
    med = j.groupBy("level").agg(
        F.percentile_approx("score", 0.5, 10000).alias("_ms"),
        F.percentile_approx("traffic_violation_score", 0.5, 10000).alias("_mv"),
    )
    dev = j.join(F.broadcast(med), "level").groupBy("level").agg(
        F.percentile_approx(F.abs(F.col("score") - F.col("_ms")), 0.5, 10000).alias("_ds"),
        F.percentile_approx(F.abs(F.col("traffic_violation_score") - F.col("_mv")), 0.5, 10000).alias("_dv"),
        F.first("_ms").alias("_ms"),
        F.first("_mv").alias("_mv"),
    )
    # 1.4826 * MAD estimates the standard deviation of normal data.
    z_s = (F.col("score") - F.col("_ms")) / (F.greatest(F.col("_ds"), F.lit(0.01)) * 1.4826)
    z_v = (F.col("traffic_violation_score") - F.col("_mv")) / (F.greatest(F.col("_dv"), F.lit(0.5)) * 1.4826)
    scored = j.join(F.broadcast(dev), "level").select(
        "curr_rating_ref_i", "level", "score", "traffic_violation_score", "load_timestamp",
        z_s.alias("score_z"), z_v.alias("violation_z"),
    )
    return scored.where((F.abs("score_z") > threshold) | (F.abs("violation_z") > threshold))


def delta_volume_forecast(spark, folder, horizon=7,
                          first=CAPTURE_START, last=CAPTURE_END) -> DataFrame:
    """Forecast the next ``horizon`` days of new and existing customers in the delta.

    Per series, a least-squares line over all run days, leaving out the initial day, days without
    snapshot (they have no delta) and the days right after those (they re-emit everyone). The
    daily counts are one grouped aggregate; the fit is ``regr_slope``/``regr_intercept``.
    """
    d = backfill_delta(spark, folder, first, last)
    a, z = as_date(first), as_date(last)
    snap_days = tables.snapshots(spark, folder).select(load_day("load_timestamp").alias("sd")).distinct()
    daily = d.groupBy("run_day", "Customer_type").agg(F.count(F.lit(1)).alias("n"))
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(a), F.lit(z))).alias("run_day"))
    full = spine.select(
        "run_day", F.explode(F.array(F.lit("New Customer"), F.lit("Existing Customer"))).alias("Customer_type")
    )
    series = full.join(daily, ["run_day", "Customer_type"], "left").fillna(0, subset=["n"])
    prev_missing = spine.select("run_day").join(
        snap_days.select(F.date_add("sd", 1).alias("run_day")), "run_day", "left_anti"
    ).union(spine.join(snap_days, spine["run_day"] == snap_days["sd"], "left_anti")).distinct().withColumn("_skip", F.lit(True))
    series = series.join(prev_missing, "run_day", "left").where(
        F.col("_skip").isNull() & (F.col("run_day") > F.lit(a))
    )
    t = F.datediff("run_day", F.lit(z)).cast("double")
    fit = series.groupBy("Customer_type").agg(
        F.regr_slope("n", t).alias("slope"), F.regr_intercept("n", t).alias("intercept")
    )
    ahead = fit.select(
        "Customer_type", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    )
    return ahead.select(
        F.date_add(F.lit(z), F.col("h")).alias("forecast_day"),
        F.col("Customer_type").alias("customer_type"),
        F.greatest(F.lit(0.0), F.coalesce(F.col("intercept"), F.lit(0.0)) + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("h")).alias("forecast_rows"),
    )
