"""What the evidence says about customers over time: their latest evidence, and what changes when ratings rise."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskcdc.functions.days import as_date, audit_date, day_range
from riskcdc.functions.ratings import is_valid_level, level_rank
from riskcdc.plans.calendar import CAPTURE_END, CAPTURE_START
from riskcdc.plans.correction_jobs import filled_store
from riskcdc.session import new_work_dir, scratch_dir
from riskcdc.sources.keyed_table import KeyedTable
from riskcdc.sources.tables import RatingFeeds

PROFILE = T.StructType(
    [
        *[T.StructField(c, T.StringType()) for c in ("customer_id", "evaluation_type_code", "curr_rating_ref_i", "evaluation_code", "evaluation_value")],
        T.StructField("first_run_day", T.DateType()),
        T.StructField("last_run_day", T.DateType()),
        T.StructField("changes", T.LongType()),
    ]
)
PAIR = ["customer_id", "evaluation_type_code"]
#: Run days whose evidence is merged at once.
MERGE_DAYS = 10


def daily_evidence(evidence: DataFrame) -> DataFrame:
    """The row that counts for each customer, type and run day: the greatest by ref, code and value (``top``)."""
    known = evidence.where("customer_id IS NOT NULL AND curr_rating_ref_i IS NOT NULL")
    top = F.max(F.struct("curr_rating_ref_i", "evaluation_code", "evaluation_value"))
    return known.groupBy(*PAIR, audit_date().alias("run_day")).agg(top.alias("top"))


def merge_profiles(profiles: DataFrame, daily: DataFrame) -> DataFrame:
    """``profiles`` after the days of ``daily``. Days up to the last one that a profile knows change nothing."""
    known = profiles.select(
        *PAIR, F.col("last_run_day").alias("run_day"), F.struct("curr_rating_ref_i", "evaluation_code", "evaluation_value").alias("top"),
        "first_run_day", "changes",
    )
    both = known.unionByName(daily, allowMissingColumns=True)
    pair = Window.partitionBy(*PAIR)
    is_known = F.col("changes").isNotNull()
    both = both.withColumn("known_day", F.max(F.when(is_known, F.col("run_day"))).over(pair))
    both = both.where(is_known | F.col("known_day").isNull() | (F.col("run_day") > F.col("known_day")))
    before = F.lag("top").over(pair.orderBy("run_day"))
    same = F.col("top.evaluation_code").eqNullSafe(before["evaluation_code"]) & F.col("top.evaluation_value").eqNullSafe(before["evaluation_value"])
    changed = F.when(before.isNotNull() & ~same, 1).otherwise(0)
    merged = both.withColumn("changes", F.coalesce("changes", changed)).groupBy(*PAIR).agg(
        F.max_by("top", "run_day").alias("top"), F.min(F.coalesce("first_run_day", "run_day")).alias("first_run_day"),
        F.max("run_day").alias("last_run_day"), F.sum("changes").alias("changes"),
    )
    return merged.select(*PAIR, "top.*", "first_run_day", "last_run_day", "changes")


def customer_evidence_profile(spark, folder, first=CAPTURE_START, last=CAPTURE_END, store=None, root: str | None = None) -> DataFrame:
    """Every customer's latest evidence of each type, how long it is known and how often it changed.

    The evidence of the run days is merged into the profiles stored under ``root`` (new ones by default);
    only the parts that hold customers of these days are written again.
    """
    store = store or filled_store(spark, RatingFeeds.from_folder(spark, folder), "profiles", first, last, ("delta", "evidence"))
    profiles = KeyedTable(spark, root or new_work_dir(spark, "evidence-profiles"), PROFILE, "customer_id")
    days = day_range(as_date(first), as_date(last))
    for i in range(0, len(days), MERGE_DAYS):
        block = days[i : i + MERGE_DAYS]
        with scratch_dir(spark, "daily-evidence") as scratch:
            daily = daily_evidence(store.read("evidence", block[0], block[-1]))
            daily.write.parquet(scratch)
            profiles.merge(spark.read.schema(daily.schema).parquet(scratch), merge_profiles)
    return profiles.read()


def escalation_drivers(spark, folder, first=CAPTURE_START, last=CAPTURE_END, store=None) -> DataFrame:
    """How often ratings rose when evidence of a type moved from one code to another.

    Each re-rating counts once for every pair of a previous and a current code of a type that both its
    ratings have. ``type_raised_share`` is the share of raised ratings to compare a move with.
    """
    store = store or filled_store(spark, RatingFeeds.from_folder(spark, folder), "drivers", first, last)
    details = store.read("details", first, last).where(is_valid_level("curr_rating_value") & is_valid_level("prev_rating_value"))
    step = level_rank("curr_rating_value") - level_rank("prev_rating_value")

    def codes(column: str, prefix: str):
        item = lambda x: F.struct(x[f"{prefix}TypeCode"].alias("type"), x[f"{prefix}Code"].alias("code"))
        return F.array_distinct(F.transform(column, item))

    rated = details.select(
        (step > 0).cast("int").alias("up"), (step < 0).cast("int").alias("down"),
        codes("Previous_cases_details", "PreviousCase").alias("before"), codes("Current_cases_details", "Case").alias("after"),
    )
    # Many ratings have the same codes on both sides and go on as one row.
    rated = rated.select("up", "down", F.array_sort("before").alias("before"), F.array_sort("after").alias("after"))
    rated = rated.groupBy("before", "after").agg(F.count("*").alias("n"), F.sum("up").alias("up"), F.sum("down").alias("down"))

    share = F.sum("up") / F.sum("n")
    types = rated.select("n", "up", F.explode(F.array_intersect("before.type", "after.type")).alias("of_type"))
    types = types.groupBy("of_type").agg(share.alias("type_raised_share"))
    moves = rated.select("n", "up", "down", "after", F.explode("before").alias("b"))
    moves = moves.select("n", "up", "down", "b", F.explode(F.filter("after", lambda x: x["type"].eqNullSafe(F.col("b.type")))).alias("a"))
    moves = moves.groupBy(F.col("b.type").alias("evaluation_type_code"), F.col("b.code").alias("prev_code"), F.col("a.code").alias("curr_code")).agg(
        F.sum("n").alias("ratings"), F.sum("up").alias("raised"), F.sum("down").alias("lowered"), share.alias("raised_share")
    )
    return moves.join(types, F.col("evaluation_type_code").eqNullSafe(F.col("of_type"))).drop("of_type")
