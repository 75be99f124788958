"""What devices did before, and which of their requests a click belongs to.

Both questions order a device's events in time. A device may hold a large share of all events, so none
is handled by one task: running counts are taken over ranges of time, and clicks meet requests within
slices of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcast.operators.evaluation import sums_before


def logged_requests(log: DataFrame) -> DataFrame:
    """``user, impression_id, time, clicked``: one row per request, however often it was logged or delivered.

    ``time`` is the earliest arrival; the request is clicked if a row that arrived then says so.
    """
    first = F.min(F.struct("received_at", F.when(F.col("label"), 0).otherwise(1).alias("unclicked"))).alias("first")
    return log.groupBy("user", "impression_id").agg(first).select(
        "user", "impression_id", F.col("first.received_at").alias("time"), (F.col("first.unclicked") == 0).alias("clicked"))


def recent_activity(requests: DataFrame, hours: int = 24) -> DataFrame:
    """``user, impression_id, time, requests_<hours>h, clicks_<hours>h``: what the user did in the time before each request.

    Requests exactly ``hours`` earlier count, those at the same time do not. Both are null without a user.
    ``requests`` has the columns of :func:`logged_requests`.
    """
    # Each count is the number of events before now less that before the period. Two markers ask for them;
    # at equal times markers (0) come before the events themselves (1).
    now, none = F.col("time"), F.lit(0.0)
    begin = now - F.expr(f"INTERVAL {int(hours)} HOURS")
    points = requests.where(F.col("user").isNotNull()).withColumn("_point", F.explode(F.array(
        F.struct(F.struct(now.alias("at"), F.lit(1).alias("kind")).alias("at"), none.alias("sign"), F.lit(1.0).alias("n"),
                 F.col("clicked").cast("double").alias("c")),
        F.struct(F.struct(now.alias("at"), F.lit(0).alias("kind")).alias("at"), F.lit(1.0).alias("sign"), none.alias("n"), none.alias("c")),
        F.struct(F.struct(begin.alias("at"), F.lit(0).alias("kind")).alias("at"), F.lit(-1.0).alias("sign"), none.alias("n"), none.alias("c")),
    ))).select("user", "impression_id", "time", "_point.*")
    counted = sums_before(points, "user", "at", {"n_before": "n", "c_before": "c"})
    names = {f"requests_{hours}h": "n_before", f"clicks_{hours}h": "c_before"}
    known = counted.groupBy("user", "impression_id", "time").agg(
        *[F.sum(F.col("sign") * F.col(c)).cast("bigint").alias(name) for name, c in names.items()])
    unknown = requests.where(F.col("user").isNull()).select(
        "user", "impression_id", "time", *[F.lit(None).cast("bigint").alias(name) for name in names])
    return known.unionByName(unknown)


def with_session_place(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Add ``session`` (from 1, by user) and ``place`` in it (from 1) to requests as of :func:`logged_requests`.

    A session ends when its user makes no request for more than ``gap_minutes``. Requests at the same time
    are in order of their ids. Requests without a user are left out.
    """
    # A request starts a session if as many requests came before it as before the gap.
    event, marker = F.lit(1), F.lit(0)
    point = lambda time, kind, n: F.struct(F.struct(time.alias("at"), kind.alias("kind"), "impression_id").alias("at"), kind.alias("kind"),
                                           F.lit(n).alias("n"))
    begin = F.col("time") - F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    points = requests.where(F.col("user").isNotNull()).withColumn(
        "_point", F.explode(F.array(point(F.col("time"), event, 1.0), point(begin, marker, 0.0)))).select("*", "_point.*").drop("_point")
    before = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("n_before")))
    known = sums_before(points, "user", "at", {"n_before": "n"}).groupBy(*requests.columns).agg(
        before(1).alias("_before"), (before(1) == before(0)).cast("double").alias("_starts"))
    numbered = sums_before(known.withColumn("_order", F.struct("time", "impression_id")), "user", "_order", {"_sessions": "_starts"})
    numbered = numbered.withColumn("session", (F.col("_sessions") + F.col("_starts")).cast("bigint"))
    first = numbered.where("_starts = 1").select("user", "session", F.col("_before").alias("_first"))
    return numbered.join(first, ["user", "session"]).select(
        *requests.columns, "session", (F.col("_before") - F.col("_first") + 1).cast("bigint").alias("place"))


def label_from_notices(requests: DataFrame, notices: DataFrame, max_wait_seconds: int = 1800) -> DataFrame:
    """Add ``clicked`` to every row of ``requests`` (``user``, ``received_at``): does a click notice belong to it?

    A notice (``user, clicked_at``) belongs to its user's latest request that did not arrive after it, or to
    none if that one is more than ``max_wait_seconds`` older. All rows that arrived at that time get it.
    Users are compared exactly; rows and notices without one match nothing.
    """
    slice_of = lambda time: F.floor(F.unix_micros(time) / F.lit(max_wait_seconds * 1_000_000))
    moments = requests.where(F.col("user").isNotNull() & F.col("received_at").isNotNull()).select(
        "user", F.col("received_at").alias("at")).distinct()
    # A request can have notices in its own slice of time and in the next one.
    asked = moments.select("user", F.explode(F.array(slice_of("at"), slice_of("at") + 1)).alias("slice"), "at", F.col("at").alias("request"))
    clicks = notices.where(F.col("user").isNotNull()).select(
        "user", slice_of("clicked_at").alias("slice"), F.col("clicked_at").alias("at"), F.lit(None).cast("timestamp").alias("request")).distinct()
    order = Window.partitionBy("user", "slice").orderBy("at", F.col("request").isNull())
    latest = F.last("request", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    owners = asked.unionByName(clicks).withColumn("owner", latest).where(
        F.col("request").isNull() & (F.unix_micros("at") - F.unix_micros("owner") <= max_wait_seconds * 1_000_000))
    owners = owners.select("user", F.col("owner").alias("received_at"), F.lit(True).alias("clicked")).distinct()
    others = [c for c in requests.columns if c != "clicked"]
    return requests.select(*[F.col(f"`{c}`") for c in others]).join(owners, ["user", "received_at"], "left").select(
        *[F.col(f"`{c}`") for c in others], F.coalesce("clicked", F.lit(False)).alias("clicked"))
