"""What the bucket held and when, rebuilt from its change notifications.

A created object is held until the key's next event. Reports about holdings never expand them
into days or compare them with one another: each holding adds one change where it begins and
one where it ends, and running sums of the changes give what was held at any time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureflow.functions import paths
from featureflow.operators.store import EVENT_ID
from featureflow.session import materialise

DAY = 86_400_000_000
HOUR = 3_600_000_000


def holdings(events: DataFrame) -> DataFrame:
    """One row per created object version: ``key``, ``size``, and ``began`` and ``ended`` in microseconds.

    Redelivered notifications count once, whatever their order of arrival. A key's events are
    ordered by sequencer, a hexadecimal number, then by time. ``ended`` is null for a version
    without a next event. Versions that end no later than they begin never existed.
    """
    details = F.struct("event_name", "event_time", "size")
    real = events.groupBy(*EVENT_ID).agg(F.min_by(details, F.col("received_at")).alias("e"))
    real = real.select(paths.decode_url_key("object_key").alias("key"), paths.hex_order_key("sequencer").alias("place"), "e.*")
    began = F.unix_micros("event_time")
    following = F.lead(began).over(Window.partitionBy("key").orderBy("place", "event_time"))
    versions = real.select("key", F.coalesce("size", F.lit(0)).alias("size"), began.alias("began"), following.alias("ended"), "event_name")
    return versions.where(F.col("event_name").startswith("ObjectCreated") & (F.col("ended").isNull() | (F.col("ended") > F.col("began")))).drop("event_name")


def changes(held: DataFrame, *keys: str, **amounts: Column) -> DataFrame:
    """Each holding as two rows at ``time``: its ``amounts`` where it begins, and minus these where it ends."""
    edges = F.array(F.struct(F.col("began").alias("time"), F.lit(1).alias("sign")), F.struct(F.col("ended").alias("time"), F.lit(-1).alias("sign")))
    rows = held.select(*keys, *(v.alias(n) for n, v in amounts.items()), F.explode(edges).alias("edge")).where("edge.time IS NOT NULL")
    return rows.select(*keys, "edge.time", *((F.col(n) * F.col("edge.sign")).alias(n) for n in amounts))


def daily_usage(events: DataFrame, prefix: str = "Images/") -> DataFrame:
    """Per UTC day and class: byte-hours held, and the objects and bytes held at the day's end.

    The class is the folder below ``prefix``. Holdings without an end last to the end of the day
    of the latest event. A class has a row for every day on which it held an object for any
    time, quiet days included.
    """
    last = F.floor(F.unix_micros(F.max("event_time")) / DAY)
    last_day = events.agg(last.alias("day")).first()["day"]
    held = holdings(events).where(F.col("key").startswith(prefix)).withColumn("label", F.get(F.split("key", "/", -1), F.lit(prefix.count("/"))))
    moved = changes(held, "label", objects=F.lit(1).cast("long"), bytes=F.col("size").cast("decimal(38,0)"))
    rest = DAY - F.pmod("time", F.lit(DAY))  # microseconds from a change to the end of its day
    days = moved.withColumn("day", F.floor(F.col("time") / DAY)).groupBy("label", "day").agg(
        F.sum("objects").alias("objects"), F.sum("bytes").alias("bytes"),
        F.sum(F.col("objects") * rest).alias("time_held"), F.sum(F.col("bytes") * rest).alias("byte_time"),
    )
    order = Window.partitionBy("label").orderBy("day")
    total = lambda c: F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0))
    following = F.coalesce(F.lead("day").over(order), F.lit(last_day) + 1)
    days = days.select("label", "day", following.alias("next"), total("objects").alias("objects"), total("bytes").alias("bytes"),
                       (total("objects") - F.col("objects")).alias("objects_before"), (total("bytes") - F.col("bytes")).alias("bytes_before"), "time_held", "byte_time")
    # the day of the changes itself, then the quiet days up to the next change, if anything is held
    until = F.when(F.col("objects") > 0, F.greatest("day", F.col("next") - 1)).otherwise(F.col("day"))
    rows = days.where(F.col("day") <= last_day).select("*", F.explode(F.sequence("day", until)).alias("on"))
    changed = F.col("on") == F.col("day")
    time_held = F.when(changed, F.col("objects_before") * DAY + F.col("time_held")).otherwise(F.col("objects") * DAY)
    byte_time = F.when(changed, F.col("bytes_before") * DAY + F.col("byte_time")).otherwise(F.col("bytes") * DAY)
    return rows.where(time_held > 0).select(
        F.date_from_unix_date(F.col("on").cast("int")).alias("day"), "label", (byte_time.cast("double") / HOUR).alias("byte_hours"),
        "objects", F.col("bytes").cast("long").alias("bytes"),
    )


def outdated_results(listing: DataFrame, events: DataFrame, results: str = "data-output/results/") -> DataFrame:
    """For every result file: the images it was made from, how many have changed since, and how many were added.

    Times are cut into hours. Each hour's changes are added up first, so that a running sum
    over hours and one inside every hour answer all files, with no task for the whole history.
    """
    name = F.get(F.split("key", "/", -1), F.lit(2))
    image = F.col("key").startswith("Images/") & (F.size(F.split("key", "/", -1)) == 3) & (F.length(name) > 0) & ~paths.is_hidden_name(name)
    versions = holdings(events).where(image & (F.col("size") > 0))
    current = F.col("ended").isNull().cast("long")
    moved = changes(versions, there=F.lit(1).cast("long"), current=current)
    files = listing.where(F.col("key").startswith(results)).select("key", F.col("last_modified").alias("written_at"), F.unix_micros("last_modified").alias("time"))
    hour = F.floor(F.col("time") / HOUR).alias("hour")
    moved = materialise(moved.select("time", hour, "there", "current"))
    hours = moved.select("hour", "there", "current").unionByName(files.select(hour, F.lit(0).alias("there"), F.lit(0).alias("current")))
    hours = hours.groupBy("hour").agg(F.sum("there").alias("there"), F.sum("current").alias("current"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row an hour
    hours = hours.select("hour", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("there", "current")))
    inside = Window.partitionBy("hour").orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    rows = moved.withColumns({"key": F.lit(None).cast("string"), "written_at": F.lit(None).cast("timestamp")}).unionByName(
        files.select("time", hour, F.lit(0).alias("there"), F.lit(0).alias("current"), "key", "written_at"))
    rows = rows.withColumns({c: F.sum(c).over(inside) for c in ("there", "current")}).where("key IS NOT NULL").join(hours, "hour")
    total = F.lit(moved.agg(F.coalesce(F.sum("current"), F.lit(0))).first()[0])
    images, still = F.col("there_before") + F.col("there"), F.col("current_before") + F.col("current")
    return rows.select("key", "written_at", images.alias("images"), (images - still).alias("outdated"), (total - still).alias("added"))
