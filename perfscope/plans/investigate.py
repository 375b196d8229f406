"""Questions asked after the dashboard has shown a problem: what got slower, what
slow requests have in common, and how busy the workers were."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfscope.functions.columns import ratio, time_bucket
from perfscope.functions.quantiles import quantile_sketch, with_sketch_quantiles
from perfscope.plans.timerange import to_utc

DIMENSIONS = ("hostname", "schema", "status", "server_name", "script_name")


def compare_days(requests: DataFrame, before, after, errors_above: int = 400) -> DataFrame:
    """Each script's requests, errors and latency on two days, side by side.

    Both days come from one scan and one shuffle: a row counts towards the
    figures of its own day only. Scripts seen on one day have zero counts and
    null latencies on the other. ``request_time_95_change`` is the relative
    change, null where either day has none or the first is 0.
    """
    when = F.col("timestamp")
    days = {name: (when >= F.lit(to_utc(day))) & (when < F.lit(to_utc(day) + timedelta(days=1)))
            for name, day in (("before", before), ("after", after))}
    aggs = []
    for day, inside in days.items():
        seconds = F.when(inside, F.col("request_time").cast("double"))
        aggs += [F.count(F.when(inside, 1)).alias(f"request_count_{day}"),
                 F.count(F.when(inside & (F.col("status") > errors_above), 1)).alias(f"errors_{day}"),
                 F.sum(seconds).alias(f"total_{day}"), quantile_sketch(seconds).alias(f"sketch_{day}")]
    found = with_sketch_quantiles(requests.where(days["before"] | days["after"]).groupBy("script_name").agg(*aggs),
                                  {f"sketch_{day}": f"q_{day}" for day in days}, (0.95,))
    columns = ["script_name", *[f"{c}_{day}" for c in ("request_count", "errors") for day in days],
               *[ratio(f"total_{day}", f"request_count_{day}").alias(f"request_time_avg_{day}") for day in days],
               *[F.get(f"q_{day}", F.lit(0)).alias(f"request_time_95_{day}") for day in days]]
    return found.select(*columns).withColumn(
        "request_time_95_change", ratio("request_time_95_after", "request_time_95_before") - 1)


def explain_slow(requests: DataFrame, seconds: float = 1.0) -> DataFrame:
    """Every host, scheme, status, server, script, request tag and timer tag, with
    its slow requests against those to expect if it made no difference.

    A request counts once for each feature and value that it has, however often.
    Absent tags and those with a null name or value give nothing.
    """
    time = F.col("request_time")
    slow = F.when((time > seconds) & ~F.isnan(time), 1)
    total = requests.agg(F.count("*").alias("n"), F.count(slow).alias("slow")).first()

    def named(tags, kind: str):
        known = F.filter(tags, lambda t: t["name"].isNotNull() & t["value"].isNotNull())
        return F.transform(known, lambda t: F.struct(F.concat(F.lit(kind), t["name"]).alias("feature"), t["value"].alias("value")))

    own = F.array(*[F.struct(F.lit(d).alias("feature"), F.col(d).cast("string").alias("value")) for d in DIMENSIONS])
    timer_tags = F.flatten(F.transform(F.filter("timers", lambda t: t["tags"].isNotNull()), lambda t: t["tags"]))
    none = F.array().cast("array<struct<feature:string,value:string>>")
    features = F.concat(own, *[F.coalesce(named(tags, kind), none) for tags, kind in ((F.col("tags"), "tag:"), (timer_tags, "timer:"))])
    return (requests.select(slow.alias("slow"), F.explode(F.array_distinct(features)).alias("f"))
            .groupBy("f.feature", "f.value").agg(F.count("*").alias("requests"), F.count("slow").alias("slow_requests"))
            .withColumn("expected_slow", F.col("requests") * F.lit(float(total.slow)) / F.lit(float(max(1, total.n)))))


def busy_workers(requests: DataFrame) -> DataFrame:
    """Workers that each host kept busy, by hour: on average and in the busiest of
    its minutes.

    A request keeps a worker busy for the ``request_time`` seconds up to its
    ``timestamp``, and adds to each minute the part that falls into it. Time
    before the first timestamp of the table does not count, nor do negative
    times and NaN. Hours without busy time give no row.
    """
    first = requests.agg(F.min(F.unix_micros("timestamp"))).first()[0] or 0
    time, end = F.col("request_time").cast("double"), F.unix_micros("timestamp")
    # Seconds relative to the end of the request, so that short times keep their digits.
    start = F.greatest(-time, (F.lit(first) - end) / 1e6)
    minutes = F.sequence(F.floor((end / 1e6 + start) / 60), F.floor((end - 1) / 60e6))
    rows = (requests.where((time > 0) & ~F.isnan(time) & (end > first))
            .select("hostname", end.alias("end"), start.alias("start"), F.explode(minutes).alias("minute")))
    low, high = ((F.col("minute") * 60_000_000 + edge - F.col("end")) / 1e6 for edge in (0, 60_000_000))
    busy = F.least(F.lit(0.0), high) - F.greatest("start", low)
    by_minute = rows.withColumn("busy", busy).where("busy > 0").groupBy("hostname", "minute").agg(F.sum("busy").alias("busy"))
    return (by_minute.groupBy("hostname", time_bucket(F.timestamp_seconds(F.col("minute") * 60), 3600).alias("timestamp"))
            .agg((F.sum("busy") / 3600).alias("busy_avg"), (F.max("busy") / 60).alias("busy_peak")))
