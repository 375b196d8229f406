import random
from datetime import datetime, timedelta, timezone

from perfscope.plans import monitoring
from perfscope.schemas import METRIC_SAMPLES

T0 = datetime(2026, 4, 30, 12, 0, 0, tzinfo=timezone.utc)
COUNTER = "ingest_processed_requests_total"


def _utc(t):
    return t if t.tzinfo else t.replace(tzinfo=timezone.utc)


def _samples(spark, rows):
    return spark.createDataFrame(rows, METRIC_SAMPLES)


def test_irate_with_counter_reset(spark):
    rows = [(COUNTER, "i", "", T0 + timedelta(seconds=s), v) for s, v in ((0, 10.0), (15, 40.0), (30, 6.0))]
    rows.append((COUNTER, "i", "", T0 + timedelta(seconds=15), 39.0))  # same time stored twice
    got = sorted((r.timestamp, r.irate) for r in monitoring.counter_irate(_samples(spark, rows)).collect())
    assert [v for _, v in got] == [2.0, 0.4]


def test_irate_lookback_and_rate_window(spark):
    rows = [(COUNTER, "i", "", T0 + timedelta(seconds=s), v) for s, v in ((0, 0.0), (100, 50.0), (110, 70.0),
                                                                         (125, 10.0), (140, 40.0))]
    irate = {_utc(r.timestamp): r.irate for r in monitoring.counter_irate(_samples(spark, rows)).collect()}
    assert T0 + timedelta(seconds=100) not in irate
    assert irate[T0 + timedelta(seconds=110)] == 2.0
    rate = {_utc(r.timestamp): r.rate for r in monitoring.counter_rate(_samples(spark, rows)).collect()}
    # window [110, 140]: increases 10 (reset) + 30 over 30 s
    assert abs(rate[T0 + timedelta(seconds=140)] - 40.0 / 30.0) < 1e-12
    assert T0 + timedelta(seconds=0) not in rate and T0 + timedelta(seconds=100) not in rate


def test_rates_across_slices_of_time(spark):
    r, value, series = random.Random(3), 0.0, []
    for at in sorted({r.choice([step, step + 1]) for step in range(0, 3 * 3600, 15) if r.random() > 0.1} | {3599, 3600, 7200}):
        value = 0.0 if r.random() < 0.01 else value + r.randrange(50)
        series.append((at, value))
    rows = [(COUNTER, "i", "", T0 + timedelta(seconds=at), v) for at, v in series]
    gained = [0.0] + [v - u if v >= u else v for (_, u), (_, v) in zip(series, series[1:])]
    irate, rate = {}, {}
    for i, (at, _) in enumerate(series[1:], 1):
        if at - series[i - 1][0] <= 60:
            irate[at] = gained[i] / (at - series[i - 1][0])
        first = min(j for j in range(i + 1) if series[j][0] >= at - 30)
        if first < i:
            rate[at] = sum(gained[first + 1:i + 1]) / (at - series[first][0])
    seconds = lambda row: int((_utc(row.timestamp) - T0).total_seconds())
    samples = _samples(spark, rows)
    assert {seconds(x): x.irate for x in monitoring.counter_irate(samples).collect()} == irate
    assert {seconds(x): x.rate for x in monitoring.counter_rate(samples).collect()} == rate
    assert monitoring.counter_irate(samples).count() == len(irate)
    hourly = {seconds(x): x.irate for x in monitoring.counter_irate(samples, lookback=2 * 3600).collect()}
    assert len(hourly) == len(series) - 1  # a look back beyond a slice


def test_gauge_sum_takes_latest_per_instance(spark):
    m = "store_table_rows"
    rows = [(m, "a", "requests", T0 + timedelta(seconds=1), 5.0), (m, "a", "requests", T0 + timedelta(seconds=9), 7.0),
            (m, "b", "requests", T0 + timedelta(seconds=2), 3.0), (m, "b", "requests", T0 + timedelta(seconds=2), 4.0),
            (m, "a", "requests", T0 + timedelta(seconds=16), 1.0)]
    got = {(_utc(r.timestamp), r.label): r.value for r in monitoring.gauge_sum_by(_samples(spark, rows)).collect()}
    assert got == {(T0, "requests"): 11.0, (T0 + timedelta(seconds=15), "requests"): 1.0}
