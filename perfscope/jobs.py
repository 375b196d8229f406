"""Runnable jobs: each takes a session and the folder holding the stored
tables (``requests.parquet``, ``packets.parquet`` ...) and returns its result
as a DataFrame. Parameters that a dashboard would pass are arguments with the
defaults of the standard dashboard view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perfscope.functions.columns import month_key
from perfscope.operators import dictionary, normalize, rollups, tags, timers
from perfscope.plans import dashboard, ingest, investigate, materialize, monitoring, reports, series, top
from perfscope.schemas import DICTIONARY, REQUEST_COLUMNS, STORED_REQUESTS
from perfscope.session import new_work_dir
from perfscope.sources import packets, store
from perfscope.sources.tables import read_stream_table, read_table, stream_pattern, table_path
from perfscope.streaming import dictionary as stream_dict
from perfscope.streaming import ingest as stream_ingest
from perfscope.streaming import rollups as stream_rollups
from perfscope.streaming import service

# Standard dashboard view used by the job defaults.
SERIES_START = "2026-04-30 21:00:00"
SERIES_END = "2026-05-01 03:00:00"
TOP_START = "2026-05-01 09:00:00"
TOP_END = "2026-05-01 12:00:00"


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "requests")


# Slow-script table -----------------------------------------------------------

def top_slow_scripts(spark: SparkSession, tables_dir: str, start: str = TOP_START,
                     end: str = TOP_END, n: int = 10) -> DataFrame:
    """The ten scripts with the highest p99 request time in the range."""
    return top.top_slow_scripts(_requests(spark, tables_dir), start, end, n=n)


def top_slow_scripts_per_server(spark: SparkSession, tables_dir: str, start: str = TOP_START,
                                end: str = TOP_END, n: int = 10) -> DataFrame:
    """The slow-script table for every server name at once."""
    return top.top_slow_scripts_per_server(_requests(spark, tables_dir), start, end, n=n)


# Rollups ---------------------------------------------------------------------

def base_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-second rollup by scheme, status, host, server and script."""
    return rollups.rollup(_requests(spark, tables_dir), rollups.exact(rollups.BASE_ROLLUP))


def platform_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-minute rollup by status and the OS, Device and Browser tags."""
    return rollups.rollup(_requests(spark, tables_dir), rollups.PLATFORM_ROLLUP)


def tag_rollup(spark: SparkSession, tables_dir: str, tags: dict | None = None,
               grain: int = 3600, hashed: bool = False) -> DataFrame:
    """General tag rollup; by default Country and Lang by hour."""
    spec = rollups.tag_rollup_spec(tags or {"country": "Country", "lang": "Lang"}, grain, hashed)
    return rollups.rollup(_requests(spark, tables_dir), spec)


# Reports ---------------------------------------------------------------------

def report_by_script(spark, tables_dir):
    """All-time report per script."""
    return reports.report_by_script(_requests(spark, tables_dir))


def report_by_server(spark, tables_dir):
    """All-time report per server."""
    return reports.report_by_server(_requests(spark, tables_dir))


def report_by_hostname(spark, tables_dir):
    """All-time report per host."""
    return reports.report_by_hostname(_requests(spark, tables_dir))


def report_by_server_script(spark, tables_dir):
    """All-time report per server and script."""
    return reports.report_by_server_script(_requests(spark, tables_dir))


def report_by_hostname_script(spark, tables_dir):
    """All-time report per host and script."""
    return reports.report_by_hostname_script(_requests(spark, tables_dir))


def report_by_hostname_server(spark, tables_dir):
    """All-time report per host and server."""
    return reports.report_by_hostname_server(_requests(spark, tables_dir))


def report_by_hostname_server_script(spark, tables_dir):
    """All-time report per host, server and script."""
    return reports.report_by_hostname_server_script(_requests(spark, tables_dir))


def report_all_dimension_subsets(spark, tables_dir):
    """All seven host/server/script reports in one pass."""
    return reports.report_all_dimension_subsets(_requests(spark, tables_dir))


def report_by_os(spark, tables_dir):
    """All-time platform report per OS tag."""
    return reports.report_by_os(_requests(spark, tables_dir))


def report_by_device(spark, tables_dir):
    """All-time platform report per Device tag."""
    return reports.report_by_device(_requests(spark, tables_dir))


def report_by_browser(spark, tables_dir):
    """All-time platform report per Browser tag."""
    return reports.report_by_browser(_requests(spark, tables_dir))


def report_by_device_browser(spark, tables_dir):
    """All-time platform report per Device and Browser tags."""
    return reports.report_by_device_browser(_requests(spark, tables_dir))


def full_measure_report(spark, tables_dir):
    """Per script: total, maximum and p90/p95/p99 of all six measures."""
    return reports.full_measure_report(_requests(spark, tables_dir))


def error_counts_by_script(spark, tables_dir):
    """Per script: requests, errors above 400 and their share."""
    return reports.error_counts_by_script(_requests(spark, tables_dir))


def latency_percentiles_hourly(spark, tables_dir):
    """Hourly request count and request-time p90, p95, p99."""
    return reports.latency_percentiles_hourly(_requests(spark, tables_dir))


# Time series -----------------------------------------------------------------

def series_rps(spark, tables_dir, start=SERIES_START, end=SERIES_END, interval=60,
               filters=None):
    """Requests per second; by default for the https scheme only."""
    f = {"schema": "https"} if filters is None else filters
    return series.series_rps(_requests(spark, tables_dir), start, end, interval, f)


def series_request_time(spark, tables_dir, start=SERIES_START, end=SERIES_END, interval=60,
                        filters=None):
    """Latency series; by default for the API server only."""
    f = {"server_name": "api.kestrel-demo.test"} if filters is None else filters
    return series.series_request_time(_requests(spark, tables_dir), start, end, interval, f)


def series_cpu(spark, tables_dir, start=SERIES_START, end=SERIES_END, interval=62, filters=None):
    """User CPU series (62 s falls back to 5 s buckets)."""
    return series.series_cpu(_requests(spark, tables_dir), start, end, interval, filters)


def series_memory(spark, tables_dir, start=SERIES_START, end=SERIES_END, interval=3600,
                  filters=None):
    """Memory footprint series, hourly."""
    return series.series_memory(_requests(spark, tables_dir), start, end, interval, filters)


def series_errors(spark, tables_dir, start=SERIES_START, end=SERIES_END, interval=60,
                  filters=None):
    """Error counts per status above 400."""
    return series.series_errors(_requests(spark, tables_dir), start, end, interval, filters)


def series_traffic(spark, tables_dir, start=SERIES_START, end=SERIES_END, interval=20,
                   filters=None):
    """Response bytes per second."""
    return series.series_traffic(_requests(spark, tables_dir), start, end, interval, filters)


def series_summary(spark, tables_dir):
    """Average, maximum and latest value of the requests-per-second series."""
    return series.series_summary(series_rps(spark, tables_dir), "rps")


def series_zero_fill(spark, tables_dir, start=SERIES_START, end=SERIES_END, interval=60):
    """Dense requests-per-second series with zeros for empty buckets."""
    rps = series_rps(spark, tables_dir, start, end, interval)
    return series.series_zero_fill(rps, start, end, interval, "rps")


# Dictionary -------------------------------------------------------------------

def _table(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def build_dictionary(spark, tables_dir):
    """Every string of the wire records by source column, with its id."""
    return dictionary.build_dictionary(_table(spark, tables_dir, "wire_records"))


def new_dictionary_entries(spark, tables_dir):
    """Entries of the wire records not yet stored in dictionary_entries."""
    batch = dictionary.build_dictionary(_table(spark, tables_dir, "wire_records"))
    return dictionary.new_dictionary_entries(batch, _table(spark, tables_dir, "dictionary_entries"))


def dedupe_dictionary(spark, tables_dir):
    """One stored dictionary row per column and id."""
    return dictionary.dedupe_dictionary(_table(spark, tables_dir, "dictionary_entries"))


def lookup_names(spark, tables_dir):
    """Each script name of the requests resolved through the dictionary."""
    return dictionary.script_names(_requests(spark, tables_dir),
                                   _table(spark, tables_dir, "dictionary_entries"))


def list_schemas(spark, tables_dir):
    """URL schemes for the scheme filter, without ''."""
    return dictionary.list_schemas(_table(spark, tables_dir, "dictionary_entries"))


def list_server_names(spark, tables_dir):
    """Server names for the server filter."""
    return dictionary.list_server_names(_table(spark, tables_dir, "dictionary_entries"))


def list_hostnames(spark, tables_dir):
    """Host names for the host filter."""
    return dictionary.list_hostnames(_table(spark, tables_dir, "dictionary_entries"))


def dictionary_row_counts(spark, tables_dir):
    """Stored dictionary rows per source column."""
    return dictionary.dictionary_row_counts(_table(spark, tables_dir, "dictionary_entries"))


def encode_dimensions(spark, tables_dir):
    """Requests with host, server and script replaced by ids."""
    return dictionary.encode_dimensions(_requests(spark, tables_dir))


# Tags and timers ------------------------------------------------------------------

def promote_tags(spark, tables_dir):
    """Requests with the OS, Device and Browser tags as columns."""
    return tags.promote_tags(_requests(spark, tables_dir))


def tag_name_counts(spark, tables_dir):
    """Tag names with rows, occurrences and distinct values."""
    return tags.tag_name_counts(_requests(spark, tables_dir))


def explode_timers(spark, tables_dir):
    """One row per timer with its request's dimensions."""
    return timers.explode_timers(_requests(spark, tables_dir))


def timer_report(spark, tables_dir):
    """Timer totals by timer group tag."""
    return timers.timer_report(_requests(spark, tables_dir))


# Rollup parts ---------------------------------------------------------------------

def rollup_totals(spark, tables_dir):
    """Row count and measure totals by server and hour."""
    return rollups.rollup_totals(_requests(spark, tables_dir), ("server_name",), 3600)


def rollup_max(spark, tables_dir):
    """Measure maxima by server and hour."""
    return rollups.rollup_max(_requests(spark, tables_dir), ("server_name",), 3600)


def rollup_quantiles_sketch(spark, tables_dir):
    """Per script and measure, p90/p95/p99 read from mergeable sketches."""
    state = rollups.rollup_quantiles(_requests(spark, tables_dir), ("script_name",))
    return rollups.unpivot_quantiles(state, ("script_name",))


def compact_rollup(spark, tables_dir, grain: int = 3600):
    """The 5-second rollup merged into hourly buckets."""
    spec = rollups.exact(rollups.BASE_ROLLUP)
    stored = rollups.value_state(_requests(spark, tables_dir), spec)
    return rollups.finalize(rollups.merge_values(stored, spec, grain), spec)


# Wire records and packets ------------------------------------------------------------

def read_packets(spark, tables_dir):
    """Captured packets read with the declared schema."""
    return packets.read_packets(spark, table_path(tables_dir, "packets"))


def decode_packets(spark, tables_dir):
    """Wire records of the packets that decode."""
    return packets.decode_packets(read_packets(spark, tables_dir))


def packet_rejects(spark, tables_dir):
    """Rejected packets by reason."""
    return packets.packet_rejects(packets.decode_with_errors(read_packets(spark, tables_dir)))


def normalize_requests(spark, tables_dir):
    """Request rows of the wire records that pass the checks."""
    return normalize.normalize_requests(_table(spark, tables_dir, "wire_records"))


def resolve_tags(spark, tables_dir):
    """Resolved, sorted request tags of the accepted wire records."""
    wire = normalize.accepted(_table(spark, tables_dir, "wire_records"))
    return wire.select("hostname", "script_name", "received_at", normalize.resolve_tags().alias("tags"))


def split_timer_tags(spark, tables_dir):
    """Timers with aligned metrics and per-timer sorted tags."""
    wire = normalize.accepted(_table(spark, tables_dir, "wire_records"))
    return wire.select("hostname", "script_name", "received_at",
                       normalize.split_timer_tags().alias("timers"))


def wire_rejects(spark, tables_dir):
    """Wire records that cannot be normalized, by reason."""
    return normalize.wire_rejects(_table(spark, tables_dir, "wire_records"))


# Stored tables -------------------------------------------------------------------------

def ingest_packets_batch(spark, tables_dir, store_root: str | None = None):
    """Batch ingest of the captured packets into a store; returns stored requests.
    Another run over the same files stores nothing."""
    root = store_root or new_work_dir(spark, "ingest")
    pk = read_packets(spark, tables_dir)
    same_files = store.files_batch_id(spark, table_path(tables_dir, "packets"))
    info = ingest.ingest_batch(pk, _table(spark, tables_dir, "dictionary_entries"), root, same_files)
    return ingest.read_stored_requests(spark, root, info["batch_id"])


def store_requests(spark, tables_dir, store_root: str | None = None):
    """Requests appended to a month-partitioned store, read back with ``month``."""
    root = store_root or new_work_dir(spark, "requests")
    req = _requests(spark, tables_dir)
    ingest.write_requests(req, root, store.new_batch_id(), clustered=True)
    stored = store.read_appended(spark, root, STORED_REQUESTS)
    return stored.select(*REQUEST_COLUMNS, F.col("month").cast("int"))


def store_dictionary(spark, tables_dir, store_root: str | None = None):
    """Dictionary entries appended by source column, read back."""
    root = store_root or new_work_dir(spark, "dictionary")
    d = _table(spark, tables_dir, "dictionary_entries")
    ingest.write_dictionary(d, root, store.new_batch_id())
    return store.read_appended(spark, root, DICTIONARY).select("id", "value", "column_name")


def materialize_base_rollup(spark, tables_dir, store_root: str | None = None):
    """Store the base rollup as sketch state by month; read it back merged."""
    root = store_root or new_work_dir(spark, "base_rollup")
    materialize.materialize_rollup(_requests(spark, tables_dir), root)
    return materialize.read_rollup(spark, root)


def scan_rollup_range(spark, tables_dir, start: str = "2026-04-30 22:00:00",
                      end: str = "2026-05-01 02:00:00", store_root: str | None = None):
    """One time range of the stored base rollup, reading only its months."""
    root = store_root or new_work_dir(spark, "base_rollup")
    materialize.materialize_rollup(_requests(spark, tables_dir), root)
    return materialize.read_rollup(spark, root, start=start, end=end)


# Reports and series from stored rollups -------------------------------------------------

def reports_from_rollup(spark, tables_dir, store_root: str | None = None):
    """Store the base rollup keyed on ids; read the seven reports from it."""
    root = store_root or new_work_dir(spark, "rollup_by_id")
    materialize.materialize_by_id(_requests(spark, tables_dir), root)
    return reports.reports_by_id(materialize.scan_by_id(spark, root), _table(spark, tables_dir, "dictionary_entries"))


def platform_reports_from_rollup(spark, tables_dir, store_root: str | None = None):
    """Store the 1-minute platform rollup; read the four platform reports from it."""
    root = store_root or new_work_dir(spark, "platform_rollup")
    materialize.materialize_rollup(_requests(spark, tables_dir), root, rollups.PLATFORM_ROLLUP)
    return reports.all_platform_reports(materialize.scan_rollup(spark, root, rollups.PLATFORM_ROLLUP), from_state=True)


def _stored_range(spark, tables_dir, start, end, store_root):
    root = store_root or new_work_dir(spark, "base_rollup")
    materialize.materialize_rollup(_requests(spark, tables_dir), root)
    return materialize.scan_rollup(spark, root, start=start, end=end)


def series_from_rollup(spark, tables_dir, start=SERIES_START, end=SERIES_END, interval=60,
                       store_root: str | None = None):
    """The six dashboard series read from the stored base rollup."""
    stored = _stored_range(spark, tables_dir, start, end, store_root)
    return series.all_series(stored, start, end, interval, from_state=True)


def top_slow_scripts_from_rollup(spark, tables_dir, start=TOP_START, end=TOP_END, n: int = 10,
                                 store_root: str | None = None):
    """The slow-script table read from the stored base rollup."""
    stored = _stored_range(spark, tables_dir, start, end, store_root)
    return top.top_slow_scripts(stored, start, end, n=n, from_state=True)


def backend_latency_hourly(spark, tables_dir, store_root: str | None = None):
    """Store the 1-minute rollup of timed sections; read from it how fast each
    backend answered, hour by hour."""
    root = store_root or new_work_dir(spark, "timer_rollup")
    state = timers.timer_state(_requests(spark, tables_dir))
    store.write_months(state.withColumn("month", month_key("timestamp")), root, sort_within=("timestamp",))
    return timers.backend_latency(store.read_months(spark, root, state.schema))


# Investigation -----------------------------------------------------------------------

def compare_script_days(spark, tables_dir, before: str = "2026-04-30", after: str = "2026-05-01"):
    """Each script's requests, errors and latency on two days."""
    return investigate.compare_days(_requests(spark, tables_dir), before, after)


def script_time_breakdown(spark, tables_dir):
    """Timed sections per script and timer group, with their share of its time."""
    return timers.time_by_script(_requests(spark, tables_dir))


def explain_slow_requests(spark, tables_dir):
    """What slow requests have in common."""
    return investigate.explain_slow(_requests(spark, tables_dir))


def busy_workers_hourly(spark, tables_dir):
    """Workers that each host kept busy, hour by hour."""
    return investigate.busy_workers(_requests(spark, tables_dir))


def find_lost_writes(spark, tables_dir):
    """Periods in which counted requests were never stored."""
    return monitoring.lost_writes(_table(spark, tables_dir, "metric_samples"))


# Monitoring --------------------------------------------------------------------------

def counter_irate(spark, tables_dir):
    """Instant rate of the processed-requests counter."""
    return monitoring.counter_irate(_table(spark, tables_dir, "metric_samples"))


def counter_rate(spark, tables_dir):
    """30-second mean rate of the processed-requests counter."""
    return monitoring.counter_rate(_table(spark, tables_dir, "metric_samples"))


def gauge_sum_by(spark, tables_dir):
    """Stored rows per table summed over instances per 15-second step."""
    return monitoring.gauge_sum_by(_table(spark, tables_dir, "metric_samples"))


def table_row_counts(spark, tables_dir):
    """Stored rows of the request, packet, wire-record and sample tables."""
    names = ("requests", "packets", "wire_records", "metric_samples")
    return monitoring.table_row_counts({n: _table(spark, tables_dir, n) for n in names})


# Dashboard --------------------------------------------------------------------------------

def dashboard_refresh(spark, tables_dir, end: str | None = None, hours: int = 3):
    """All panels of one dashboard refresh over the last three hours of data."""
    req = _requests(spark, tables_dir)
    if end is None:
        end = req.agg(F.max("timestamp")).first()[0]
    return dashboard.refresh(req, _table(spark, tables_dir, "dictionary_entries"), end, hours)


# Streams -------------------------------------------------------------------------------------

def _run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_packets(spark, tables_dir, store_root: str | None = None):
    """Streaming ingest of the packets; returns the stored requests."""
    root = store_root or new_work_dir(spark, "stream_ingest")
    stream = packets.read_packets(spark, stream_pattern(tables_dir, "packets"), streaming=True)
    q = stream_ingest.start_ingest(stream, _table(spark, tables_dir, "dictionary_entries"), root,
                                   f"{root}/_checkpoint", {"availableNow": True})
    _run_available(q)
    return ingest.read_stored_requests(spark, root)


def stream_ingest_counts(spark, tables_dir, store_root: str | None = None):
    """Requests stored per micro-batch of the streaming ingest."""
    root = store_root or new_work_dir(spark, "stream_ingest")
    stream_ingest_packets(spark, tables_dir, root)
    return stream_ingest.read_ingest_counts(spark, root)


def stream_packets_to_reports(spark, tables_dir, store_root: str | None = None):
    """The whole service over the captured packets; returns the report by script
    from the stored rollup and dictionary."""
    root = store_root or new_work_dir(spark, "service")
    known = _table(spark, tables_dir, "dictionary_entries")
    stream = packets.read_packets(spark, stream_pattern(tables_dir, "packets"), streaming=True)
    _run_available(service.start_service(stream, known, root, f"{root}/_checkpoint", {"availableNow": True}))
    names = known.select("column_name", "value", "id").unionByName(ingest.read_stored_dictionary(spark, root))
    return reports.script_report_by_id(service.read_rollup(spark, root), names)


def _stream_rollup(spark, tables_dir, spec, name, store_root):
    root = store_root or new_work_dir(spark, name)
    req = read_stream_table(spark, tables_dir, "requests")
    q = stream_rollups.start_rollup(req, spec, f"{root}/state", f"{root}/_checkpoint",
                                    {"availableNow": True})
    _run_available(q)
    return stream_rollups.read_rollup(spark, f"{root}/state", spec)


def stream_base_rollup(spark, tables_dir, store_root: str | None = None):
    """The 5-second base rollup kept by a stream, read back merged."""
    return _stream_rollup(spark, tables_dir, rollups.BASE_ROLLUP, "stream_base_rollup", store_root)


def stream_tag_rollup(spark, tables_dir, store_root: str | None = None):
    """The 1-minute platform rollup kept by a stream, read back merged."""
    return _stream_rollup(spark, tables_dir, rollups.PLATFORM_ROLLUP, "stream_tag_rollup", store_root)


def stream_dictionary(spark, tables_dir, store_root: str | None = None):
    """Dictionary entries emitted by a stream over the wire records."""
    root = store_root or new_work_dir(spark, "stream_dictionary")
    wire = read_stream_table(spark, tables_dir, "wire_records")
    q = stream_dict.start_dictionary(wire, _table(spark, tables_dir, "dictionary_entries"),
                                     f"{root}/entries", f"{root}/_checkpoint", {"availableNow": True})
    _run_available(q)
    return stream_dict.read_emitted(spark, f"{root}/entries")
