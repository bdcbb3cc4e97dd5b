"""Ready-to-run jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder that holds the tables as
``<name>.parquet`` (``source_rows``, ``address_dim``, ``code_rejects``,
``lookup_responses``, ``geo_results``, ``request_log``, ``source_catalog``) and
returns a DataFrame.  Keyword arguments carry the parameters of a typical run.

Jobs that write never touch the given tables: appends go to a fresh folder
under ``spark.checkpoint.dir`` and the given ``address_dim`` / ``code_rejects``
files are read together with it as the starting snapshot.  Their returned
frames are read back from what was written.
"""

from __future__ import annotations

import logging
import time
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cepdim.functions import address as address_fns
from cepdim.functions.stamps import ingestion_stamps
from cepdim.operators import audit, batches, discovery, filters, lookups, merge, seen_codes, suggestions
from cepdim.plans import budget, discover, enrich, load, misread, parallel, recover, requests, resolve, update
from cepdim.schemas import REQUEST_LOG
from cepdim.session import new_work_dir
from cepdim.sources import codes as source_codes
from cepdim.sources import messages
from cepdim.sources.tables import TableSet
from cepdim.sources.targets import Target, read_seen_keys as seen_key_flags

log = logging.getLogger(__name__)

# Run timestamp of the jobs when none is given, so that reruns stamp rows identically.
RUN_TS = "2027-01-01T03:00:00Z"
# Codes per scheduled run and per code-list message.
ROUND_SIZE = 2000
BATCH_SIZE = 100
# Eight digits make at most this many batches of BATCH_SIZE codes.
MOST_BATCHES = 10**6


def _targets(spark: SparkSession, t: TableSet, name: str) -> tuple[Target, Target, str]:
    work = new_work_dir(spark, name)
    addresses = Target.addresses(f"{work}/address_dim", t.path("address_dim"))
    rejects = Target.rejects(f"{work}/code_rejects", t.path("code_rejects"))
    return addresses, rejects, work


def _owner(t: TableSet) -> DataFrame:
    return discover.code_owner(t.source_rows, t.source_catalog, t.address_dim, t.code_rejects)


def _pending(t: TableSet, column: str = "postal_code") -> DataFrame:
    return discover.pending_codes(t.source_rows, t.address_dim, t.code_rejects, column)


def _resolved(t: TableSet, run_ts: datetime | str) -> DataFrame:
    return resolve.resolve_codes(_owner(t), t.lookup_responses, t.geo_results, run_ts)


# ---------------------------------------------------------------- codes


def read_codes(spark: SparkSession, root: str, column: str = "postal_code_num") -> DataFrame:
    """``row_id, table_origin, raw_code`` of one code column of ``source_rows``."""
    return source_codes.read_codes(TableSet(spark, root).source_rows, column)


def normalize_code(spark: SparkSession, root: str, column: str = "postal_code") -> DataFrame:
    """Every source row with its raw code and the normalised 8-digit code."""
    raw = source_codes.read_codes(TableSet(spark, root).source_rows, column)
    return filters.normalize_codes(raw).select("row_id", "raw_code", "zipcode")


def drop_placeholder_codes(spark: SparkSession, root: str, column: str = "postal_code") -> DataFrame:
    """Normalised source rows whose code is real (not null, not starting with five zeros)."""
    return filters.drop_placeholder_codes(normalize_code(spark, root, column))


def drop_sentinel_codes(spark: SparkSession, root: str, column: str = "postal_code") -> DataFrame:
    """Raw source rows that are neither null nor a sentinel text."""
    raw = source_codes.read_codes(TableSet(spark, root).source_rows, column)
    return filters.drop_sentinel_codes(raw).select("row_id", "raw_code")


def distinct_codes(spark: SparkSession, root: str, column: str = "postal_code") -> DataFrame:
    """Distinct kept codes of the whole source table with their row counts."""
    raw = source_codes.read_codes(TableSet(spark, root).source_rows, column)
    return filters.drop_null_code(discovery.distinct_codes(filters.kept_or_null(raw)))


def tag_origin(
    spark: SparkSession, root: str, project: str = "varejo-prd", dataset: str = "crm", table: str = "leads"
) -> DataFrame:
    """Distinct kept codes of one source table, tagged with its qualified name."""
    rows = TableSet(spark, root).source_rows.where(F.col("table_origin") == f"{project}.{dataset}.{table}")
    codes = filters.kept_or_null(source_codes.read_codes(rows, "postal_code")).select("zipcode").distinct()
    return source_codes.tag_origin(filters.drop_null_code(codes), project, dataset, table)


# ---------------------------------------------------------------- discovery


def read_seen_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every stored key of the two targets, flagged by the table(s) holding it."""
    t = TableSet(spark, root)
    return seen_key_flags(t.address_dim, t.code_rejects)


def exclude_known(spark: SparkSession, root: str) -> DataFrame:
    """Distinct kept codes that are not address keys."""
    t = TableSet(spark, root)
    codes = filters.kept_or_null(source_codes.read_codes(t.source_rows, "postal_code")).select("zipcode")
    return filters.drop_null_code(seen_codes.drop_seen(codes, t.address_dim).distinct())


def exclude_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Distinct kept codes that are not reject keys."""
    t = TableSet(spark, root)
    codes = filters.kept_or_null(source_codes.read_codes(t.source_rows, "postal_code")).select("zipcode")
    return filters.drop_null_code(seen_codes.drop_seen(codes, t.code_rejects).distinct())


def pending_codes(spark: SparkSession, root: str, column: str = "postal_code") -> DataFrame:
    """Distinct normalised codes of the source column that neither target holds."""
    return _pending(TableSet(spark, root), column)


def first_codes(spark: SparkSession, root: str, n: int = ROUND_SIZE) -> DataFrame:
    """The ``n`` smallest pending codes, taken after the exclusions."""
    t = TableSet(spark, root)
    return discover.pending_codes(t.source_rows, t.address_dim, t.code_rejects, limit=n)


def pending_codes_limit_first(spark: SparkSession, root: str, n: int = ROUND_SIZE) -> DataFrame:
    """The older discovery: the ``n`` smallest kept codes first, then the exclusions."""
    t = TableSet(spark, root)
    return discover.pending_codes(t.source_rows, t.address_dim, t.code_rejects, limit=n, limit_first=True)


def code_owner(spark: SparkSession, root: str) -> DataFrame:
    """The pending set over all active catalog sources, each code owned by its earliest source."""
    return _owner(TableSet(spark, root))


def pending_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Pending codes of each active catalog source, as each daily run sees them."""
    t = TableSet(spark, root)
    return discover.pending_by_source(t.source_rows, t.source_catalog, t.address_dim, t.code_rejects)


def pending_codes_by_first_day(spark: SparkSession, root: str) -> DataFrame:
    """Pending codes of each active source by the day a source row first carried them."""
    t = TableSet(spark, root)
    return discover.pending_codes_by_first_day(t.source_rows, t.source_catalog, t.address_dim, t.code_rejects)


def enrich_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every source row with the address of its code, or the reason why it has none."""
    t = TableSet(spark, root)
    return enrich.enrich_source_rows(t.source_rows, t.source_catalog, t.address_dim, t.code_rejects)


def misread_codes(spark: SparkSession, root: str) -> DataFrame:
    """Source rows whose value the loader drops, garbles or takes for a code although it is none."""
    t = TableSet(spark, root)
    return misread.misread_codes(t.source_rows, t.source_catalog)


def source_code_profile(spark: SparkSession, root: str, column: str = "postal_code") -> DataFrame:
    """Per source table: rows, nulls, dropped, truncated, distinct and pending codes."""
    t = TableSet(spark, root)
    return discover.source_code_profile(t.source_rows, t.address_dim, t.code_rejects, column)


def source_code_profile_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Per source table and code column named by the catalog: the code profile of that column."""
    t = TableSet(spark, root)
    # The catalog names a handful of columns, bounded by the width of the source schema.
    rows = t.source_catalog.select("code_column").where(F.col("code_column").isNotNull()).distinct().collect()
    columns = sorted(r["code_column"] for r in rows)
    return discover.source_code_profile_by_column(t.source_rows, t.address_dim, t.code_rejects, columns)


def source_coverage(spark: SparkSession, root: str, column: str = "postal_code") -> DataFrame:
    """Per source table: kept rows split into known, rejected and pending."""
    t = TableSet(spark, root)
    return discover.source_coverage(t.source_rows, t.address_dim, t.code_rejects, column)


def pending_count_estimate(spark: SparkSession, root: str, column: str = "postal_code") -> DataFrame:
    """The number of pending codes and of rows of every source, to size lookup budgets."""
    t = TableSet(spark, root)
    return discover.pending_count_estimate(t.source_rows, t.address_dim, t.code_rejects, column)


def stamp_ingestion(spark: SparkSession, root: str, run_ts: datetime | str = "2026-12-31T23:30:00.5-05:00") -> DataFrame:
    """Pending codes with the UTC load date and time of day of one run timestamp."""
    day, hour = ingestion_stamps(run_ts)
    return _pending(TableSet(spark, root)).select("zipcode", day, hour)


# ---------------------------------------------------------------- batches


def assign_batches(spark: SparkSession, root: str, size: int = BATCH_SIZE, drop_partial: bool = False) -> DataFrame:
    """The pending set cut into numbered batches of ``size`` per origin."""
    return batches.assign_batches(_owner(TableSet(spark, root)), size, drop_partial)


def pack_batches(spark: SparkSession, root: str, size: int = BATCH_SIZE) -> DataFrame:
    """One code-list message per batch of the pending set."""
    return batches.pack_batches(batches.assign_batches(_owner(TableSet(spark, root)), size))


def dispatch_table_request(
    spark: SparkSession,
    root: str,
    campo_cep: str = "postal_code",
    projeto: str = "varejo-prd",
    dataset: str = "cadastro",
    nome_tabela: str = "clientes",
    size: int = BATCH_SIZE,
    out_dir: str | None = None,
) -> DataFrame:
    """Handle one table request: pending codes of the named table as code-list messages.

    The four request fields are validated, and the messages are written to ``out_dir`` (a fresh folder by
    default) as a request log, which the loaders and the stream can read.  Their ids start with the
    time of the call in milliseconds.  Returns the batches.
    """
    fields = {"campo_cep": campo_cep, "projeto": projeto, "dataset": dataset, "nome_tabela": nome_tabela}
    for name, value in fields.items():
        if not isinstance(value, str) or not value.strip():
            raise ValueError(f"table request field {name!r} must be a non-empty string, got {value!r}")
        if "." in value or "`" in value:
            raise ValueError(f"table request field {name!r} may not contain '.' or '`': {value!r}")
    t = TableSet(spark, root)
    origin = f"{projeto}.{dataset}.{nome_tabela}"
    rows = t.source_rows.where(F.col("table_origin") == origin)
    pending = discover.pending_codes(rows, t.address_dim, t.code_rejects, campo_cep)
    packed = batches.pack_batches(batches.assign_batches(pending.withColumn("table_origin", F.lit(origin)), size))
    work = new_work_dir(spark, "dispatch")
    packed = load.stage(packed, f"{work}/batches")
    sent_ms = int(time.time() * 1000)
    sent_at = F.timestamp_millis(F.lit(sent_ms))
    sent = packed.select(
        (F.lit(sent_ms) * MOST_BATCHES + F.col("batch_id")).alias("msg_id"),
        sent_at.alias("sent_at"),
        sent_at.alias("received_at"),
        F.lit(messages.JSON_CONTENT_TYPE).alias("content_type"),
        F.col("message").alias("body"),
    )
    load.stage(sent, out_dir or f"{work}/messages")
    return packed


# ---------------------------------------------------------------- lookups


def best_responses(spark: SparkSession, root: str) -> DataFrame:
    """One directory response per requested code."""
    return lookups.best_responses(TableSet(spark, root).lookup_responses)


def best_geocodes(spark: SparkSession, root: str) -> DataFrame:
    """One geocoder result per exact search text, with ``matched``."""
    return lookups.best_geocodes(TableSet(spark, root).geo_results)


def parse_address(spark: SparkSession, root: str) -> DataFrame:
    """The eight address fields of every recorded directory response."""
    parsed = parse_address_rows(TableSet(spark, root).lookup_responses)
    return parsed.select(
        "request_code", "fetched_at", "is_object", "cep", "logradouro", "complemento", "bairro",
        "city_name", "state_code", "latitude", "longitude",
    )


def parse_address_rows(responses: DataFrame) -> DataFrame:
    """``request_code, fetched_at, body`` of the responses with the parsed address fields."""
    return address_fns.parse_address(responses.select("request_code", "fetched_at", "body"))


def null_markers(spark: SparkSession, root: str) -> DataFrame:
    """Address text fields of every object response, with the text ``None`` turned into null."""
    parsed = parse_address_rows(TableSet(spark, root).lookup_responses).where(F.col("is_object"))
    return parsed.select(
        "request_code",
        "fetched_at",
        address_fns.null_marker(F.col("logradouro")).alias("street"),
        address_fns.null_marker(F.col("complemento")).alias("street_range"),
        address_fns.null_marker(F.col("bairro")).alias("district"),
        address_fns.null_marker(F.col("city_name")).alias("city"),
        address_fns.null_marker(F.col("state_code")).alias("state"),
    )


def to_coordinate(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate text of every object response converted to ``decimal(38,9)``."""
    parsed = parse_address_rows(TableSet(spark, root).lookup_responses).where(F.col("is_object"))
    return parsed.select(
        "request_code",
        "fetched_at",
        F.col("latitude").alias("latitude_text"),
        F.col("longitude").alias("longitude_text"),
        address_fns.to_coordinate(F.col("latitude")).alias("latitude"),
        address_fns.to_coordinate(F.col("longitude")).alias("longitude"),
    )


def geocode_query(spark: SparkSession, root: str) -> DataFrame:
    """The geocoder search text of every requested code whose best response is a hit."""
    return lookups.search_texts(lookups.best_responses(TableSet(spark, root).lookup_responses))


def geocode_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Directory hits that find a geocoder row only after case folding or collapsing spaces."""
    t = TableSet(spark, root)
    hits = lookups.search_texts(lookups.best_responses(t.lookup_responses))
    return lookups.geocode_text_variants(hits, t.geo_results)


def classify_lookups(spark: SparkSession, root: str) -> DataFrame:
    """One status per requested code: found, not_found, retry or malformed."""
    t = TableSet(spark, root)
    return lookups.classified_responses(t.lookup_responses, t.geo_results).select("request_code", "status")


def choose_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates and their source for every requested code with status found."""
    t = TableSet(spark, root)
    chosen = lookups.choose_coordinates(lookups.classified_responses(t.lookup_responses, t.geo_results))
    return chosen.where(F.col("status") == "found").select("request_code", "latitude", "longitude", "openstreetmap_flag")


def lookup_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Each pending code with at most one directory response."""
    t = TableSet(spark, root)
    return lookups.lookup_addresses(_pending(t), t.lookup_responses)


def lookup_geocodes(spark: SparkSession, root: str) -> DataFrame:
    """Each pending directory hit with its search text and at most one geocoder result."""
    t = TableSet(spark, root)
    hits = resolve.pending_hits(_pending(t), t.lookup_responses)
    geo = lookups.best_geocodes(lookups.geocodes_of(hits, t.geo_results))
    return hits.select(F.col("request_code").alias("zipcode"), "geo_query").join(
        geo.select("geo_query", "geo_lat", "geo_lon", "geo_failed"), "geo_query", "left"
    ).select("zipcode", "geo_query", "geo_lat", "geo_lon", "geo_failed")


def resolve_codes(spark: SparkSession, root: str, run_ts: datetime | str = RUN_TS) -> DataFrame:
    """Status and, for hits, the full address row of every code of the pending set."""
    return _resolved(TableSet(spark, root), run_ts)


def directory_requests(spark: SparkSession, root: str) -> DataFrame:
    """Pending codes the directory must be asked (again), with the reason."""
    t = TableSet(spark, root)
    return resolve.directory_requests(_owner(t), t.lookup_responses)


def plan_lookups(spark: SparkSession, root: str) -> DataFrame:
    """The codes the directory must be asked, in the order of the source rows that each would serve."""
    t = TableSet(spark, root)
    return budget.plan_lookups(t.source_rows, t.source_catalog, t.address_dim, t.code_rejects, t.lookup_responses)


def geocode_requests(spark: SparkSession, root: str) -> DataFrame:
    """Search texts the geocoder must be asked (again) for pending hits."""
    t = TableSet(spark, root)
    return resolve.geocode_requests(_owner(t), t.lookup_responses, t.geo_results)


def code_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Directory hits that return another code than the one requested."""
    t = TableSet(spark, root)
    return resolve.code_mismatches(t.lookup_responses, t.address_dim)


def rejects_now_found(spark: SparkSession, root: str) -> DataFrame:
    """Rejected codes that the directory now resolves."""
    t = TableSet(spark, root)
    return resolve.rejects_now_found(t.code_rejects, t.lookup_responses, t.geo_results)


def geocode_distance(spark: SparkSession, root: str) -> DataFrame:
    """How far the geocoder's place lies from the directory's, for every found code with both."""
    t = TableSet(spark, root)
    return lookups.geocode_distance(t.lookup_responses, t.geo_results)


# ---------------------------------------------------------------- run reports


def run_summary(spark: SparkSession, root: str, run_ts: datetime | str = RUN_TS) -> DataFrame:
    """Codes of one resolve run by status, with the measured elapsed and mean time per code."""
    started = time.time()
    resolved = _resolved(TableSet(spark, root), run_ts)
    _, counts = load.stage_counted(resolved, new_work_dir(spark, "resolve") + "/outcomes")
    return load.timed_summary(counts, started, time.time())


def outcome_counts(spark: SparkSession, root: str, run_ts: datetime | str = RUN_TS) -> DataFrame:
    """Codes of a refresh per source table and status."""
    return load.outcome_counts(_resolved(TableSet(spark, root), run_ts))


def still_pending(spark: SparkSession, root: str, run_ts: datetime | str = RUN_TS) -> DataFrame:
    """Codes a refresh leaves in neither target, with the reason."""
    return load.still_pending(_resolved(TableSet(spark, root), run_ts))


# ---------------------------------------------------------------- loads


def merge_addresses(spark: SparkSession, root: str, run_ts: datetime | str = RUN_TS) -> DataFrame:
    """Insert the found rows of a resolve run into the dimension; returns the inserted rows."""
    t = TableSet(spark, root)
    addresses, rejects, work = _targets(spark, t, "merge-addresses")
    outcomes = load.stage(_resolved(t, run_ts), f"{work}/outcomes")
    rows = load.stage(
        merge.new_addresses(outcomes.where(F.col("status") == "found"), addresses.keys(spark)),
        f"{work}/new_addresses",
    ).drop("request_code")
    addresses.append(rows)
    return rows


def merge_rejects(spark: SparkSession, root: str, run_ts: datetime | str = RUN_TS) -> DataFrame:
    """Insert the not-found codes of a resolve run into the reject table; returns the inserted rows."""
    t = TableSet(spark, root)
    addresses, rejects, work = _targets(spark, t, "merge-rejects")
    outcomes = load.stage(_resolved(t, run_ts), f"{work}/outcomes")
    rows = load.stage(
        merge.new_rejects(outcomes.where(F.col("status") == "not_found"), rejects.keys(spark), run_ts),
        f"{work}/new_rejects",
    )
    rejects.append(rows)
    return rows


def refresh(spark: SparkSession, root: str, run_ts: datetime | str = RUN_TS) -> DataFrame:
    """Scheduled refresh of all active sources; one row per pending code with status and ``inserted``."""
    t = TableSet(spark, root)
    addresses, rejects, work = _targets(spark, t, "refresh")
    result = load.refresh(
        spark, t.source_rows, t.source_catalog, t.lookup_responses, t.geo_results, addresses, rejects, run_ts,
        work_dir=work,
    )
    outcome_counts_ = load.outcome_counts(result.codes)
    log.info("refresh outcomes by origin and status: %s", [r.asDict() for r in outcome_counts_.collect()])
    return result.codes


def refresh_table(
    spark: SparkSession,
    root: str,
    table_origin: str = "varejo-prd.logistica.entregas",
    column: str = "delivery_code",
    run_ts: datetime | str = RUN_TS,
) -> DataFrame:
    """One scheduled run for one source table: ``zipcode, status, inserted`` per pending code."""
    t = TableSet(spark, root)
    addresses, rejects, work = _targets(spark, t, "refresh-table")
    result = load.refresh_table(
        spark, t.source_rows, table_origin, column, t.lookup_responses, t.geo_results, addresses, rejects, run_ts,
        work_dir=work,
    )
    return result.codes.select("zipcode", "status", "inserted")


def load_code_lists(spark: SparkSession, root: str, run_ts: datetime | str = RUN_TS) -> DataFrame:
    """Load every code of the usable code-list messages; one row per distinct kept code."""
    t = TableSet(spark, root)
    addresses, rejects, work = _targets(spark, t, "load-code-lists")
    result = load.load_code_lists(
        spark, t.request_log, t.lookup_responses, t.geo_results, addresses, rejects, run_ts, work_dir=work
    )
    return result.codes


def merge_parallel_loads(spark: SparkSession, root: str, day: date = date(2027, 1, 1)) -> DataFrame:
    """Load all active sources at the same time, as scheduled on ``day``, and merge what they found."""
    t = TableSet(spark, root)
    addresses, rejects, work = _targets(spark, t, "merge-parallel-loads")
    loads = parallel.load_apart(
        spark, t.source_rows, t.source_catalog, t.lookup_responses, t.geo_results, addresses, rejects, day, work
    )
    return parallel.merge_loads(spark, loads, addresses, rejects, work)


def recover_rejects(
    spark: SparkSession, root: str, run_ts: datetime | str = RUN_TS, out_dir: str | None = None
) -> DataFrame:
    """Load rejected codes that the directory now knows; the repaired reject table goes to ``out_dir``."""
    t = TableSet(spark, root)
    addresses, rejects, work = _targets(spark, t, "recover-rejects")
    return recover.recover_rejects(
        spark, t.lookup_responses, t.geo_results, addresses, rejects, out_dir or f"{work}/repaired_rejects", work, run_ts
    )


def drain_backlog(spark: SparkSession, root: str, n: int = ROUND_SIZE, run_ts: datetime | str = RUN_TS) -> DataFrame:
    """Work off the pending set in rounds of at most ``n`` codes; one row per attempted code."""
    from cepdim.plans.backlog import drain_backlog as drain

    t = TableSet(spark, root)
    addresses, rejects, work = _targets(spark, t, "drain-backlog")
    return drain(
        spark, t.source_rows, t.source_catalog, t.lookup_responses, t.geo_results, addresses, rejects,
        work_dir=work, n=n, run_ts=run_ts,
    )


# ---------------------------------------------------------------- messages


def route_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct request message classified as the entry point would."""
    routed = messages.route_requests(TableSet(spark, root).request_log)
    return routed.select("msg_id", "kind", "table_origin", "code_column", "n_codes")


def dispatch_requests(spark: SparkSession, root: str, size: int = BATCH_SIZE, out_dir: str | None = None) -> DataFrame:
    """Serve all table requests of the log: pending codes as code-list messages.

    The messages are written to ``out_dir`` (a fresh folder by default) with the columns of the
    request log, so the loaders can read them.  Requests that name an unknown column are set aside.
    """
    t = TableSet(spark, root)
    work = new_work_dir(spark, "dispatch-requests")
    sent = requests.dispatch_requests(t.request_log, t.source_rows, t.address_dim, t.code_rejects, size)
    sent = load.stage(sent, f"{work}/batches")
    load.stage(requests.unknown_columns(t.request_log), f"{work}/unknown_columns")
    messages_ = sent.withColumn("sent_at", F.col("received_at")).select(*REQUEST_LOG.names)
    load.stage(messages_, out_dir or f"{work}/messages")
    return sent


def handle_requests(spark: SparkSession, root: str, run_ts: datetime | str = RUN_TS) -> DataFrame:
    """Work off the whole request log, table requests and code lists; one row per distinct code."""
    t = TableSet(spark, root)
    addresses, rejects, work = _targets(spark, t, "handle-requests")
    return requests.handle_requests(
        spark, t.request_log, t.source_rows, t.lookup_responses, t.geo_results, addresses, rejects, run_ts, work
    ).codes


def message_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How many codes of each posted code list are known, rejected or were never handled."""
    t = TableSet(spark, root)
    return requests.message_outcomes(t.request_log, t.address_dim, t.code_rejects)


def quarantine_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages the loader cannot use, with the reason; written to a side table and read back."""
    routed = messages.quarantine_reason(messages.route_requests(TableSet(spark, root).request_log))
    held = routed.where(F.col("reason").isNotNull()).select("msg_id", "reason", "body")
    path = new_work_dir(spark, "quarantine") + "/quarantined_messages"
    return load.stage(held, path)


def explode_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of every usable code list, with its origin.

    Messages that cannot be used are written to ``quarantined_messages``, with the reason.
    """
    log_rows = TableSet(spark, root).request_log
    load.stage_unusable(log_rows, new_work_dir(spark, "explode-code-lists") + "/quarantined_messages")
    exploded = messages.explode_code_lists(log_rows)
    return exploded.select("msg_id", "pos", "raw_code", "table_origin")


# ---------------------------------------------------------------- audits and repairs


def dual_listed_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes held by both the dimension and the reject table."""
    t = TableSet(spark, root)
    return audit.dual_listed_codes(t.address_dim, t.code_rejects)


def target_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null, repeated and badly formatted keys of both targets."""
    t = TableSet(spark, root)
    return audit.target_key_audit(t.address_dim, t.code_rejects)


def address_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Keys stored on several dimension rows, with the fields that differ between the rows."""
    return audit.address_conflicts(TableSet(spark, root).address_dim)


def dedupe_address_dim(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The dimension repaired to one row per key, written to a new location and read back."""
    t = TableSet(spark, root)
    out_dir = out_dir or new_work_dir(spark, "dedupe") + "/address_dim"
    repaired = load.stage(audit.dedupe_address_dim(t.address_dim), out_dir)
    dropped = t.address_dim.count() - repaired.count()
    log.info("address_dim repaired into %s: %d rows dropped", out_dir, dropped)
    return repaired


def dedupe_code_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The reject table repaired to one row per non-null key, written to a new location and read back."""
    t = TableSet(spark, root)
    out_dir = out_dir or new_work_dir(spark, "dedupe") + "/code_rejects"
    return load.stage(audit.dedupe_code_rejects(t.code_rejects), out_dir)


def update_addresses(
    spark: SparkSession, root: str, run_ts: datetime | str = RUN_TS, out_dir: str | None = None
) -> DataFrame:
    """The dimension with the texts the directory gave since the rows were loaded, written to a new location."""
    t = TableSet(spark, root)
    updated = update.update_addresses(t.address_dim, t.lookup_responses, run_ts)
    return load.stage(updated, out_dir or new_work_dir(spark, "update") + "/address_dim")


def upgrade_coordinates(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The dimension with the coordinates the geocoder has found since, written to a new location."""
    t = TableSet(spark, root)
    upgraded = update.upgrade_coordinates(t.address_dim, t.geo_results)
    return load.stage(upgraded, out_dir or new_work_dir(spark, "upgrade") + "/address_dim")


def stray_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """How far each stored address lies from the middle of its postal area."""
    return audit.stray_coordinates(TableSet(spark, root).address_dim)


def suggest_codes(spark: SparkSession, root: str) -> DataFrame:
    """Known codes that differ from a rejected one by a single typing error."""
    t = TableSet(spark, root)
    return suggestions.suggest_codes(t.code_rejects, t.address_dim)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """The reject table summarised per source table."""
    return audit.reject_summary(TableSet(spark, root).code_rejects)


def geocode_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Geocoder coverage of the dimension per state."""
    return audit.geocode_coverage(TableSet(spark, root).address_dim)


# ---------------------------------------------------------------- streams


def pending_codes_stream(spark: SparkSession, root: str, column: str = "postal_code") -> DataFrame:
    """Discover pending codes with a stream over ``source_rows``; returns the codes written."""
    from cepdim.streaming.discover import pending_codes_stream as start

    t = TableSet(spark, root)
    work = new_work_dir(spark, "pending-stream")
    schema = t.source_rows.schema
    query = start(
        spark, t.path("source_rows"), schema, t.address_dim, t.code_rejects,
        f"{work}/pending_codes", f"{work}/checkpoint", column,
    )
    query.awaitTermination()
    return spark.read.parquet(f"{work}/pending_codes")


def refresh_stream(spark: SparkSession, root: str, run_ts: datetime | str = RUN_TS) -> DataFrame:
    """Load the request log as a stream; one row per loaded code with its origin and status."""
    from cepdim.streaming.loader import CodeListLoader, refresh_stream as start

    t = TableSet(spark, root)
    addresses, rejects, work = _targets(spark, t, "refresh-stream")
    targets = addresses.partitioned(), rejects.partitioned()
    loader = CodeListLoader(t.lookup_responses, t.geo_results, *targets, work, run_ts)
    query = start(spark, t.path("request_log"), REQUEST_LOG, loader, f"{work}/checkpoint")
    query.awaitTermination()
    return loader.result(spark)
