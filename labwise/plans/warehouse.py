"""The nightly warehouse load, its run control, and replication to a second store.

Storage layout under a warehouse root (any Hadoop-compatible path):

* ``runs/r<tag>/<table>/`` — Parquet written by one run (staging, dimensions,
  the run's rejects, and the fact blocks it rewrote);
* ``_manifests/m=<seq>/`` — one small Parquet table per published state listing
  ``(table, part, path)``. The highest ``m`` is the current state. A state is written
  aside and then renamed to the number after the one it was derived from, which fails
  if that number exists: of two writers, the slower one has to start again.

A run writes everything it changes under its own folder and then appends one
manifest: all tables become visible together, and a failed run leaves the
previous state in place. Appending tables (the reject log) add a path; the fact
table is split into blocks of ``visit_no`` and a run rewrites only the blocks at
or above its extract's lower bound, so a nightly incremental load does not copy
the whole fact history.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labwise.functions.calendar import date_key
from labwise.functions.cleaning import source_key
from labwise.operators.joins import is_small
from labwise.operators.keys import continue_keys, number_in_place, with_scalar
from labwise.operators.merge import INSERT, UPDATE, ci_text, upsert
from labwise.plans import legacy_etl as etl
from labwise.session import configure, tasks_for
from labwise.sources.tables import Tables

FACT_BLOCK = 1_000_000  # visits per fact block
STALE_RUN_HOURS = 2

_I, _L, _S, _H, _B, _D, _TS = (T.IntegerType(), T.LongType(), T.StringType(), T.ShortType(), T.BooleanType(),
                               T.DateType(), T.TimestampType())


def _st(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS = {
    "load_run": _st(("run_id", _I), ("status", _S), ("started_at", _TS), ("ended_at", _TS), ("from_visit_no", _L),
                    ("new_mark", _L), ("visits_extracted", _L), ("results_extracted", _L), ("results_inserted", _L),
                    ("results_updated", _L), ("results_skipped", _L), ("results_rejected", _L), ("warnings", _L),
                    ("message", _S)),
    "watermark": _st(("name", _S), ("value", _L)),
    "reject_row": _st(("run_id", _I), ("severity", _S), ("source_table", _S), ("source_key", _S), ("rule", _S),
                      ("raw_value", _S)),
    "legacy_test_map": _st(("legacy_az_id", _L), ("legacy_code", _S), ("legacy_name", _S), ("legacy_unit", _S),
                           ("test_id", _L), ("factor", T.DecimalType(18, 8)), ("map_status", _S)),
    "dim_test": _st(("test_key", _I), ("legacy_az_id", _L), ("legacy_code", _S), ("legacy_name", _S),
                    ("legacy_unit", _S), ("loinc_code", _S), ("local_code", _S), ("test_name", _S), ("si_unit", _S),
                    ("factor", T.DecimalType(18, 8)), ("map_status", _S), ("is_panel", _B), ("section", _H)),
    "dim_payer": _st(("payer_key", _H), ("legacy_payer_id", _H), ("payer_name", _S), ("payer_type", _S)),
    "dim_patient": _st(("patient_key", _I), ("patient_hash", _S), ("sex", _S)),
    "dim_date": _st(("date_key", _I), ("date", _D), ("year", _H), ("quarter", _H), ("month", _H),
                    ("month_name", _S), ("year_month", _S), ("day", _H), ("weekday_no", _H), ("weekday_name", _S),
                    ("is_weekend", _B)),
    "fact_lab_result": _st(
        ("visit_no", _L), ("az_id", _L), ("child_az_id", _L), ("row", _H), ("row2", _H), ("result_key", _L),
        ("source_key", _S), ("test_key", _I), ("panel_test_key", _I), ("patient_key", _I), ("payer_key", _H),
        ("visit_date_key", _I), ("result_date_key", _I), ("age_years", _H), ("age_band", _S), ("has_answer", _B),
        ("value_text", _S), ("value_numeric", T.DecimalType(18, 6)), ("value_si", T.DecimalType(18, 6)),
        ("is_abnormal", _B), ("is_critical", _B), ("turnaround_days", _H), ("load_run_id", _I),
        ("updated_run_id", _I)),
    "copy_run": _st(("copy_id", _I), ("from_run", _I), ("to_run", _I), ("facts_staged", _L), ("facts_inserted", _L),
                    ("facts_updated", _L), ("started_at", _TS)),
    "copy_watermark": _st(("name", _S), ("value", _I)),
    "merge_actions": _st(("run_id", _I), ("source_key", _S), ("action", _S)),
}
FACT_KEY = etl.RESULT_KEY
# What a load keeps of each classified result.
CLASSIFIED_COLUMNS = etl.STAGED_RESULT_COLUMNS + [
    "outcome", "rule", "value_text", "value_numeric", "has_answer", "test_az_id", "panel_az_id", "patient_key",
    "payer_id", "visit_date", "answer_date", "age_years",
]
MANIFEST_SCHEMA = _st(("table", _S), ("part", _L), ("path", _S))


class RunRefused(RuntimeError):
    """A run could not start because another one is still running."""


class PublishConflict(RuntimeError):
    """Another writer has published since the state was read; nothing was changed."""


class Warehouse:
    """Versioned Parquet tables under one root with an all-or-nothing publish.

    An instance sees the state that was current when it was first read.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict = SCHEMAS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = {k: T._parse_datatype_string(v) if isinstance(v, str) else v for k, v in schemas.items()}
        self._entries = None
        self._seq = 0

    # -- manifest ----------------------------------------------------------------------
    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def _manifest_df(self) -> DataFrame | None:
        if not self._exists(self.root + "/_manifests"):
            return None  # nothing published yet
        schema = T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("m", _L, True)])
        return self.spark.read.schema(schema).parquet(self.root + "/_manifests")

    def entries(self) -> list[tuple[str, int | None, str]]:
        """Current (table, part, path) rows; a few hundred at most, so read on the driver."""
        if self._entries is None:
            m = self._manifest_df()
            if m is None:
                self._entries = []
            else:
                self._seq = int(m.agg(F.max("m")).first()[0])
                rows = m.filter(F.col("m") == self._seq).select("table", "part", "path").collect()
                self._entries = [(r.table, r.part, r.path) for r in rows]
        return self._entries

    def paths(self, table: str, min_part: int | None = None, max_part: int | None = None,
              parts: set[int] | None = None) -> list[str]:
        """Folders of ``table``, or only those of its blocks in a range or in ``parts``."""
        out = []
        for t, part, path in self.entries():
            if t != table or (parts is not None and part is not None and part not in parts):
                continue
            if part is not None and ((min_part is not None and part < min_part)
                                     or (max_part is not None and part >= max_part)):
                continue
            out.append(path)
        return out

    def read(self, table: str, **part_range) -> DataFrame:
        paths = self.paths(table, **part_range)
        schema = self.schemas[table]
        if not paths:
            # The filter tells the optimizer that there are no rows, so merges into an empty table need no join.
            return self.spark.createDataFrame([], schema).filter(F.lit(False))
        return self.spark.read.schema(schema).parquet(*paths)

    def publish(self, entries: list[tuple[str, int | None, str]]) -> None:
        """Make ``entries`` the state after the one that this instance has read, or raise :class:`PublishConflict`."""
        self.entries()
        aside = f"{self.root}/_unpublished/{uuid.uuid4().hex}"
        self.spark.createDataFrame(entries, MANIFEST_SCHEMA).coalesce(1).write.parquet(aside)
        self._rename(aside, f"{self.root}/_manifests/m={self._seq + 1}")
        self._entries, self._seq = list(entries), self._seq + 1

    def _rename(self, source: str, target: str) -> None:
        """Rename a folder unless ``target`` exists; the file system decides between writers."""
        sc = self.spark.sparkContext
        fs = sc._jvm.org.apache.hadoop.fs
        old, new = fs.Path(source), fs.Path(target)
        files = fs.FileContext.getFileContext(old.toUri(), sc._jsc.hadoopConfiguration())
        files.mkdir(new.getParent(), None, True)
        try:
            files.rename(old, new, sc._gateway.new_array(getattr(fs, "Options$Rename"), 0))
        except Py4JJavaError as error:
            if "FileAlreadyExists" in str(error.java_exception):
                raise PublishConflict(f"{target} was published by another writer") from error
            raise

    # -- writing -------------------------------------------------------------------------
    def write(self, df: DataFrame, folder: str, table: str, name: str | None = None) -> str:
        path = f"{self.root}/runs/{folder}/{name or table}"
        df.select(*self.schemas[table].fieldNames()).write.mode("overwrite").option("compression", "zstd").parquet(path)
        return path

    def write_blocks(self, df: DataFrame, folder: str, table: str, block_col: str) -> dict[int, str]:
        """Write ``df`` split by ``block_col``; returns block -> folder of that block.

        Rows are written where they are: a block gets a file from every task that holds rows of it.
        """
        path = f"{self.root}/runs/{folder}/{table}"
        cols = self.schemas[table].fieldNames()
        df.select(*cols, block_col).write.mode("overwrite").option("compression", "zstd").partitionBy(block_col).parquet(path)
        blocks = self.spark.read.parquet(path).select(block_col).distinct().collect()
        return {int(r[0]): f"{path}/{block_col}={int(r[0])}" for r in blocks}


def replace_entries(entries, table: str, paths: list[str] | dict[int, str], keep_parts_below: int | None = None,
                    parts: set[int] | None = None):
    """Entries with ``table`` replaced (or, for blocks, only those from ``keep_parts_below`` up or those in ``parts``)."""
    out = []
    for t, part, path in entries:
        kept = part is not None and ((keep_parts_below is not None and part < keep_parts_below) or (parts is not None and part not in parts))
        if t == table and not kept:
            continue
        out.append((t, part, path))
    if isinstance(paths, dict):
        out.extend((table, int(b), p) for b, p in sorted(paths.items()))
    else:
        out.extend((table, None, p) for p in paths)
    return out


# ----------------------------------------------------------------------------------------
# Run control
# ----------------------------------------------------------------------------------------

def start_run(runs: DataFrame, now: dt.datetime, stale_hours: int = STALE_RUN_HOURS) -> DataFrame:
    """Refuse when a Running run is younger than ``stale_hours``; fail older Running runs as abandoned."""
    limit = F.lit(now - dt.timedelta(hours=stale_hours)).cast("timestamp")
    running = F.col("status") == "Running"
    if runs.filter(running & (F.col("started_at") > limit)).limit(1).count() > 0:
        raise RunRefused("A load run started less than %d hours ago is still running." % stale_hours)
    return runs.select(
        "run_id",
        F.when(running, F.lit("Failed")).otherwise(F.col("status")).alias("status"),
        "started_at",
        F.when(running, F.lit(now).cast("timestamp")).otherwise(F.col("ended_at")).alias("ended_at"),
        *[c for c in SCHEMAS["load_run"].fieldNames() if c not in ("run_id", "status", "started_at", "ended_at",
                                                                    "message")],
        F.when(running, F.lit("Abandoned (no end recorded)")).otherwise(F.col("message")).alias("message"),
    )


def begin_run(wh: Warehouse, run_id: int, now: dt.datetime, attempts: int = 5) -> Warehouse:
    """Publish ``run_id`` as Running, so that others are refused; returns the state that holds it.

    When another writer publishes first, the new state is checked again.
    """
    for _ in range(attempts):
        runs = start_run(wh.read("load_run"), now)
        running = _run_row(wh.spark, run_id=run_id, status="Running", started_at=now)
        path = wh.write(runs.filter(F.col("run_id") != run_id).unionByName(running), f"r{run_id}-{uuid.uuid4().hex[:8]}-start", "load_run")
        try:
            wh.publish(replace_entries(wh.entries(), "load_run", [path]))
            return wh
        except PublishConflict:
            wh = Warehouse(wh.spark, wh.root, wh.schemas)
    raise RunRefused("Other writers kept publishing while the load tried to start.")


def fail_run(wh: Warehouse, row: DataFrame, run_id: int, folder: str, attempts: int = 5) -> None:
    """Close a run as Failed on top of whatever is current; all other tables stay as they are."""
    for attempt in range(attempts):
        now = Warehouse(wh.spark, wh.root, wh.schemas)
        runs = now.read("load_run").filter(F.col("run_id") != run_id).unionByName(row)
        path = now.write(runs, f"{folder}-failed{attempt}", "load_run")
        try:
            return now.publish(replace_entries(now.entries(), "load_run", [path]))
        except PublishConflict:
            continue


def _run_row(spark: SparkSession, **values) -> DataFrame:
    schema = SCHEMAS["load_run"]
    return spark.createDataFrame([tuple(values.get(f) for f in schema.fieldNames())], schema)


# ----------------------------------------------------------------------------------------
# The nightly load
# ----------------------------------------------------------------------------------------

@dataclass
class LoadResult:
    run_id: int
    status: str
    from_visit_no: int
    new_mark: int | None
    counters: dict


def _fact_source(facts: DataFrame, dim_test: DataFrame, dim_payer: DataFrame, tests_bound: DataFrame,
                 payers_bound: DataFrame) -> DataFrame:
    from labwise.operators.joins import bounded_broadcast

    tk = bounded_broadcast(dim_test.select(F.col("legacy_az_id").alias("test_az_id"), "test_key"), tests_bound)
    ptk = bounded_broadcast(dim_test.select(F.col("legacy_az_id").alias("panel_az_id"),
                                            F.col("test_key").alias("panel_test_key")), tests_bound)
    pk = bounded_broadcast(dim_payer.select("legacy_payer_id", "payer_key"), payers_bound)
    return (
        facts.join(tk, "test_az_id", "inner")
        .join(ptk, "panel_az_id", "left")
        .join(pk, "legacy_payer_id", "left")
        .select(
            *FACT_KEY, "source_key", "test_key", "panel_test_key", "patient_key", "payer_key",
            date_key(F.col("visit_date")).alias("visit_date_key"),
            date_key(F.col("result_date")).alias("result_date_key"),
            "age_years", "age_band", "has_answer", "value_text", "value_numeric", "value_si", "is_abnormal",
            "is_critical", "turnaround_days",
        )
    )


def _fact_changed(t, s):
    """The compared subset: a change elsewhere (age, patient, visit date, panel) does not update."""
    return (
        (t("test_key") != s("test_key"))
        | (ci_text(t("value_text")) != ci_text(s("value_text")))
        | (F.coalesce(t("value_si"), F.lit(-1)) != F.coalesce(s("value_si"), F.lit(-1)))
        | (t("is_abnormal") != s("is_abnormal"))
        | (t("is_critical") != s("is_critical"))
        | (F.coalesce(t("result_date_key"), F.lit(0)) != F.coalesce(s("result_date_key"), F.lit(0)))
        | (t("payer_key") != s("payer_key"))
    )


def merge_facts(old_tail: DataFrame, source: DataFrame, run_id: int, compare=_fact_changed) -> DataFrame:
    """Upsert ``source`` into ``old_tail``; result_key continues after the tail's largest key for inserts."""
    # The source key spells out the five key columns, so it needn't travel with stored facts.
    merged = upsert(
        old_tail.drop("source_key"), source.drop("source_key"), FACT_KEY, changed=compare,
        on_update={"updated_run_id": F.lit(run_id)},
        on_insert={"load_run_id": F.lit(run_id), "updated_run_id": F.lit(None)},
    )
    return merged.withColumn("source_key", source_key(*FACT_KEY))


def new_facts(source: DataFrame, run_id: int) -> DataFrame:
    """What :func:`merge_facts` makes of ``source`` where no facts are stored, still without ``result_key``."""
    rows = source.withColumns({"load_run_id": F.lit(run_id), "updated_run_id": F.lit(None)})
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS["fact_lab_result"] if f.name != "result_key"]
    return rows.select(*columns, F.lit(INSERT).alias("action"))


def _number_facts(facts: DataFrame, max_key: DataFrame) -> DataFrame:
    keyed = with_scalar(number_in_place(facts, "result_key"), max_key)
    return keyed.withColumn("result_key", F.col("result_key") + F.col("_kmax")).drop("_kmax")


def _key_inserts(merged: DataFrame, max_key: DataFrame) -> DataFrame:
    keyed = _number_facts(merged.filter(F.col("action") == INSERT).drop("result_key"), max_key)
    rest = merged.filter(F.col("action") != INSERT)
    return rest.unionByName(keyed.select(*rest.columns))


def run_load(spark: SparkSession, base_dir: str, wh_root: str, run_id: int, salt: str = "", shift_days: int = 0,
             lookback: int = 200, now: dt.datetime | None = None, fact_block: int = FACT_BLOCK,
             full_reload: bool = False) -> LoadResult:
    """Run one nightly load into the warehouse at ``wh_root``; returns the closed run's counters.

    The extract starts at the committed mark minus ``lookback`` (or at 0 with
    ``full_reload``). Per-row merge actions of the run are kept in ``merge_actions``.
    """
    configure(spark)
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    wh = begin_run(Warehouse(spark, wh_root), run_id, now)
    t = Tables(spark, base_dir)
    runs = wh.read("load_run")
    mark_row = wh.read("watermark").filter(F.col("name") == "MRJ.visit_no").select("value").first()
    old_mark = None if mark_row is None else mark_row[0]
    from_visit_no = 0 if old_mark is None or full_reload else max(0, int(old_mark) - int(lookback))
    folder = f"r{run_id}-{uuid.uuid4().hex[:8]}"
    entries = wh.entries()
    try:
        from_block = from_visit_no // fact_block
        old_tail = wh.read("fact_lab_result", min_part=from_block)
        params = etl.LoadParams(salt=salt, shift_days=shift_days, from_visit_no=from_visit_no, run_id=run_id,
                                stored_facts=old_tail.count())
        staging = etl.stage(t, params)
        # Staging is written once (truncate and load) and read back: later steps start from files, not lineage.
        stage_paths = {}
        for name, df in (("stg_test", staging.tests), ("stg_payer", staging.payers),
                         ("stg_visit", staging.visits)):
            path = f"{wh.root}/runs/{folder}/{name}"
            df.write.mode("overwrite").option("compression", "zstd").parquet(path)
            stage_paths[name] = path
        staged = etl.Staging(
            tests=spark.read.parquet(stage_paths["stg_test"]),
            payers=spark.read.parquet(stage_paths["stg_payer"]),
            visits=spark.read.parquet(stage_paths["stg_visit"]),
            results=staging.results,
        )
        lf = etl.build_load(t, params, staging=staged)

        # Mapping rows: existing rows never change; new legacy tests get Unmapped rows.
        current_map = wh.read("legacy_test_map")
        if not wh.paths("legacy_test_map"):
            current_map = t.legacy_test_map.select(*SCHEMAS["legacy_test_map"].fieldNames())
        full_map = current_map.unionByName(etl.new_map_rows(staged.tests, current_map))
        dim_test_src = etl.dim_test_rows(staged.tests, full_map, t.lab_tests, lf.panels)

        # Dimensions: type-1 overwrite for tests and payers, sex-change-only for patients.
        # Each is written once and read back, so the fact plan below starts from files.
        written = {}
        dims = {
            "legacy_test_map": full_map,
            "dim_test": _upsert_dim(wh.read("dim_test"), dim_test_src, ["legacy_az_id"], "test_key", "int"),
            "dim_payer": _upsert_payers(wh.read("dim_payer"), lf.dim_payer),
            "dim_patient": _upsert_dim(wh.read("dim_patient"), lf.dim_patient, ["patient_hash"], "patient_key",
                                       "int", changed=lambda a, b: a("sex") != b("sex")),
        }
        old_dates = wh.read("dim_date")
        dims["dim_date"] = old_dates.unionByName(
            lf.dim_date.join(old_dates.select("date_key"), "date_key", "left_anti"))
        for table, df in dims.items():
            written[table] = wh.write(df, folder, table)
        dim_test = spark.read.schema(SCHEMAS["dim_test"]).parquet(written["dim_test"])
        dim_payer = spark.read.schema(SCHEMAS["dim_payer"]).parquet(written["dim_payer"])
        dim_patient = spark.read.schema(SCHEMAS["dim_patient"]).parquet(written["dim_patient"])

        # Patients are looked up per visit, of which there are far fewer than results.
        visits = lf.visits.join(dim_patient.select("patient_hash", "patient_key"), "patient_hash", "left")
        # Results are kept once, classified and still dealt by visit; read back from files they would be dealt
        # again. Only what staging, facts and rejects need is kept; the source key spells out columns that are.
        kept = etl.classify(staged.results, visits, staged.tests.select("az_id"), lf.panels, t.legacy_tests).select(
            *CLASSIFIED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        stage_paths["stg_result"] = f"{wh.root}/runs/{folder}/stg_result"
        kept.select(*etl.STAGED_RESULT_COLUMNS).write.option("compression", "zstd").parquet(stage_paths["stg_result"])
        classified = kept.withColumn("source_key", source_key(*FACT_KEY))
        facts = etl.fact_rows(classified, dim_test, staged.payers, t.legacy_tests, patient="patient_key")
        rejects = (
            etl.visit_warnings(lf.visits, run_id)
            .unionByName(etl.result_issues(classified, dim_test, run_id, t.legacy_tests))
        )
        reject_path = wh.write(rejects, folder, "reject_row")
        source = _fact_source(facts, dim_test, dim_payer, t.legacy_tests, t.legacy_payers)
        max_key = wh.read("fact_lab_result").agg(F.coalesce(F.max("result_key"), F.lit(0)).alias("_kmax"))
        if wh.paths("fact_lab_result", min_part=from_block) or not (is_small(t.legacy_tests) and is_small(t.legacy_payers)):
            merged = merge_facts(old_tail, source, run_id).persist(StorageLevel.MEMORY_AND_DISK)
            keyed = _key_inserts(merged, max_key)
        else:
            # Nothing to merge with, and small tables are joined in place: making facts of the kept results
            # a second time takes less than keeping them too.
            merged = new_facts(source, run_id)
            keyed = _number_facts(merged, max_key)
        obs = Observation("fact_merge")
        observed = keyed.observe(
            obs,
            F.count(F.when(F.col("action") == INSERT, 1)).alias("inserted"),
            F.count(F.when(F.col("action") == UPDATE, 1)).alias("updated"),
        )
        blocks = wh.write_blocks(
            in_blocks(observed, fact_block),
            folder, "fact_lab_result", "visit_block",
        )
        merge_counts = obs.get
        written["merge_actions"] = wh.write(
            merged.filter(F.col("action") != "KEEP").select(F.lit(run_id).alias("run_id"), "source_key", "action"),
            folder, "merge_actions")
        merged.unpersist()

        counts = kept.agg(
            F.count(F.lit(1)).alias("results_extracted"),
            F.count(F.when(F.col("outcome") == etl.OUTCOME_SKIPPED, 1)).alias("results_skipped"),
            F.count(F.when(F.col("outcome") == etl.OUTCOME_REJECTED, 1)).alias("results_rejected"),
        ).first()
        visit_stats = staged.visits.agg(F.count(F.lit(1)).alias("n"), F.max("visit_no").alias("mx")).first()
        warnings = spark.read.parquet(reject_path).filter(F.col("severity") == "Warning").count()
        extracted_max = visit_stats["mx"]
        new_mark = old_mark if extracted_max is None else (
            extracted_max if old_mark is None else max(int(old_mark), int(extracted_max)))
        counters = dict(
            visits_extracted=int(visit_stats["n"]), results_extracted=int(counts["results_extracted"]),
            results_inserted=int(merge_counts.get("inserted", 0)), results_updated=int(merge_counts.get("updated", 0)),
            results_skipped=int(counts["results_skipped"]), results_rejected=int(counts["results_rejected"]),
            warnings=int(warnings),
        )
        run_row = _run_row(spark, run_id=run_id, status="Succeeded", started_at=now,
                           ended_at=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                           from_visit_no=from_visit_no, new_mark=new_mark, **counters)
        new_runs = runs.filter(F.col("run_id") != run_id).unionByName(run_row)
        mark_df = spark.createDataFrame([("MRJ.visit_no", new_mark)], SCHEMAS["watermark"])

        written["load_run"] = wh.write(new_runs, folder, "load_run")
        written["watermark"] = wh.write(mark_df, folder, "watermark")
        new_entries = list(entries)
        for table, path in written.items():
            new_entries = replace_entries(new_entries, table, [path])
        for name, path in stage_paths.items():
            new_entries = replace_entries(new_entries, name, [path])
        new_entries = replace_entries(new_entries, "fact_lab_result", blocks, keep_parts_below=from_block)
        new_entries.append(("reject_row", None, reject_path))
        wh.publish(new_entries)
        kept.unpersist()
        return LoadResult(run_id, "Succeeded", from_visit_no, new_mark, counters)
    except Exception as exc:  # close the run as Failed; the published tables stay as they were
        fail_row = _run_row(spark, run_id=run_id, status="Failed", started_at=now,
                            ended_at=dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                            from_visit_no=from_visit_no, message=str(exc)[:4000])
        fail_run(wh, fail_row, run_id, folder)
        raise


def _upsert_dim(target: DataFrame, source: DataFrame, keys: list[str], key_col: str, key_type: str,
                changed=None) -> DataFrame:
    """Type-1 dimension merge keeping existing surrogate keys; new rows continue after the largest key."""
    merged = upsert(target, source.select(*[c for c in target.columns if c != key_col]), keys,
                    changed=changed if changed is not None else _non_key_changed(target, keys, key_col))
    # The source carries no key, so matched rows keep the target's key and inserts get new ones.
    existing = merged.filter(F.col("action") != INSERT)
    new = merged.filter(F.col("action") == INSERT).drop(key_col)
    keyed = continue_keys(target, key_col, new, keys, key_col)
    out = existing.unionByName(keyed.withColumn(key_col, F.col(key_col).cast(key_type)).select(*existing.columns))
    return out.drop("action")


def _non_key_changed(target: DataFrame, keys: list[str], key_col: str):
    cols = [c for c in target.columns if c not in keys and c != key_col]

    def changed(t, s):
        diff = F.lit(False)
        for c in cols:
            diff = diff | ~t(c).eqNullSafe(s(c))
        return diff

    return changed


def _upsert_payers(target: DataFrame, source: DataFrame) -> DataFrame:
    """Payer merge: keys kept; the Unknown payer (-1) always has key -1, others continue from 1."""
    merged = upsert(target, source.select(*[c for c in target.columns if c != "payer_key"]), ["legacy_payer_id"],
                    changed=_non_key_changed(target, ["legacy_payer_id"], "payer_key"))
    existing = merged.filter(F.col("action") != INSERT)
    new = merged.filter(F.col("action") == INSERT).drop("payer_key")
    unknown = new.filter(F.col("legacy_payer_id") == -1).withColumn("payer_key", F.lit(-1).cast("long"))
    named = continue_keys(target.filter(F.col("payer_key") > 0), "payer_key",
                          new.filter(F.col("legacy_payer_id") != -1), ["legacy_payer_id"], "payer_key")
    out = existing.unionByName(
        named.unionByName(unknown.select(*named.columns)).withColumn("payer_key", F.col("payer_key").cast("short"))
        .select(*existing.columns)
    )
    return out.drop("action")


def load_result_frame(spark: SparkSession, result: LoadResult) -> DataFrame:
    c = result.counters
    row = (result.run_id, result.from_visit_no, result.new_mark, c.get("visits_extracted"),
           c.get("results_extracted"), c.get("results_inserted"), c.get("results_updated"),
           c.get("results_skipped"), c.get("results_rejected"), c.get("warnings"), result.status)
    schema = ("run_id int, from_visit_no bigint, new_mark bigint, visits_extracted bigint, results_extracted bigint, "
              "results_inserted bigint, results_updated bigint, results_skipped bigint, results_rejected bigint, "
              "warnings bigint, status string")
    return spark.createDataFrame([row], schema)


# ----------------------------------------------------------------------------------------
# Views over the warehouse
# ----------------------------------------------------------------------------------------

def run_history(wh: Warehouse) -> DataFrame:
    """Load runs newest first, with duration in whole seconds (NULL while running)."""
    runs = wh.read("load_run")
    return runs.select(
        "run_id", "status", "from_visit_no", "results_extracted", "results_inserted", "results_updated",
        "results_skipped", "results_rejected", "warnings",
        (F.unix_timestamp("ended_at") - F.unix_timestamp("started_at")).cast("long").alias("duration_sec"),
    ).orderBy(F.desc("run_id"))


def runs_by_outcome(runs: DataFrame) -> DataFrame:
    """How many load runs succeeded and how many failed."""
    return runs.agg(F.count_if(F.col("status") == "Succeeded").alias("succeeded"),
                    F.count_if(F.col("status") == "Failed").alias("failed"))


def copy_history(wh: Warehouse) -> DataFrame:
    """Copies into this store, newest first, with their window of runs and what they changed."""
    return wh.read("copy_run").select(
        F.col("copy_id").alias("copy_run"), "from_run", "to_run", "facts_staged", "facts_inserted", "facts_updated",
    ).orderBy(F.desc("copy_run"))


def facts_in_run_window(facts: DataFrame, lo: int, hi: int) -> DataFrame:
    """Facts inserted or updated by a run in (lo, hi]; a NULL updated_run_id never matches."""
    in_window = (
        ((F.col("load_run_id") > lo) & (F.col("load_run_id") <= hi))
        | (F.coalesce((F.col("updated_run_id") > lo) & (F.col("updated_run_id") <= hi), F.lit(False)))
    )
    return facts.filter(in_window)


def rules_hit(rejects: DataFrame) -> DataFrame:
    return (
        rejects.groupBy("severity", "rule")
        .agg(F.count(F.lit(1)).alias("issue_rows"),
             F.countDistinct("source_table", "source_key").alias("distinct_issues"))
        .orderBy(F.desc("distinct_issues"), "severity", "rule")
    )


def distinct_issues(rejects: DataFrame) -> DataFrame:
    return rejects.select("source_table", "source_key", "rule").distinct()


# ----------------------------------------------------------------------------------------
# Replication to a second store
# ----------------------------------------------------------------------------------------

def in_blocks(facts: DataFrame, fact_block: int = FACT_BLOCK) -> DataFrame:
    return facts.withColumn("visit_block", (F.col("visit_no") / F.lit(fact_block)).cast("long"))


def differing_blocks(src: Warehouse, dst: Warehouse, fact_block: int = FACT_BLOCK) -> DataFrame:
    """Blocks of facts that two stores hold differently, with the rows of each: ``visit_block``, ``rows``, ``copied_rows``.

    Each store sends one count and one checksum per block; no fact leaves its task.
    """
    def sums(wh: Warehouse, rows: str, check: str) -> DataFrame:
        facts = wh.read("fact_lab_result")
        # Summed as a decimal: a sum of longs would overflow.
        return in_blocks(facts, fact_block).groupBy("visit_block").agg(
            F.count("*").alias(rows), F.sum(F.xxhash64(*facts.columns).cast("decimal(20,0)")).alias(check))

    both = sums(src, "rows", "_a").join(sums(dst, "copied_rows", "_b"), "visit_block", "full_outer")
    return both.filter("_a is distinct from _b or rows is distinct from copied_rows").select(
        "visit_block", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("copied_rows", F.lit(0)).alias("copied_rows"))


def copy_warehouse(spark: SparkSession, src_root: str, dst_root: str, fact_block: int = FACT_BLOCK) -> DataFrame:
    """Copy facts changed by runs after the copy mark, merge dimensions, replace logs; returns the copy-run row.

    Only the blocks of facts that hold a changed one are read and written again in the target.
    """
    configure(spark)
    src, dst = Warehouse(spark, src_root), Warehouse(spark, dst_root)
    hi_row = src.read("load_run").filter(F.col("status") == "Succeeded").agg(
        F.coalesce(F.max("run_id"), F.lit(0))).first()
    hi = int(hi_row[0])
    mark_row = dst.read("copy_watermark").select("value").first()
    lo = 0 if mark_row is None else int(mark_row[0])
    folder = f"copy-{uuid.uuid4().hex[:8]}"
    staged = facts_in_run_window(src.read("fact_lab_result"), lo, hi) if hi > lo else src.read(
        "fact_lab_result").limit(0)

    old_dates = dst.read("dim_date")
    dates = old_dates.unionByName(src.read("dim_date").join(old_dates.select("date_key"), "date_key", "left_anti"))
    patients = upsert(dst.read("dim_patient"), src.read("dim_patient"), ["patient_key"],
                      changed=lambda t, s: t("sex") != s("sex")).drop("action")
    touched = dict(in_blocks(staged, fact_block).groupBy("visit_block").count().collect())
    facts_staged = sum(touched.values())
    blocks, counts = {}, {}
    if touched:
        copied = dst.read("fact_lab_result", parts=set(touched))
        if dst.paths("fact_lab_result", parts=set(touched)):
            # Stored facts follow: dealt by visit, they stay in the order in which they compress well.
            staged = staged.repartition(tasks_for(spark, facts_staged + copied.count()), "visit_no")
        merged = upsert(copied.drop("source_key"), staged.drop("source_key"),
                        ["visit_no", "result_key"], changed=lambda t, s: F.lit(True)).withColumn("source_key", source_key(*FACT_KEY))
        obs = Observation("copy")
        merged = merged.observe(obs, F.count(F.when(F.col("action") == INSERT, 1)).alias("inserted"),
                                F.count(F.when(F.col("action") == UPDATE, 1)).alias("updated"))
        blocks = dst.write_blocks(in_blocks(merged.drop("action"), fact_block), f"{folder}-merged", "fact_lab_result", "visit_block")
        counts = obs.get
    copies = dst.read("copy_run")
    copy_id = int(copies.agg(F.coalesce(F.max("copy_id"), F.lit(0))).first()[0]) + 1
    row = spark.createDataFrame([(copy_id, lo, hi, facts_staged, int(counts.get("inserted", 0)),
                                  int(counts.get("updated", 0)), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                                SCHEMAS["copy_run"])
    entries = dst.entries()
    written = {
        "dim_date": dst.write(dates, folder, "dim_date"),
        "dim_test": dst.write(src.read("dim_test"), folder, "dim_test"),
        "dim_payer": dst.write(src.read("dim_payer"), folder, "dim_payer"),
        "dim_patient": dst.write(patients, folder, "dim_patient"),
        "load_run": dst.write(src.read("load_run"), folder, "load_run"),
        "reject_row": dst.write(src.read("reject_row"), folder, "reject_row"),
        "copy_run": dst.write(copies.unionByName(row), folder, "copy_run"),
        "copy_watermark": dst.write(spark.createDataFrame([("copy", max(lo, hi))], SCHEMAS["copy_watermark"]),
                                    folder, "copy_watermark"),
    }
    for table, path in written.items():
        entries = replace_entries(entries, table, [path])
    if touched:
        entries = replace_entries(entries, "fact_lab_result", blocks, parts=set(touched))
    dst.publish(entries)
    return row.select("from_run", "to_run", "facts_staged", "facts_inserted", "facts_updated")

