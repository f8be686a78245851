"""Whole-warehouse jobs: full build, insert-only increment, feature refresh.

Every table is written before the next one joins to it, which cuts lineage,
lets later steps read compact Parquet instead of recomputing joins, and makes
a lost executor cost at most the step it was running.  A full build stages
all 18 tables, checks keys, NULLs and references across them, and only then
publishes them together.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.dimensions import build_encounter_dim, build_patient_dim, staging_conflicts
from ..operators.dimensions import ENCOUNTER_ROW, PATIENT_ROW, conflicting_ids
from ..operators.facts import FACTS, build_event_fact
from ..operators.features import encounter_features
from ..operators.joins import hot_keys, maybe_broadcast
from ..operators.key_bitmaps import key_bitmaps
from ..operators.labels import readmission_label
from ..operators.lookups import (CODE_LOOKUPS, LABEL_LOOKUPS, LOOKUP_NAMES, build_lookup_bundle, from_bundle,
                                 lookup_rows, sources_needed)
from ..sources.scratch import materialize
from ..sources.store import StagedTable, TableStore

CLINICAL = "clinical"
READMISSION = "readmission"
QUARANTINE = "quarantine"
# The twelve lookups are stored together in one small table.
LOOKUP_BUNDLE = "lookups"
# Largest key of each table when the feature table was last brought up to date.
FEATURED = "featured_keys"

DIMENSIONS = ("patient_dim", "encounter_dim")
FACT_NAMES = tuple(FACTS)
WAREHOUSE_TABLES = LOOKUP_NAMES + DIMENSIONS + FACT_NAMES + ("encounter_fact",)


class WarehouseCheckError(RuntimeError):
    """The staged build broke a key, NULL or reference rule; nothing was published."""


def layer_of(table: str) -> str:
    return READMISSION if table == "encounter_fact" else CLINICAL


@dataclass
class Warehouse:
    """Read access to a published warehouse."""

    store: TableStore

    def table(self, name: str) -> DataFrame:
        if name in LOOKUP_NAMES:
            return from_bundle(self.store.read(CLINICAL, LOOKUP_BUNDLE), name)
        return self.store.read(layer_of(name), name)

    def tables(self, names=WAREHOUSE_TABLES) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def lookups(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in LOOKUP_NAMES}

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE, "conflicting_ids")

    def lookup_rows(self) -> dict[str, int]:
        return lookup_rows(self.store.read(CLINICAL, LOOKUP_BUNDLE))


class _Stager:
    """Stages tables and remembers them for one commit."""

    def __init__(self, store: TableStore):
        self.store = store
        self.staged: dict[str, StagedTable] = {}

    def put(self, name: str, df: DataFrame, layer: str | None = None, append: bool = False) -> DataFrame:
        staged = self.store.stage(layer or layer_of(name), name, df, append=append)
        self.staged[name] = staged
        return self.store.read_staged(staged)

    def commit(self) -> None:
        for staged in self.staged.values():
            self.store.commit(staged)


def _hot_patients(sources: dict[str, DataFrame]) -> list:
    """Patient ids that hold a large share of the visits or events."""
    ids = sources["encounters"].select("patient")
    for name in ("conditions", "medications", "procedures"):
        if name in sources:
            ids = ids.unionByName(sources[name].select("patient"))
    return hot_keys(ids, "patient")


def build_feature_table(tables: dict[str, DataFrame], lookup_rows: dict[str, int] | None = None) -> DataFrame:
    """The encounter feature table from warehouse tables (not written)."""
    label = readmission_label(tables["encounter_dim"])
    return encounter_features(tables["encounter_dim"], tables["patient_dim"],
                              {n: tables[n] for n in LOOKUP_NAMES},
                              {n: tables[n] for n in FACT_NAMES}, label, lookup_rows)


def validate(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Violation counts of the unique, not-NULL and reference rules.

    The unique and reference rules share one set of key bitmaps, written to the
    scratch folder; NULLs are counted where the rows lie.
    """
    columns = quality.key_columns(tables, quality.unique_rules(), quality.reference_rules())
    bitmaps = materialize(key_bitmaps(tables, columns), "key_bitmaps")
    unique = quality.check_unique(tables, bitmaps=bitmaps).select(F.lit("unique").alias("rule"), F.lit(1).alias("n"))
    nulls = quality.check_not_null(tables).select(F.lit("not_null").alias("rule"),
                                                                   F.col("nulls").alias("n"))
    references = quality.check_references(tables, bitmaps=bitmaps).select(F.lit("references").alias("rule"), F.lit(1).alias("n"))
    counts = dict(unique.unionByName(nulls).unionByName(references).groupBy("rule").agg(F.sum("n")).collect())
    return {rule: int(counts.get(rule) or 0) for rule in ("unique", "not_null", "references")}


def build_warehouse(spark: SparkSession, sources: dict[str, DataFrame], store: TableStore,
                    populate_parties: bool = False, check: bool = True) -> DataFrame:
    """Build all 18 tables from the five extracts and publish them together.

    Returns ``(table_name, row_count)``.  Conflicting patient and encounter
    ids go to the quarantine table.  With ``check`` the staged tables must
    pass the key, NULL and reference rules or nothing is published.
    """
    stager = _Stager(store)
    quarantine = stager.put("conflicting_ids",
                            staging_conflicts(sources["patients"], sources["encounters"]), layer=QUARANTINE)
    bundle = stager.put(LOOKUP_BUNDLE, build_lookup_bundle(sources, populate_parties=populate_parties),
                        layer=CLINICAL)
    tables: dict[str, DataFrame] = {name: from_bundle(bundle, name) for name in LOOKUP_NAMES}
    rows = lookup_rows(bundle)
    hot = _hot_patients(sources)
    tables["patient_dim"] = stager.put(
        "patient_dim", build_patient_dim(sources["patients"], tables, quarantine=quarantine,
                                         lookup_rows=rows))
    tables["encounter_dim"] = stager.put(
        "encounter_dim", build_encounter_dim(sources["encounters"], tables["patient_dim"], tables,
                                             quarantine=quarantine, lookup_rows=rows, hot_patients=hot))
    for fact, (extract, lookup, _, _) in FACTS.items():
        tables[fact] = stager.put(
            fact, build_event_fact(fact, sources[extract], tables["patient_dim"], tables["encounter_dim"],
                                   tables[lookup], lookup_rows=rows[lookup], hot_patients=hot, keys_follow_ids=True))
    stager.put(FEATURED, latest_keys(tables), layer=READMISSION)
    tables["encounter_fact"] = stager.put("encounter_fact", build_feature_table(tables, rows))
    if check:
        problems = validate(tables)
        if any(problems.values()):
            raise WarehouseCheckError(f"warehouse rules broken, nothing published: {problems}")
    stager.commit()
    return row_counts(tables)


def row_counts(tables: dict[str, DataFrame], names=WAREHOUSE_TABLES) -> DataFrame:
    """``(table_name, row_count)`` of the named tables in one job."""
    counts = [tables[name].groupBy().agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in names]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


def load_delivery(spark: SparkSession, warehouse: Warehouse, delivery: dict[str, DataFrame],
                  populate_parties: bool = False) -> dict[str, int]:
    """Insert-only load of a later delivery of any of the five extracts into a published warehouse.

    Lookups are extended after their current maximum keys.  New patients come
    first, then new encounters of known patients, then events whose (encounter,
    code) the fact did not hold before; each gets keys after its table's
    maximum.  Loaded rows never change.  A new id whose rows in this delivery
    disagree is held out and joins the quarantine; one that was held out
    earlier is loaded if this delivery has one version of it.  Only new rows are written.  Loading a delivery again
    adds nothing, so a load stopped half-way is simply run again.  Returns the
    number of rows appended per table.
    """
    store = warehouse.store
    appended: dict[str, int] = {}

    def append(layer: str, name: str, rows: DataFrame) -> DataFrame:
        added = spark.read.parquet(store.append(layer, name, rows))
        appended[name] = added.count()
        return added

    names = tuple(n for n in LOOKUP_NAMES if n in sources_needed(delivery, populate_parties))
    added = append(CLINICAL, LOOKUP_BUNDLE, build_lookup_bundle(
        delivery, existing=store.read(CLINICAL, LOOKUP_BUNDLE), populate_parties=populate_parties, only_new=True, names=names))
    del appended[LOOKUP_BUNDLE]
    appended.update(added.groupBy("lookup").count().collect())
    lookups, rows = warehouse.lookups(), warehouse.lookup_rows()

    conflicts = []
    for extract, table, id_col, row in (("patients", "patient_dim", "patient_id", PATIENT_ROW),
                                        ("encounters", "encounter_dim", "encounter_id", ENCOUNTER_ROW)):
        if extract in delivery:
            known = warehouse.table(table).select(F.col(id_col).alias("id"))
            conflicts.append(conflicting_ids(delivery[extract].join(known, "id", "left_anti"), row, extract))
    held_out = materialize(reduce(DataFrame.unionByName, conflicts), "conflicts") if conflicts else None
    if conflicts:
        listed = warehouse.quarantine().select("table_name", "id")
        append(QUARANTINE, "conflicting_ids", held_out.join(listed, ["table_name", "id"], "left_anti"))
    if "patients" in delivery:
        append(CLINICAL, "patient_dim", build_patient_dim(
            delivery["patients"], lookups, existing=warehouse.table("patient_dim"), quarantine=held_out,
            lookup_rows=rows, only_new=True))
    if "encounters" in delivery:
        append(CLINICAL, "encounter_dim", build_encounter_dim(
            delivery["encounters"], warehouse.table("patient_dim"), lookups, existing=warehouse.table("encounter_dim"),
            quarantine=held_out, lookup_rows=rows, only_new=True))
    for fact, (extract, lookup, _, _) in FACTS.items():
        if extract in delivery:
            append(CLINICAL, fact, build_event_fact(
                fact, delivery[extract], warehouse.table("patient_dim"), warehouse.table("encounter_dim"), lookups[lookup],
                existing=warehouse.table(fact), lookup_rows=rows[lookup], only_new=True))
    return appended


def latest_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, latest)``: the largest key of encounter_dim and of each fact, 0 when empty."""
    return reduce(DataFrame.unionByName, [
        tables[name].agg(F.coalesce(F.max(f"{name}_key" if name in FACTS else "encounter_key"), F.lit(0)).cast("bigint").alias("latest"))
        .select(F.lit(name).alias("table_name"), "latest") for name in ("encounter_dim", *FACT_NAMES)])


def touched_patients(tables: dict[str, DataFrame], latest: dict[str, int]) -> DataFrame:
    """``patient_key`` of every patient with visits, or visits with events, that have keys after ``latest``."""
    visits = tables["encounter_dim"]
    events = reduce(DataFrame.unionByName, [tables[f].where(F.col(f"{f}_key") > latest[f]).select("encounter_key") for f in FACT_NAMES])
    with_events = visits.join(maybe_broadcast(materialize(events.distinct(), "touched")), "encounter_key", "left_semi")
    return (visits.where(F.col("encounter_key") > latest["encounter_dim"]).select("patient_key")
            .unionByName(with_events.select("patient_key")).distinct())


def refresh_features(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Bring the feature table up to date with the loads since it was last written.

    Loads only add rows, so keys tell what is new.  A new visit can change the
    outcome of the same patient's other visits, and a new event the features of
    its visit: all visits of the patients concerned are computed again, and other
    rows are copied.  The new version is published only when complete, so readers
    never see a half-written table.
    """
    tables = warehouse.tables()
    current = materialize(latest_keys(tables), "latest_keys")
    latest = dict(warehouse.store.read(READMISSION, FEATURED).collect())
    patients = maybe_broadcast(materialize(touched_patients(tables, latest), "touched"))
    visits = materialize(tables["encounter_dim"].join(patients, "patient_key", "left_semi"), "touched")
    keys = maybe_broadcast(visits.select("encounter_key"))
    touched = tables | {"encounter_dim": visits} | {f: tables[f].join(keys, "encounter_key", "left_semi") for f in FACT_NAMES}
    recomputed = build_feature_table(touched, warehouse.lookup_rows())
    kept = tables["encounter_fact"].join(keys, "encounter_key", "left_anti")
    warehouse.store.replace(READMISSION, "encounter_fact", recomputed.unionByName(kept.select(*recomputed.columns)))
    warehouse.store.replace(READMISSION, FEATURED, current)
    return warehouse.table("encounter_fact")


__all__ = ["Warehouse", "build_warehouse", "load_delivery", "refresh_features",
           "build_feature_table", "validate", "WAREHOUSE_TABLES", "CODE_LOOKUPS", "LABEL_LOOKUPS"]
