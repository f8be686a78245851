"""Working state of jobs that run over a folder of extracts: staging, warehouse and champion.

Many jobs need the same warehouse.  It is built once per source folder, and every
later job scans the published tables.  By default they are published under the
application's scratch folder; with ``spark.clinark.home`` set, later applications
find the warehouse and the champion there and neither rebuild nor retrain.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import apply_defaults, scratch_root
from ..sources.extracts import CLINICAL_EXTRACTS, ingest_staging, read_extract, read_extracts, read_staging
from ..models.persistence import Champion, load_champion, save_champion
from ..models.training import grid_frame, summary_frame, train_models
from ..scoring.requests import dimension_mapping
from ..sources.store import TableStore, read_text, write_text
from .warehouse import READMISSION, Warehouse, build_warehouse

_LOCK = threading.RLock()
HOME = "spark.clinark.home"


def _slug(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]


def work_store(spark: SparkSession, source_dir: str, purpose: str) -> TableStore:
    """A table store for one source folder and purpose.

    It belongs to this application, unless the setting ``spark.clinark.home``
    names a folder: what is built there stays for later applications.
    """
    root = (spark.conf.get(HOME, None) or scratch_root(spark)).rstrip("/")
    return TableStore(spark, f"{root}/{purpose}-{_slug(source_dir.rstrip('/'), purpose)}")


def sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five clinical extracts of ``source_dir`` with declared schemas."""
    apply_defaults(spark)
    return read_extracts(spark, source_dir, CLINICAL_EXTRACTS)


def extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return read_extract(spark, source_dir, name)


def staging(spark: SparkSession, source_dir: str) -> TableStore:
    """The store whose staging tables hold the five extracts, filled on first use."""
    apply_defaults(spark)
    with _LOCK:
        store = work_store(spark, source_dir, "staging")
        if not all(store.exists("staging", name) for name in CLINICAL_EXTRACTS):
            ingest_staging(spark, source_dir, store)
        return store


def warehouse(spark: SparkSession, source_dir: str, purpose: str = "warehouse") -> Warehouse:
    """The published warehouse of ``source_dir``, built on first use.

    A build publishes the feature table last, so its presence means the
    whole build committed; a build that stopped part-way is simply redone.
    Any other ``purpose`` (a warehouse that later loads change) starts as a
    fork of the built one, sharing its files.
    """
    with _LOCK:
        store = work_store(spark, source_dir, purpose)
        if not store.exists(READMISSION, "encounter_fact"):
            if purpose == "warehouse":
                build_warehouse(spark, read_staging(staging(spark, source_dir)), store)
            else:
                store = warehouse(spark, source_dir).store.fork(store.root)
        return Warehouse(store)


def champion(spark: SparkSession, source_dir: str, path: str | None = None, parallelism: int = 8) -> Champion:
    """The saved champion of ``source_dir``'s feature table, trained on first use.

    ``path`` names the folder it is saved in, where later applications find it
    with its tuning results and use it without training; by default it is one
    of this application's.  Training writes a new version and then a pointer
    file naming it; only a version named by the pointer is ever loaded, so a
    stopped training run leaves nothing half-saved behind the pointer.
    """
    with _LOCK:
        folder = (path or f"{work_store(spark, source_dir, 'models').root}/champion").rstrip("/")
        current = read_text(spark, f"{folder}/CURRENT")
        if current is None:
            wh = warehouse(spark, source_dir)
            tuned, best = train_models(wh.table("encounter_fact"), parallelism=parallelism)
            current = f"v-{uuid.uuid4().hex}"
            save_champion(best.model, dimension_mapping(wh.lookups()), summary_frame(spark, tuned, best),
                          f"{folder}/{current}", grid_frame(spark, tuned))
            write_text(spark, f"{folder}/CURRENT", current)
        return load_champion(spark, f"{folder}/{current.strip()}")
