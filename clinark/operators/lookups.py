"""The twelve lookups of the clinical warehouse.

Label lookups (gender, race, ethnicity, encounter class, organization,
provider, payer) hold ``(<name>_key, description)``; code lookups (diagnosis,
encounter code, medication, procedure, reason code) hold
``(<name>_key, code, description)``.  Every lookup has the member
``0 / 'Unknown'``, which rows with a NULL or unmatched value point at.  Loads
are insert-only: new values get keys after the current maximum, numbered in
binary order of the value, and existing members never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .joins import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS
from .keys import assign_keys

BUNDLE_SCHEMA = "lookup string, key int, code string, description string"

UNKNOWN = "Unknown"

# Label lookups: lookup name -> (source extract, source column).
LABEL_LOOKUPS = {
    "gender_dim": ("patients", "gender"),
    "race_dim": ("patients", "race"),
    "ethnicity_dim": ("patients", "ethnicity"),
    "encounter_class_dim": ("encounters", "encounterclass"),
}

# Code lookups: lookup name -> (source extract, code column, description column, row filter column).
CODE_LOOKUPS = {
    "diagnosis_dim": ("conditions", "code", "description", None),
    "medication_dim": ("medications", "code", "description", None),
    "procedure_dim": ("procedures", "code", "description", None),
    # Encounter codes count only on rows whose class is known.
    "encounter_code_dim": ("encounters", "code", "description", "encounterclass"),
    "reason_code_dim": ("encounters", "reasoncode", "reasondescription", None),
}

# Party lookups: lookup name -> encounter column holding the party id.
PARTY_LOOKUPS = {
    "organization_dim": "organization",
    "provider_dim": "provider",
    "payer_dim": "payer",
}


def key_column(lookup_name: str) -> str:
    """``gender_dim`` -> ``gender_key``."""
    return lookup_name[: -len("_dim")] + "_key"


def _candidate_rows(sources: dict[str, DataFrame], names: list[str], populate_parties: bool) -> DataFrame | None:
    """``(lookup, code, description)`` candidate rows, one scan per extract.

    For label lookups ``code`` is the value itself and ``description`` NULL.
    """
    per_extract: dict[str, list[str]] = {}
    for name in names:
        if name in LABEL_LOOKUPS:
            extract, column = LABEL_LOOKUPS[name]
            per_extract.setdefault(extract, []).append(f"'{name}', `{column}`, cast(null as string)")
        elif name in CODE_LOOKUPS:
            extract, code_col, description_col, require_col = CODE_LOOKUPS[name]
            code = f"`{code_col}`" if not require_col else \
                f"case when `{require_col}` is not null then `{code_col}` end"
            per_extract.setdefault(extract, []).append(f"'{name}', {code}, `{description_col}`")
        elif name in PARTY_LOOKUPS and populate_parties:
            per_extract.setdefault("encounters", []).append(
                f"'{name}', `{PARTY_LOOKUPS[name]}`, cast(null as string)")
    frames = []
    for extract, rows in per_extract.items():
        if extract not in sources:
            continue
        stacked = F.expr(f"stack({len(rows)}, {', '.join(rows)})").alias("lookup", "code", "description")
        frames.append(sources[extract].select(stacked))
    if not frames:
        return None
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def seed_bundle(spark: SparkSession, names=None) -> DataFrame:
    """The key-0 member of every lookup, as bundle rows."""
    rows = [(name, 0, UNKNOWN if name in CODE_LOOKUPS else None, UNKNOWN) for name in (names or LOOKUP_NAMES)]
    return spark.createDataFrame(rows, BUNDLE_SCHEMA)


def lookup_rows(bundle: DataFrame) -> dict[str, int]:
    """Rows of each lookup, or as many as its text would fill at the widest that a broadcast allows."""
    width = BROADCAST_MAX_BYTES // BROADCAST_MAX_ROWS
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in ("code", "description")), F.lit(0))
    return dict(bundle.groupBy("lookup").agg(F.greatest(F.count("*"), F.ceil(F.sum(size) / width))).collect())


def build_lookup_bundle(sources: dict[str, DataFrame], existing: DataFrame | None = None,
                        populate_parties: bool = False, only_new: bool = False,
                        names: tuple[str, ...] | None = None) -> DataFrame:
    """Build (or extend) lookups together, as one bundle ``(lookup, key, code, description)``.

    Every extract is scanned once for all of its lookups, and one aggregation
    gives each lookup's distinct codes with their canonical description.  The
    new members of all lookups are ranked together by lookup and code, and
    numbered from there after each lookup's current maximum key.  ``existing``
    is a bundle; with ``only_new`` just the added members are returned.
    """
    spark = next(iter(sources.values())).sparkSession
    buildable = sources_needed(sources, populate_parties)
    names = [n for n in (names or LOOKUP_NAMES) if n in buildable]
    current = existing if existing is not None else seed_bundle(spark)
    empty = current.limit(0)
    candidates = _candidate_rows(sources, names, populate_parties)
    if candidates is None:
        return empty if only_new else current
    is_code = F.col("lookup").isin(*CODE_LOOKUPS)
    present = current.where(F.col("lookup").isin(*names)).select(
        "lookup", F.when(is_code, F.col("code")).otherwise(F.col("description")).alias("code"), "key")
    distinct = (candidates.where(F.col("code").isNotNull()).groupBy("lookup", "code")
                .agg(F.min("description").alias("description")))
    known = present.select("lookup", "code")
    new = distinct.join(F.broadcast(known) if existing is None else known, ["lookup", "code"], "left_anti")
    ranked = assign_keys(new, ["lookup", "code"], "rank")
    # One row per lookup: the rank its new members start at, and its largest key so far.
    starts = (ranked.groupBy("lookup").agg(F.min("rank").alias("first"))
              .join(present.groupBy("lookup").agg(F.max("key").alias("latest")), "lookup", "left"))
    keyed = ranked.join(F.broadcast(starts), "lookup").withColumn(
        "key", F.coalesce("latest", F.lit(0)) + F.col("rank") - F.col("first") + 1)
    added = keyed.select("lookup", F.col("key").cast("int").alias("key"),
                         F.when(is_code, F.col("code")).alias("code"),
                         F.when(is_code, F.col("description")).otherwise(F.col("code")).alias("description"))
    return added if only_new else current.unionByName(added)


def build_lookups(sources: dict[str, DataFrame], existing: dict[str, DataFrame] | None = None,
                  populate_parties: bool = False, only_new: bool = False,
                  names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Build (or extend) lookups, each in its own shape (see ``build_lookup_bundle``)."""
    spark = next(iter(sources.values())).sparkSession
    bundle_existing = None
    if existing:
        present = {n: existing[n] for n in LOOKUP_NAMES if existing.get(n) is not None}
        bundle_existing = to_bundle(present).unionByName(
            seed_bundle(spark, [n for n in LOOKUP_NAMES if n not in present])) if present else None
    bundle = build_lookup_bundle(sources, bundle_existing, populate_parties, only_new, names)
    wanted = [n for n in LOOKUP_NAMES if n in (names or LOOKUP_NAMES) or n in PARTY_LOOKUPS]
    return {name: from_bundle(bundle, name) for name in wanted}


def sources_needed(sources: dict[str, DataFrame], populate_parties: bool) -> set[str]:
    """Lookups that can be built from the given extracts."""
    out = set()
    for name, (extract, _) in LABEL_LOOKUPS.items():
        if extract in sources:
            out.add(name)
    for name, (extract, *_rest) in CODE_LOOKUPS.items():
        if extract in sources:
            out.add(name)
    if "encounters" in sources and populate_parties:
        out.update(PARTY_LOOKUPS)
    return out


LOOKUP_NAMES = tuple(LABEL_LOOKUPS) + tuple(CODE_LOOKUPS) + tuple(PARTY_LOOKUPS)


def party_members(lookups: dict[str, DataFrame]) -> DataFrame:
    """The three party lookups as one table ``(lookup, key, description)``."""
    frames = [lookups[name].select(F.lit(name).alias("lookup"),
                                   F.col(key_column(name)).cast("int").alias("key"),
                                   F.col("description"))
              for name in PARTY_LOOKUPS]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def to_bundle(lookups: dict[str, DataFrame]) -> DataFrame:
    """All lookups as one table ``(lookup, key, code, description)``.

    Label lookups have no code column; their ``code`` is NULL.  Lookups are
    small (one row per code or category), so they are stored together and a
    single lookup is a filtered scan of the bundle.
    """
    frames = []
    for name, df in lookups.items():
        code = F.col("code") if name in CODE_LOOKUPS else F.lit(None).cast("string")
        frames.append(df.select(F.lit(name).alias("lookup"), F.col(key_column(name)).cast("int").alias("key"),
                                code.alias("code"), F.col("description")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def from_bundle(bundle: DataFrame, name: str) -> DataFrame:
    """One lookup, in its own shape, from the bundle."""
    rows = bundle.where(F.col("lookup") == name)
    if name in CODE_LOOKUPS:
        return rows.select(F.col("key").alias(key_column(name)), "code", "description")
    return rows.select(F.col("key").alias(key_column(name)), "description")
