"""Raw clinical extracts: declared schemas, readers and the staging layer.

The warehouse load reads five extracts (patients, encounters, conditions,
medications, procedures).  Each has a declared schema naming only the columns
the load uses; readers select those columns by name, whatever their case, and
cast them to the declared types.  Ids and codes are always text, so leading
zeros and spaces survive exactly as delivered.  Staging tables keep every
delivered column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .store import TableStore, list_children, path_exists

S, D, TS, DBL = T.StringType(), T.DateType(), T.TimestampType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ENCOUNTER_FIELDS = (
    ("id", S), ("start", TS), ("stop", TS), ("patient", S), ("organization", S),
    ("provider", S), ("payer", S), ("encounterclass", S), ("code", S), ("description", S),
    ("base_encounter_cost", DBL), ("total_claim_cost", DBL), ("payer_coverage", DBL),
    ("reasoncode", S), ("reasondescription", S),
)

# Columns the warehouse reads from each extract, in declared order.
EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("id", S), ("birthdate", D), ("gender", S), ("race", S), ("ethnicity", S)),
    "encounters": _schema(*ENCOUNTER_FIELDS),
    "conditions": _schema(("start", D), ("stop", D), ("patient", S), ("encounter", S),
                          ("code", S), ("description", S)),
    "medications": _schema(("start", TS), ("stop", TS), ("patient", S), ("encounter", S),
                           ("code", S), ("description", S)),
    "procedures": _schema(("start", TS), ("stop", TS), ("patient", S), ("encounter", S),
                          ("code", S), ("description", S)),
}

# The five extracts a warehouse build needs, in load order.
CLINICAL_EXTRACTS = ("patients", "encounters", "conditions", "medications", "procedures")

# Other inputs: a later encounters delivery, the payer and provider reference
# lists and the raw bodies posted to the scoring service.
OTHER_SCHEMAS: dict[str, T.StructType] = {
    "encounter_updates": _schema(*ENCOUNTER_FIELDS),
    "payers": _schema(("id", S), ("name", S), ("ownership", S)),
    "providers": _schema(("id", S), ("name", S), ("speciality", S)),
    "organizations": _schema(("id", S), ("name", S)),
    "score_requests": _schema(("request_id", T.LongType()), ("received_at", TS), ("body", S)),
}

ALL_SCHEMAS = {**EXTRACT_SCHEMAS, **OTHER_SCHEMAS}


def conform_columns(df: DataFrame, schema: T.StructType, keep_rest: bool = False) -> DataFrame:
    """Select the declared columns by case-insensitive name and cast them.

    A declared column missing from ``df`` is an error.  Extra columns are
    dropped, or follow unchanged with ``keep_rest``.  Casts of text to ids or
    codes keep the text exactly.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"extract lacks declared columns {missing}; it has {df.columns}")
    out = []
    for f in schema.fields:
        source = df[by_lower[f.name.lower()]]
        source_type = df.schema[by_lower[f.name.lower()]].dataType
        if source_type == f.dataType:
            out.append(source.alias(f.name))
        elif isinstance(f.dataType, T.StringType) and not isinstance(source_type, T.StringType):
            raise TypeError(
                f"column {f.name} arrived as {source_type.simpleString()}; ids and codes must be "
                "delivered as text (a numeric type has already lost leading zeros)")
        else:
            out.append(source.cast(f.dataType).alias(f.name))
    if keep_rest:
        declared = {f.name.lower() for f in schema.fields}
        out += [df[c] for c in df.columns if c.lower() not in declared]
    return df.select(*out)


def extract_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_extract(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
                 schema: T.StructType | None = None, keep_rest: bool = False, **csv_options) -> DataFrame:
    """Read one extract ``<source_dir>/<name>.<fmt>`` with its declared schema.

    With ``keep_rest`` columns that the schema does not name follow as delivered.
    """
    schema = schema or ALL_SCHEMAS[name]
    path = extract_path(source_dir, name, fmt)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        raw = read_csv_text(spark, path, **csv_options)
    else:
        raise ValueError(f"unsupported extract format {fmt!r}")
    return conform_columns(raw, schema, keep_rest)


def read_csv_text(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a CSV with a header, every column as text (casts come later, by name).

    A schema given to Spark's CSV reader binds by position, and inference
    turns ``007`` into 7, so both are avoided for declared tables.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    reader = reader.option("mode", "PERMISSIVE").option("multiLine", options.pop("multiLine", False))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Scan a CSV: with ``schema`` the named columns are cast by header name;
    without one, names come from the header and types are inferred."""
    if schema is not None:
        return conform_columns(read_csv_text(spark, path, **options), schema)
    reader = spark.read.option("header", True).option("inferSchema", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def find_extracts(spark: SparkSession, source_dir: str, fmt: str) -> list[str]:
    """Table names of the ``*.<fmt>`` entries directly in ``source_dir`` (not recursive)."""
    suffix = f".{fmt}"
    return sorted(child[: -len(suffix)] for child in list_children(spark, source_dir)
                  if child.endswith(suffix) and not child.startswith((".", "_")))


def ingest_staging(spark: SparkSession, source_dir: str, store: TableStore,
                   names: tuple[str, ...] = CLINICAL_EXTRACTS, fmt: str = "parquet",
                   layer: str = "staging", **csv_options) -> DataFrame:
    """Store each extract, row for row, as ``<layer>.<name>``; return row counts.

    Columns of declared extracts get their declared types, and all others are
    stored as delivered.  Any other ``*.<fmt>`` file named in ``names`` is read
    as is (CSV with inferred types).  Every rerun replaces the staging tables.
    Fails when none of the extracts exists.
    """
    present = [n for n in names if path_exists(spark, extract_path(source_dir, n, fmt))]
    if not present:
        raise FileNotFoundError(f"no {fmt} extract of {list(names)} in {source_dir}")
    counts = []
    for name in present:
        if name in ALL_SCHEMAS:
            df = read_extract(spark, source_dir, name, fmt, keep_rest=True, **csv_options)
        elif fmt == "csv":
            df = read_csv(spark, extract_path(source_dir, name, fmt), **csv_options)
        else:
            df = spark.read.format(fmt).load(extract_path(source_dir, name, fmt))
        store.replace(layer, name, df)
        counts.append((name, store.count(layer, name)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def ingest_directory(spark: SparkSession, source_dir: str, store: TableStore, fmt: str = "csv",
                     layer: str = "staging", **options) -> DataFrame:
    """Stage every ``*.<fmt>`` file directly in ``source_dir`` as a table named by its stem.

    Declared extracts get their declared schema, other files keep the
    header's names with inferred types.  Not recursive; fails when the folder
    holds no such file.
    """
    names = tuple(find_extracts(spark, source_dir, fmt))
    if not names:
        raise FileNotFoundError(f"no *.{fmt} file in {source_dir}")
    return ingest_staging(spark, source_dir, store, names=names, fmt=fmt, layer=layer, **options)


def read_staging(store: TableStore, names: tuple[str, ...] = CLINICAL_EXTRACTS,
                 layer: str = "staging") -> dict[str, DataFrame]:
    """Staging tables with the columns that the warehouse load uses."""
    return {name: conform_columns(store.read(layer, name), ALL_SCHEMAS[name]) for name in names}


def read_extracts(spark: SparkSession, source_dir: str,
                  names: tuple[str, ...] = CLINICAL_EXTRACTS, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The named extracts as DataFrames with declared schemas (no copy made)."""
    return {name: read_extract(spark, source_dir, name, fmt) for name in names}
