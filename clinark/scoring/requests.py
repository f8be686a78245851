"""Scoring requests: parsing, category mappings, encoding and feature layout.

A request body is a JSON object with any of the model's 22 inputs.  Bodies
are parsed into Spark's VARIANT type on the JVM, which keeps each value's
JSON type, so the acceptance rules below are plain column expressions, with no
Python per row:

- integer fields (age and the three counts) take JSON integers, numbers with
  a zero fraction (3.0), true/false as 1/0, and strings of an optional sign
  and digits with white space around them; anything else (45.5, "five")
  rejects the request;
- boolean fields take true/false, the integers 0/1, and the strings true,
  false, t, f, yes, no, y, n, on, off, 1, 0 in any case;
- gender, race and ethnicity must be JSON strings and are kept exactly.

Absent or null fields are NULL; unknown keys are ignored.  A body that is not
a JSON object rejects the request with the error ``body``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.features import FEATURES
from ..sources.scratch import materialize as write_once

INT_FIELDS = ("age", "chronic_dx_count", "num_meds", "num_procedures")
STRING_FIELDS = ("gender", "race", "ethnicity")

# Request fields in model order: the feature names with age and the three
# category labels in place of age_at_encounter and the three lookup keys.
_RENAMED = {"age_at_encounter": "age", "gender_key": "gender", "race_key": "race", "ethnicity_key": "ethnicity"}
REQUEST_FIELDS = tuple(_RENAMED.get(name, name) for name in FEATURES)
BOOL_FIELDS = tuple(f for f in REQUEST_FIELDS if f not in INT_FIELDS and f not in STRING_FIELDS)

# Strings a boolean field accepts (compared lower-cased), and their values.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

# The three scoring dimensions and the lookups that define their labels.
DIMENSIONS = (("gender", "gender_dim", "gender_key"), ("race", "race_dim", "race_key"),
              ("ethnicity", "ethnicity_dim", "ethnicity_key"))

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def _is_int_type(kind: Column) -> Column:
    return kind.isin(*_INT_TYPES)


def _parse_int(field: str) -> tuple[Column, Column]:
    """(parsed int, acceptable) for one present integer field, from its extracted columns."""
    kind, as_int, as_double = F.col(f"_t_{field}"), F.col(f"_i_{field}"), F.col(f"_d_{field}")
    digits = F.regexp_extract(F.col(f"_s_{field}"), r"^\s*([+-]?[0-9]+)\s*$", 1)
    whole = (as_double == F.floor(as_double)) & as_double.between(_INT_MIN, _INT_MAX)
    parsed = (F.when(_is_int_type(kind), as_int)
              .when((kind.startswith("DECIMAL") | (kind == "DOUBLE")) & whole, as_double.cast("bigint"))
              .when(kind == "BOOLEAN", F.col(f"_b_{field}").cast("bigint"))
              .when((kind == "STRING") & (digits != ""), digits.try_cast("bigint")))
    ok = parsed.between(_INT_MIN, _INT_MAX)
    return F.when(ok, parsed.cast("int")), F.coalesce(ok, F.lit(False))


def _parse_bool(field: str) -> tuple[Column, Column]:
    kind, as_int = F.col(f"_t_{field}"), F.col(f"_i_{field}")
    word = F.lower(F.col(f"_s_{field}"))
    parsed = (F.when(kind == "BOOLEAN", F.col(f"_b_{field}"))
              .when(_is_int_type(kind) & as_int.isin(0, 1), as_int == 1)
              .when((kind == "STRING") & word.isin(*TRUE_WORDS), F.lit(True))
              .when((kind == "STRING") & word.isin(*FALSE_WORDS), F.lit(False)))
    return parsed, parsed.isNotNull()


def _parse_string(field: str) -> tuple[Column, Column]:
    ok = F.col(f"_t_{field}") == "STRING"
    return F.when(ok, F.col(f"_s_{field}")), F.coalesce(ok, F.lit(False))


def _extractions(field: str) -> list[Column]:
    """The JSON type of a field and the typed reads its rule needs, each computed once."""
    value = F.col(f"_{field}")
    out = [_json_type(value).alias(f"_t_{field}"),
           (value.isNotNull() & ~F.is_variant_null(value)).alias(f"_p_{field}"),
           F.try_variant_get(value, "$", "string").alias(f"_s_{field}")]
    if field in INT_FIELDS or field in BOOL_FIELDS:
        out += [F.try_variant_get(value, "$", "bigint").alias(f"_i_{field}"),
                F.try_variant_get(value, "$", "boolean").alias(f"_b_{field}")]
    if field in INT_FIELDS:
        out.append(F.try_variant_get(value, "$", "double").alias(f"_d_{field}"))
    return out


END_MARK = "#end#"


def _validated(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Requests with the 22 parsed fields and ``errors`` (empty when accepted).

    Layers: the parsed body; each field's value; each field's JSON type and
    typed reads; the rules.  Every extraction is computed once and the rules
    only combine column references, which keeps the generated code of the
    fused stage small enough to compile.
    """
    # The parser stops after the first value, so the body is read as the first
    # of two list items: text behind it breaks the list or moves the second.
    listed = requests.withColumn("_list", F.try_parse_json(F.concat(F.lit("["), body_col, F.lit(f',"{END_MARK}"]'))))
    alone = (F.try_variant_get("_list", "$[1]", "string") == END_MARK) & F.variant_get("_list", "$[2]", "variant").isNull()
    parsed_body = listed.withColumn("_v", F.when(alone, F.variant_get("_list", "$[0]", "variant"))).drop("_list")
    per_field = parsed_body.select(
        *requests.columns,
        F.coalesce(_json_type(F.col("_v")).startswith("OBJECT"), F.lit(False)).alias("_is_object"),
        *[F.variant_get(F.col("_v"), f"$.{field}", "variant").alias(f"_{field}") for field in REQUEST_FIELDS])
    typed = per_field.select(*requests.columns, "_is_object",
                             *[c for field in REQUEST_FIELDS for c in _extractions(field)])
    parsed_cols, error_flags = [], []
    for field in REQUEST_FIELDS:
        present = F.col("_is_object") & F.col(f"_p_{field}")
        if field in INT_FIELDS:
            parsed, ok = _parse_int(field)
        elif field in STRING_FIELDS:
            parsed, ok = _parse_string(field)
        else:
            parsed, ok = _parse_bool(field)
        parsed_cols.append(F.when(present, parsed).alias(field))
        error_flags.append(F.when(present & ~ok, F.lit(field)))
    errors = F.when(~F.col("_is_object"), F.array(F.lit("body"))).otherwise(
        F.array_sort(F.array_compact(F.array(*error_flags))))
    return typed.select(*requests.columns, *parsed_cols, errors.alias("errors"))


def parse_requests(requests: DataFrame, body_col: str = "body",
                   materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``.

    ``accepted`` has ``request_id`` (and any other input columns except the
    body) plus the 22 typed fields; ``rejected`` keeps the input columns and
    adds ``errors``, the sorted names of the failing fields or ``['body']``.
    Every input row lands in exactly one of them, repeats included.

    The validated rows are written once to the shared scratch folder and both
    outputs read them: otherwise the optimizer re-derives the validation
    inside each split's filter, which costs several times the parse itself.
    """
    checked = _validated(requests, body_col)
    if materialize:
        checked = write_once(checked, "validated_requests")
    keep = [c for c in requests.columns if c != body_col]
    accepted = checked.where(F.size("errors") == 0).select(*keep, *REQUEST_FIELDS)
    rejected = checked.where(F.size("errors") > 0).select(*requests.columns, "errors")
    return accepted, rejected


def dimension_mapping(lookups: dict[str, DataFrame]) -> DataFrame:
    """``(dimension, label, key)``: lower-cased (untrimmed) description to key.

    Descriptions that lower-case to one label keep the largest key, so a
    source ``unknown`` and the seeded ``Unknown`` give one row.
    """
    frames = [lookups[lookup].select(F.lit(dimension).alias("dimension"),
                                     F.lower("description").alias("label"), F.col(key_col).alias("key"))
              for dimension, lookup, key_col in DIMENSIONS]
    return (reduce(DataFrame.unionByName, frames).groupBy("dimension", "label")
            .agg(F.max("key").cast("int").alias("key")))


def category_domains(mapping: DataFrame) -> DataFrame:
    """The labels scoring accepts for each dimension, ``unknown`` included."""
    return mapping.select("dimension", "label").distinct()


def encode_categories(parsed: DataFrame, mapping: DataFrame) -> DataFrame:
    """Category keys for parsed requests: lower-cased lookup, 0 when NULL or unseen.

    The mapping, one row per (dimension, label), is gathered into one map per
    dimension that every task looks labels up in, so requests are neither
    shuffled nor duplicated.
    """
    for dimension, _, key_col in DIMENSIONS:
        labels = (mapping.where(F.col("dimension") == dimension)
                  .agg(F.map_from_entries(F.collect_list(F.struct("label", "key")))).scalar())
        parsed = parsed.withColumn(key_col, F.coalesce(F.element_at(labels, F.lower(F.col(dimension))), F.lit(0)).cast("int"))
    return parsed


def request_feature_array(encoded: DataFrame) -> Column:
    """The 22 model inputs of an encoded request as ``array<int>``, in model order."""
    items = []
    for feature, field in zip(FEATURES, REQUEST_FIELDS):
        if field in STRING_FIELDS:
            items.append(F.col(feature))
        elif field in INT_FIELDS:
            items.append(F.coalesce(F.col(field), F.lit(0)))
        else:
            items.append(F.when(F.col(field), 1).otherwise(0))
    return F.array(*[c.cast("int") for c in items])


def request_features(parsed: DataFrame, mapping: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """``(request_id, features array<int>)`` with defaults filled."""
    encoded = encode_categories(parsed, mapping)
    return encoded.select(*keep, request_feature_array(encoded).alias("features"))
