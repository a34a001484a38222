"""The event envelope: its schema, and JSON decoding, encoding and flattening.

Every message body is one JSON object with eleven string fields and a nested
``Transaction`` record.  Decoding keeps every row: a body that is not one JSON
object, or whose values do not fit the declared types, is flagged ``is_corrupt``
instead of being dropped, so that counts over the log stay whole.

All work here is built-in Spark expressions (``from_json``/``to_json``), so it
runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The envelope's string fields, in the producer's order.
ENVELOPE_STRING_FIELDS = [
    "customerid",
    "datacontenttype",
    "id",
    "producttype",
    "source",
    "specversion",
    "subject",
    "time",
    "traceid",
    "traceparent",
    "type",
]

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("BaseAmount", T.IntegerType(), True),
        T.StructField("CustomerAmount", T.IntegerType(), True),
        T.StructField("Date", T.StringType(), True),
    ]
)

ENVELOPE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in ENVELOPE_STRING_FIELDS]
    + [T.StructField("Transaction", TRANSACTION_SCHEMA, True)]
)

ENVELOPE_FIELDS = [f.name for f in ENVELOPE_SCHEMA.fields]

CORRUPT_FIELD = "_corrupt"


def _with_corrupt_field(schema: T.StructType) -> T.StructType:
    if CORRUPT_FIELD in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField(CORRUPT_FIELD, T.StringType(), True)])


def parse_envelope(body: Column, schema: T.StructType = ENVELOPE_SCHEMA, mode: str = "PERMISSIVE") -> Column:
    """The parsed struct of ``body`` with an extra ``_corrupt`` field.

    ``PERMISSIVE`` keeps malformed rows (``_corrupt`` holds the raw text);
    ``FAILFAST`` raises on the first malformed body.
    """
    if mode not in ("PERMISSIVE", "FAILFAST"):
        raise ValueError("mode must be PERMISSIVE or FAILFAST")
    return F.from_json(
        body,
        _with_corrupt_field(schema),
        {"mode": mode, "columnNameOfCorruptRecord": CORRUPT_FIELD},
    )


def corrupt_flag(parsed: Column) -> Column:
    """True when a parsed body is unusable.

    Null, empty and blank bodies parse to a null struct without a corrupt
    record; anything else that fails keeps its text in ``_corrupt``.
    """
    return parsed.isNull() | parsed[CORRUPT_FIELD].isNotNull()


def decode(
    df: DataFrame,
    body_col: str = "body",
    schema: T.StructType = ENVELOPE_SCHEMA,
    mode: str = "PERMISSIVE",
    keep: list[str] | None = None,
) -> DataFrame:
    """Decode ``body_col`` into the envelope's typed columns plus ``is_corrupt``.

    ``keep`` names input columns to carry in front (all input columns when
    omitted, the body included).  The parse is wrapped in a one-element
    ``explode`` so the optimizer evaluates ``from_json`` once even when later
    filters and projections both refer to its fields.
    """
    keep = df.columns if keep is None else keep
    parsed = F.explode(F.array(parse_envelope(F.col(body_col), schema, mode))).alias("_env")
    staged = df.select(*[F.col(c) for c in keep], parsed)
    fields = [F.col("_env")[f.name].alias(f.name) for f in schema.fields]
    return staged.select(*[F.col(c) for c in keep], *fields, corrupt_flag(F.col("_env")).alias("is_corrupt"))


def encode(df: DataFrame, body_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Serialize the envelope columns of ``df`` as one JSON body per row.

    All twelve keys are written; nulls become JSON ``null`` and ``Transaction``
    is a nested object (or ``null``).
    """
    keep = [] if keep is None else keep
    return df.select(*[F.col(c) for c in keep], envelope_json(*[F.col(c) for c in ENVELOPE_FIELDS]).alias(body_col))


def envelope_json(*fields: Column) -> Column:
    """``to_json`` of the envelope struct built from the twelve columns in order."""
    named = [c.alias(n) for c, n in zip(fields, ENVELOPE_FIELDS)]
    return F.to_json(F.struct(*named), {"ignoreNullFields": "false"})


def snake_case(name: str) -> str:
    """``CustomerAmount`` -> ``customer_amount``; already-lower names stay as they are."""
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return s.lower()


def flat_columns(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """(path, flat name) pairs for every leaf of a nested struct schema."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        path = f"{prefix}.{f.name}" if prefix else f.name
        path_sql = ".".join(f"`{p}`" for p in path.split("."))
        if isinstance(f.dataType, T.StructType):
            for sub_path, sub_name in flat_columns(f.dataType, path):
                out.append((sub_path, sub_name))
        else:
            out.append((path_sql, "_".join(snake_case(p) for p in path.split("."))))
    return out


def flatten(df: DataFrame, struct_cols: list[str] | None = None) -> DataFrame:
    """Expand nested struct columns into scalar columns with snake-case names.

    ``Transaction.BaseAmount`` becomes ``transaction_base_amount``; a null struct
    gives nulls.  Top-level scalar columns keep their names.  Two leaves that
    would get the same name raise ``ValueError`` instead of overwriting.
    """
    schema = df.schema
    struct_cols = (
        [f.name for f in schema.fields if isinstance(f.dataType, T.StructType)]
        if struct_cols is None
        else struct_cols
    )
    cols: list[Column] = []
    seen: dict[str, str] = {}
    for f in schema.fields:
        if f.name in struct_cols:
            leaves = flat_columns(T.StructType([f]))
        else:
            leaves = [(f"`{f.name}`", f.name)]
        for path, name in leaves:
            if name in seen:
                raise ValueError(f"flattened name {name!r} comes from both {seen[name]} and {path}")
            seen[name] = path
            cols.append(F.expr(path).alias(name))
    return df.select(*cols)


def normalize_customer(customerid: Column) -> Column:
    """The customer key: surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(customerid, r"^\s+|\s+$", ""))


def is_blank(c: Column) -> Column:
    """Null, or only white space."""
    return c.isNull() | F.regexp_replace(c, r"\s", "").eqNullSafe(F.lit(""))
