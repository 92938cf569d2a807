"""Transaction-event contract checks over raw topic records.

A raw record is bytes at a source position. The contract (one JSON object,
fixed nested fields, no unknown keys, typed and range-checked values) is
expressed as column expressions over Spark's VARIANT type, so a message is
parsed once and every check runs in the JVM. The result keeps one row per
distinct source position and never drops a row for bad content: invalid
messages carry the sorted list of violated field paths (``$`` for the whole
payload) and go on to the dead-letter table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import MICROS_PER_MINUTE, strip_ws

POSITION = ["topic", "partition", "offset"]

# Allowed values of the enumerated fields, matched exactly (case matters).
CURRENCIES = ["INR", "USD", "EUR", "GBP", "SGD"]
PAYMENT_CHANNELS = ["card", "upi", "wallet", "bank_transfer"]
TRUST_STATUSES = ["known", "new", "deny_listed"]
AUTH_METHODS = ["pin", "otp", "biometric", "3ds", "password"]
AUTH_RESULTS = ["success", "failure", "challenged"]
EVENT_TYPES = ["transaction.created"]
SCHEMA_VERSIONS = ["1.0"]

# Patterns of the contract's string kinds.
ID_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9._:-]*$"
CATEGORY_PATTERN = r"^[a-z][a-z0-9_]*$"
ISO_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?"
    r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"
)
IPV4_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{IPV4_OCTET}(\.{IPV4_OCTET}){{3}}$"
_H = r"[0-9A-Fa-f]{1,4}"
_V4 = rf"{IPV4_OCTET}(\.{IPV4_OCTET}){{3}}"
IPV6_PATTERN = (
    "^("
    rf"({_H}:){{7}}{_H}"
    rf"|({_H}:){{1,7}}:"
    rf"|({_H}:){{1,6}}:{_H}"
    rf"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    rf"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    rf"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    rf"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    rf"|{_H}:(:{_H}){{1,6}}"
    rf"|:((:{_H}){{1,7}}|:)"
    rf"|({_H}:){{6}}{_V4}"
    rf"|::(ffff(:0{{1,4}})?:)?{_V4}"
    rf"|({_H}:){{1,5}}:{_V4}"
    rf"|({_H}:){{1,4}}:({_H}:)?{_V4}"
    rf"|({_H}:){{1,3}}:({_H}:){{0,2}}{_V4}"
    rf"|({_H}:){{1,2}}:({_H}:){{0,3}}{_V4}"
    rf"|{_H}::({_H}:){{0,4}}{_V4}"
    ")$"
)

NON_FINITE_TOKEN = r"([:\[,]\s*)(-?Infinity|NaN)(?=\s*[,}\]])"

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
NUMBER_TYPES = INTEGER_TYPES + ["FLOAT", "DOUBLE"]
MAX_AMOUNT_MINOR = 10**15
MAX_CLOCK_SKEW_MICROS = 5 * MICROS_PER_MINUTE


@dataclass(frozen=True)
class Field:
    """One leaf of the event contract: dotted path, kind and kind parameters."""

    path: str
    kind: str
    allowed: tuple = ()
    low: float | None = None
    high: float | None = None


OBJECTS = {
    "": ["event_id", "event_type", "schema_version", "event_time", "transaction"],
    "transaction": [
        "transaction_id", "customer_id", "account_id", "amount_minor", "currency",
        "merchant", "payment_channel", "device", "ip_address", "location",
        "authentication", "transaction_time",
    ],
    "transaction.merchant": ["merchant_id", "name", "category"],
    "transaction.device": ["device_id", "trust_status"],
    "transaction.location": ["city", "country", "latitude", "longitude"],
    "transaction.authentication": ["method", "result", "failed_attempts_last_10m"],
}

FIELDS = [
    Field("event_id", "id"),
    Field("event_type", "enum", tuple(EVENT_TYPES)),
    Field("schema_version", "enum", tuple(SCHEMA_VERSIONS)),
    Field("event_time", "time"),
    Field("transaction.transaction_id", "id"),
    Field("transaction.customer_id", "id"),
    Field("transaction.account_id", "id"),
    Field("transaction.amount_minor", "int", low=1, high=MAX_AMOUNT_MINOR),
    Field("transaction.currency", "enum", tuple(CURRENCIES)),
    Field("transaction.merchant.merchant_id", "id"),
    Field("transaction.merchant.name", "text"),
    Field("transaction.merchant.category", "category"),
    Field("transaction.payment_channel", "enum", tuple(PAYMENT_CHANNELS)),
    Field("transaction.device.device_id", "id"),
    Field("transaction.device.trust_status", "enum", tuple(TRUST_STATUSES)),
    Field("transaction.ip_address", "ip"),
    Field("transaction.location.city", "text"),
    Field("transaction.location.country", "text"),
    Field("transaction.location.latitude", "float", low=-90.0, high=90.0),
    Field("transaction.location.longitude", "float", low=-180.0, high=180.0),
    Field("transaction.authentication.method", "enum", tuple(AUTH_METHODS)),
    Field("transaction.authentication.result", "enum", tuple(AUTH_RESULTS)),
    Field("transaction.authentication.failed_attempts_last_10m", "int", low=0, high=1000),
    Field("transaction.transaction_time", "time"),
]


def _col_name(prefix: str, path: str) -> str:
    return prefix + (path.replace(".", "__") if path else "root")


def _parent_and_key(path: str) -> tuple[str, str]:
    return tuple(path.rsplit(".", 1)) if "." in path else ("", path)


def _string_check(kind: str, value: Column) -> Column:
    """True when a trimmed string satisfies its kind's constraints."""
    n = F.length(value)
    if kind == "id":
        return (n >= 1) & (n <= 64) & value.rlike(ID_PATTERN)
    if kind == "text":
        return (n >= 1) & (n <= 120)
    if kind == "category":
        return (n >= 1) & (n <= 64) & value.rlike(CATEGORY_PATTERN)
    raise ValueError(kind)


def _field_ok(field: Field) -> Column:
    """True when the extracted leaf columns of ``field`` hold a valid value."""
    typ = F.col(_col_name("t_", field.path))
    raw = F.col(_col_name("s_", field.path))
    num = F.col(_col_name("n_", field.path))
    is_string = typ == F.lit("STRING")
    if field.kind in ("id", "text", "category"):
        ok = is_string & _string_check(field.kind, raw)
    elif field.kind == "enum":
        ok = is_string & raw.isin(list(field.allowed))
    elif field.kind == "time":
        ok = is_string & raw.rlike(ISO_TIME_PATTERN) & F.try_to_timestamp(raw).isNotNull()
    elif field.kind == "ip":
        ok = is_string & (raw.rlike(IPV4_PATTERN) | raw.rlike(IPV6_PATTERN))
    elif field.kind == "int":
        ok = typ.isin(INTEGER_TYPES) & (num >= F.lit(field.low)) & (num <= F.lit(field.high))
    elif field.kind == "float":
        finite = ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
        ok = ((typ.isin(NUMBER_TYPES) | typ.startswith("DECIMAL")) & finite
              & (num >= F.lit(field.low)) & (num <= F.lit(field.high)))
    else:
        raise ValueError(field.kind)
    present = typ.isNotNull() & (typ != F.lit("VOID"))
    return present & F.coalesce(ok, F.lit(False))


def _prefixer(path: str):
    prefix = "" if path == "" else path + "."
    return lambda key: F.concat(F.lit(prefix), key)


def with_contract_errors(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Add ``error_paths``: sorted distinct violated paths of the VARIANT column ``doc``.

    Each object level is cast once to ``map<string, variant>`` and each leaf is
    extracted once, in separate projections, so the checks share those values
    instead of re-walking the document per check. A child is checked only when
    its parent is an object, as a nested model is.
    """
    empty = F.array().cast("array<string>")
    # Level maps: null when the node is absent or not an object.
    maps = {"": F.try_variant_get(F.col(doc), "$", "map<string,variant>")}
    out = df.withColumn(_col_name("m_", ""), maps[""])
    for path in OBJECTS:
        if path == "":
            continue
        parent, key = _parent_and_key(path)
        node = F.col(_col_name("m_", parent))[key]
        out = out.withColumn(_col_name("m_", path), F.try_variant_get(node, "$", "map<string,variant>"))
    # Leaves: type name, string value (ids and texts trimmed) and numeric value, each extracted once.
    leaf_cols = []
    for field in FIELDS:
        parent, key = _parent_and_key(field.path)
        node = F.col(_col_name("m_", parent))[key]
        leaf_cols.append(F.schema_of_variant(node).alias(_col_name("t_", field.path)))
        text = F.try_variant_get(node, "$", "string")
        text = strip_ws(text) if field.kind in ("id", "text", "category") else text
        leaf_cols.append(text.alias(_col_name("s_", field.path)))
        num_type = "bigint" if field.kind == "int" else "double"
        leaf_cols.append(F.try_variant_get(node, "$", num_type).alias(_col_name("n_", field.path)))
    out = out.select("*", *leaf_cols)

    errors = []
    for path in OBJECTS:
        if path == "":
            continue
        parent, _ = _parent_and_key(path)
        errors.append(F.when(F.col(_col_name("m_", parent)).isNotNull()
                             & F.col(_col_name("m_", path)).isNull(), F.lit(path)))
    for field in FIELDS:
        parent, _ = _parent_and_key(field.path)
        errors.append(F.when(F.col(_col_name("m_", parent)).isNotNull() & ~_field_ok(field),
                             F.lit(field.path)))
    unknown = []
    for path, allowed in OBJECTS.items():
        level = F.col(_col_name("m_", path))
        extra = F.array_except(F.map_keys(level), F.array(*[F.lit(k) for k in allowed]))
        unknown.append(F.when(level.isNotNull(), F.transform(extra, _prefixer(path))).otherwise(empty))
    # The checks stand outside functions that take a lambda, as Spark interprets all that stands inside one, and
    # in a column of their own, as it is read more than once.
    violated = F.array_except(F.array(*errors), F.array(F.lit(None).cast("string")))
    out = out.withColumn("_found", F.array_distinct(F.concat(violated, *unknown)))
    found = F.col("_found")
    # The clock-skew rule runs only when every field is valid, like a model-level check.
    ev = F.try_to_timestamp(F.col(_col_name("s_", "event_time")))
    tx = F.try_to_timestamp(F.col(_col_name("s_", "transaction.transaction_time")))
    skew = F.unix_micros(tx) - F.unix_micros(ev) > F.lit(MAX_CLOCK_SKEW_MICROS)
    checked = (F.when(F.col(_col_name("m_", "")).isNull(), F.array(F.lit("$")))
               .when((F.size(found) == 0) & F.coalesce(skew, F.lit(False)), F.array(F.lit("$")))
               .otherwise(found))
    helper = [c for c in out.columns if c.startswith(("m_", "t_", "s_", "n_")) and c not in df.columns]
    return out.withColumn("error_paths", F.sort_array(checked)).drop("_found", *helper)


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per source position; a record fetched twice at one position counts once."""
    return messages.dropDuplicates(POSITION)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with the payload decoded as UTF-8 (null when invalid)."""
    return (messages.select(*POSITION, "msg_key", "payload",
                    F.try_validate_utf8(F.col("payload").cast("string")).alias("payload_text"),
                    "published_at"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Distinct positions, checked by :func:`check_messages`."""
    return check_messages(distinct_positions(messages))


def check_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages plus ``is_valid``, ``error_paths`` and the parsed VARIANT ``doc``.

    Invalid UTF-8, malformed JSON, repeated keys and non-object documents all
    report the single path ``$``.
    """
    decoded = decode_messages(messages)
    # JSON has no non-finite numbers, but producers write bare NaN/Infinity.
    # Such a value is kept as a string, so the payload still parses and the
    # error lands on the field that holds it rather than on the whole payload.
    doc = F.coalesce(
        F.try_parse_json(F.col("payload_text")),
        F.try_parse_json(F.regexp_replace(F.col("payload_text"), NON_FINITE_TOKEN, '$1"$2"')))
    parsed = decoded.withColumn("doc", doc)
    return with_contract_errors(parsed).withColumn("is_valid", F.size("error_paths") == 0)


def salvaged_event_id(doc: Column) -> Column:
    """The trimmed ``event_id`` of a JSON object whose ``event_id`` is a string, else null."""
    node = F.try_variant_get(doc, "$.event_id", "variant")
    is_str = F.coalesce(F.schema_of_variant(node) == F.lit("STRING"), F.lit(False))
    return F.when(is_str, strip_ws(F.try_variant_get(doc, "$.event_id", "string")))


def typed_event_columns(doc: Column) -> list[Column]:
    """Flat typed columns of a valid event: trimmed ids and text, UTC instants."""
    def s(path: str) -> Column:
        return F.try_variant_get(doc, f"$.{path}", "string")

    def trimmed(path: str) -> Column:
        return strip_ws(s(path))

    return [
        trimmed("event_id").alias("event_id"),
        F.try_to_timestamp(s("event_time")).alias("event_time"),
        trimmed("transaction.transaction_id").alias("transaction_id"),
        trimmed("transaction.customer_id").alias("customer_id"),
        trimmed("transaction.account_id").alias("account_id"),
        F.try_variant_get(doc, "$.transaction.amount_minor", "bigint").alias("amount_minor"),
        s("transaction.currency").alias("currency"),
        trimmed("transaction.merchant.merchant_id").alias("merchant_id"),
        trimmed("transaction.merchant.name").alias("merchant_name"),
        trimmed("transaction.merchant.category").alias("merchant_category"),
        s("transaction.payment_channel").alias("payment_channel"),
        trimmed("transaction.device.device_id").alias("device_id"),
        s("transaction.device.trust_status").alias("trust_status"),
        s("transaction.ip_address").alias("ip_address"),
        trimmed("transaction.location.city").alias("city"),
        trimmed("transaction.location.country").alias("country"),
        F.try_variant_get(doc, "$.transaction.location.latitude", "double").alias("latitude"),
        F.try_variant_get(doc, "$.transaction.location.longitude", "double").alias("longitude"),
        s("transaction.authentication.method").alias("auth_method"),
        s("transaction.authentication.result").alias("auth_result"),
        F.try_variant_get(doc, "$.transaction.authentication.failed_attempts_last_10m", "int")
        .alias("failed_attempts_last_10m"),
        F.try_to_timestamp(s("transaction.transaction_time")).alias("transaction_time"),
    ]


def select_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``df.where(condition).select(*columns)`` for frames built by :func:`validate_messages`.

    A plain filter on the contract result would be pushed below the projections
    that hold the parsed document and the extracted leaves, inlining them into
    the predicate once per reference (ten times slower, and worse the more
    fields the contract has). Each row instead yields an array of zero or one
    projected rows, which is exploded; nothing is pushed below it.
    """
    kept = F.when(condition, F.array(F.struct(*columns))).otherwise(F.array())
    return df.select(F.explode(kept).alias("_row")).select("_row.*")


def valid_event_rows(validated: DataFrame) -> DataFrame:
    """Typed transaction rows of the valid messages among ``validated``."""
    return select_where(validated, F.col("is_valid"),
                        [*[F.col(c) for c in POSITION], F.col("published_at"), *typed_event_columns(F.col("doc"))])


def parse_valid_events(messages: DataFrame) -> DataFrame:
    """Valid messages flattened to typed transaction rows, one per source position."""
    return valid_event_rows(validate_messages(messages))


def dead_letters(messages: DataFrame) -> DataFrame:
    """One dead-letter record per invalid source position."""
    return dead_letter_rows(validate_messages(messages))


def dead_letter_rows(validated: DataFrame) -> DataFrame:
    """Dead-letter records of the invalid messages among ``validated``.

    The key is the salvaged event id, else ``source:<topic>:<partition>:<offset>``;
    the payload is kept as text when it is UTF-8, else as base64 without line breaks.
    """
    salvaged = salvaged_event_id(F.col("doc"))
    source_key = F.concat_ws(":", F.lit("source"), "topic",
                             F.col("partition").cast("string"), F.col("offset").cast("string"))
    encoded = F.regexp_replace(F.base64("payload"), r"[\r\n]", "")
    return select_where(validated, ~F.col("is_valid"), [
        F.coalesce(salvaged, source_key).alias("dead_letter_key"),
        *POSITION,
        salvaged.alias("original_event_id"),
        "error_paths",
        F.when(F.col("payload_text").isNotNull(), F.col("payload_text")).otherwise(encoded)
        .alias("original_payload"),
        F.when(F.col("payload_text").isNotNull(), F.lit("text")).otherwise(F.lit("base64"))
        .alias("original_payload_encoding"),
        F.col("published_at"),
        F.col("msg_key"),
    ])
