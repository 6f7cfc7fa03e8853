"""Declared schemas of the raw inputs and names shared by the pipeline."""

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()
L = T.LongType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The eight status facets, in their raw (source) spelling and business spelling.
RAW_FACETS = [
    "lifecycle", "business_intention", "outcome", "play_type",
    "role", "condition", "product_type", "product_significance",
]
FACETS = [
    "lifecycle", "business_intention", "outcome", "play_type",
    "well_role", "well_condition", "product_type", "product_significance",
]
RAW_TO_FACET = dict(zip(RAW_FACETS, FACETS))

# Legacy classification carried by the well master.
LEGACY = ["current_class", "current_status", "well_intent"]

WELL = _struct(
    ("uwi", S), ("well_name", S), ("country", S), ("state_province", S), ("basin", S),
    ("current_class", S), ("current_status", S), ("well_intent", S), ("well_profile", S),
    ("business_unit_code", S), ("jv_contract_name", S), ("last_updated_at", TS),
)

# The mutable current-status source: one row per well as it stands now.
STATUS_COLUMNS = ["well_status_id", "uwi", *RAW_FACETS, "last_updated_at"]
WELL_STATUS = _struct(("well_status_id", S), ("uwi", S), *[(c, S) for c in RAW_FACETS],
                      ("last_updated_at", TS))

WELL_STATUS_FEED = _struct(("change_seq", L), ("batch_id", L), ("captured_at", TS),
                           *[(f.name, f.dataType) for f in WELL_STATUS.fields])

SNAPSHOT_COLUMNS = ["snapshot_version_id", *STATUS_COLUMNS, "valid_from", "valid_to"]
WELL_STATUS_SNAPSHOT = _struct(("snapshot_version_id", S),
                               *[(f.name, f.dataType) for f in WELL_STATUS.fields],
                               ("valid_from", TS), ("valid_to", TS))

WELL_STATUS_NATIVE = _struct(
    ("status_id", S), ("uwi", S), ("source", S), ("status_type", S), ("status", S),
    ("effective_date", D), ("expiry_date", D), ("active_ind", S), ("remark", S),
    ("row_created_by", S), ("row_created_date", TS), ("row_changed_by", S),
    ("row_changed_date", TS),
)

JV_INTEREST = _struct(("jv_contract_name", S), ("interest_pct", T.DecimalType(5, 2)))

STORE_VERSION = T.StructType([
    T.StructField("version_id", T.LongType()), T.StructField("table_name", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()), T.StructField("size_bytes", T.LongType())])

RAW_SCHEMAS = {
    "store_version": STORE_VERSION,
    "well": WELL,
    "well_status": WELL_STATUS,
    "well_status_feed": WELL_STATUS_FEED,
    "well_status_snapshot": WELL_STATUS_SNAPSHOT,
    "well_status_native": WELL_STATUS_NATIVE,
    "jv_interest": JV_INTEREST,
}

# Column lists of published results, in order.
CHANGE_LOG_COLUMNS = [
    "well_id", "status_version_id", "previous_status_version_id", "well_status_id",
    "changed_at", "changed_field", "old_value", "new_value", "change_type",
]
CHANGE_LOG_KEY = ["status_version_id", "changed_field"]

HISTORY_COLUMNS = [
    "well_id", "well_status_id", *FACETS, "valid_from", "valid_to", "is_current",
    "source_last_updated_at", "status_version_id",
]

NATIVE_STAGED_COLUMNS = [
    "status_id", "well_id", "source_system", "status_type", "status_value", "effective_date",
    "expiry_date", "active_ind", "remark", "row_created_by", "row_created_at",
    "row_changed_by", "row_changed_at",
]

ACCEPTED_STATUS_TYPES = ["LIFECYCLE", "CONDITION", "PRODUCT_TYPE"]
ACCEPTED_ACTIVE_IND = ["Y", "N"]
