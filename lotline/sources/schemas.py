"""Schema definitions for the input tables."""

from dataclasses import dataclass, replace

PERMIT_ADDRESS = ("addr_number", "pre_dir", "street", "post_dir", "city", "zip")
SITE_ADDRESS = ("house", "unit", "pre_dir", "street", "suffix_dir", "community", "zip")
STORED_COORDINATES = ("x", "y", "address_x", "address_y", "parcel_x", "parcel_y")
STORED_INPUTS = ("geocoded_parcel", "geocoded_address", "geocoded_at")


@dataclass(frozen=True)
class TableSchema:
    """A table's columns, their Spark types, and the constraints that its owner guarantees.

    Attributes:
        required: columns that are never NULL.
        unique: a column with no duplicate values, if there is one.
    """

    name: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    unique: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark's readers."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())


def build_change_feed_schema(table: TableSchema) -> TableSchema:
    """Build the change data capture (CDC) schema for a table without a key.

    Inserts have no `before`, deletes have no `after`, and updates have both. A redelivered change
    keeps its `change_id`; identical changes to duplicate rows have different IDs.
    """
    row_type = f"struct<{table.ddl}>"
    return TableSchema(
        f"{table.name}_change",
        {"change_id": "bigint", "before": row_type, "after": row_type},
        ("change_id",),
    )


def _columns_of_type(dtype: str, *columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, dtype)


BASE_PERMIT = TableSchema(
    "base_permit",
    _columns_of_type("bigint", "base_id")
    | _columns_of_type("string", *PERMIT_ADDRESS, "parcel_no")
    | _columns_of_type("double", *STORED_COORDINATES)
    | _columns_of_type("string", "geocoded_parcel", "geocoded_address")
    | _columns_of_type("timestamp_ntz", "geocoded_at"),
    required=("base_id",),
    unique="base_id",
)
MASTER_PERMIT = TableSchema(
    "master_permit",
    _columns_of_type("bigint", "base_id")
    | _columns_of_type("timestamp_ntz", "issue_date", "co_date", "void_date"),
    required=("base_id",),
)
ASSOC_PERMIT = TableSchema(
    "assoc_permit",
    _columns_of_type("bigint", "base_id")
    | _columns_of_type("string", "permit_no")
    | _columns_of_type("timestamp_ntz", "issue_date", "void_date"),
    required=("base_id",),
)
INSPECTION = TableSchema(
    "inspection",
    _columns_of_type("bigint", "request_id")
    | _columns_of_type("string", "permit_no", "code", "result")
    | _columns_of_type("timestamp_ntz", "inspected_at"),
)
INSPECTION_TYPE = TableSchema(
    "inspection_type",
    _columns_of_type("string", "code") | _columns_of_type("int", "is_final", "kind"),
    required=("code",),
    unique="code",
)
ADDRESS_SITE = TableSchema(
    "address_site",
    _columns_of_type("bigint", "object_id")
    | _columns_of_type("string", *SITE_ADDRESS)
    | _columns_of_type("double", "x", "y"),
    required=("object_id",),
    unique="object_id",
)
PARCEL_SHAPE = TableSchema(
    "parcel_shape",
    _columns_of_type("bigint", "shape_id") | _columns_of_type("string", "pin", "wkt"),
    required=("shape_id",),
    unique="shape_id",
)
PARCEL_TRACING = replace(PARCEL_SHAPE, name="parcel_tracing")
MAP_PROJECTION = TableSchema(
    "map_projection",
    _columns_of_type("bigint", "system_id")
    | _columns_of_type(
        "double", "semi_major_axis", "inverse_flattening", "parallel_1", "parallel_2"
    )
    | _columns_of_type(
        "double",
        "origin_latitude",
        "origin_longitude",
        "false_easting",
        "false_northing",
        "metres_per_unit",
    ),
    required=("system_id",),
    unique="system_id",
)
PERMIT_EDIT = TableSchema(
    "permit_edit",
    _columns_of_type("bigint", "edit_id", "base_id")
    | _columns_of_type("string", *PERMIT_ADDRESS, "parcel_no")
    | _columns_of_type("timestamp_ntz", "edited_at", "received_at"),
    required=("edit_id", "base_id", "edited_at", "received_at"),
)
SITE_EDIT = TableSchema(
    "site_edit",
    _columns_of_type("bigint", "edit_id", "object_id")
    | _columns_of_type("string", "edit_kind", "payload")
    | _columns_of_type("timestamp_ntz", "edited_at", "received_at"),
    required=("edit_id", "object_id", "edited_at", "received_at"),
)
SHAPE_EDIT = TableSchema(
    "shape_edit",
    PARCEL_SHAPE.columns | {"version": "bigint", "deleted": "boolean"},
    required=("shape_id", "version"),
)
BACKLOG_CHECK = TableSchema(
    "backlog_check",
    {
        "check_id": "bigint",
        "recipient": "string",
        "run_at": "timestamp_ntz",
        "backlog": "bigint",
    },
    required=("check_id", "run_at"),
)
OUTBOX = TableSchema(
    "outbox",
    _columns_of_type("string", "recipient", "subject", "body")
    | _columns_of_type("timestamp_ntz", "slot"),
)
ERROR_LOG = TableSchema(
    "error_log",
    _columns_of_type(
        "string", "application", "error_text", "error_message", "error_stacktrace"
    )
    | _columns_of_type("string", "error_source", "query_text")
    | _columns_of_type("timestamp_ntz", "logged_at"),
    required=("logged_at",),
)

STATUS_TABLES = (MASTER_PERMIT, ASSOC_PERMIT, INSPECTION)
PERMIT_TABLES = (BASE_PERMIT, *STATUS_TABLES, INSPECTION_TYPE)
MAP_TABLES = (ADDRESS_SITE, PARCEL_SHAPE)
MAP_SUPPLEMENTS = (PARCEL_TRACING, MAP_PROJECTION)
FEED_TABLES = (PERMIT_EDIT, SITE_EDIT, BACKLOG_CHECK)
LOG_TABLES = (OUTBOX, ERROR_LOG)
