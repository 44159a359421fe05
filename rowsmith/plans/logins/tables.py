"""Table definitions for the login database."""

from rowsmith.sources.definitions import LOAD_TIME, Field, Identity, TableDefinition

ADMIN_LEVEL = 1

_AUDIT_FIELDS = (
    Field("created_date", "timestamp_ntz", required=True, default=LOAD_TIME),
    Field("modified_date", "timestamp_ntz"),
)

EMPLOYEES = TableDefinition(
    "employees",
    (
        Field("employee_id", "bigint", required=True),
        Field("user_name", "varchar(200)", required=True),
        Field("permission_level", "int", required=True),
        *_AUDIT_FIELDS,
    ),
    primary_key=("employee_id",),
    identity=Identity("employee_id"),
)

EMPLOYEE_LOG = TableDefinition(
    "employee_log",
    (
        Field("log_id", "bigint", required=True),
        Field("employee_id", "bigint", required=True),
        Field("last_login", "timestamp_ntz"),
        Field("notes", "varchar(1000)"),
        *_AUDIT_FIELDS,
    ),
    primary_key=("log_id",),
    identity=Identity("log_id"),
    foreign_keys={"employee_id": EMPLOYEES},
)

# Login payload columns, excluding the primary key and audit timestamps.
LOGIN_CONTENT_COLUMNS = ("employee_id", "last_login", "notes")
MAX_NOTES_LENGTH = EMPLOYEE_LOG["notes"].max_length
