"""Table definitions with identity and default columns populated on insert."""

from rowsmith.sources.definitions import LOAD_TIME, Field, Identity, TableDefinition

# People from all source tables, sharing one surrogate key sequence.
PEOPLE = TableDefinition(
    "people",
    (
        Field("source_table", "string"),
        Field("source_id", "bigint"),
        Field("person_id", "bigint"),
    ),
    identity=Identity("person_id", seed=1, step=1),
)

# A login log in which both audit timestamps default to the load time.
LOG_WITH_DEFAULTS = TableDefinition(
    "stamped_log",
    (
        Field("log_id", "bigint"),
        Field("employee_id", "bigint"),
        Field("notes", "string"),
        Field("created_date", "timestamp_ntz", default=LOAD_TIME),
        Field("modified_date", "timestamp_ntz", default=LOAD_TIME),
    ),
)
