"""Default parameters for the named queries, fixed so that results are reproducible."""

from datetime import datetime

SEED = 1
LOAD_TIME = datetime(2024, 2, 1)
CUTOVER = datetime(2024, 1, 16)
DATABASE_NAME = "appdb"
DATABASE_ID = 1
LOOKUP_EMPLOYEE_ID = 50
