"""Jobs and reports, organised into one package per domain.

Each package's `queries` module runs its jobs against `sf_dir`, a directory of input tables. Jobs
that persist tables accept a `store` directory: rerunning with the same store resumes from its
existing state, and omitting it uses scratch storage. Each package's `sql` directory holds reference
SQL for the queries that SQL can express, and the tests compare query results against it.
"""
