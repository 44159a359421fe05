"""Run a corpus query with `python -m rowsmith.llm`, or hand this file to `spark-submit`."""

from rowsmith.cli import main
from rowsmith.registry import discover_queries

if __name__ == "__main__":
    main(queries=list(discover_queries(["rowsmith.llm"]).values()))
