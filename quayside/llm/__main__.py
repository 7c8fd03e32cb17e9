"""Run a predefined text query: ``python -m quayside.llm QUERY DATA OUTPUT``."""

import argparse

from quayside.catalog import discover_queries
from quayside.llm import queries
from quayside.session import build_session

if __name__ == "__main__":
    by_name = discover_queries(queries)
    parser = argparse.ArgumentParser(
        prog="quayside.llm", description="Run one text operator over a whole table."
    )
    parser.add_argument("query", choices=by_name)
    parser.add_argument("data", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    by_name[arguments.query](
        build_session(arguments.query), arguments.data
    ).write.parquet(arguments.output)
