"""Compare every query that has a SQL equivalent against DuckDB on supplied, edge-case and empty tables."""

import pytest

from quayside.audit import duckdb_sql as audit_sql
from quayside.audit import queries as audit
from quayside.calendars import duckdb_sql as calendars_sql
from quayside.calendars import queries as calendars
from quayside.landing import duckdb_sql as landing_sql
from quayside.landing import queries as landing
from quayside.monitoring import duckdb_sql as monitoring_sql
from quayside.monitoring import queries as monitoring
from quayside.plans import duckdb_sql as plans_sql
from quayside.plans import queries as plans
from tests.helpers import pair_queries_with_sql

CASES = {
    **pair_queries_with_sql(plans, plans_sql),
    **pair_queries_with_sql(monitoring, monitoring_sql),
    **pair_queries_with_sql(audit, audit_sql),
    **pair_queries_with_sql(landing, landing_sql),
    **pair_queries_with_sql(calendars, calendars_sql),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
