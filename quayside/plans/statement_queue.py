"""Process a queue of load requests by executing the SQL file that each request references.

A statement reads the ``runs`` view, which holds the runs it is executed for, and any other inputs by name. It
inserts rows with audit columns into ``stored_target``, using an explicit column list. Runs with identical SQL
share one execution, which writes to its own staging folder, so a partial failure leaves the target unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.audit.requests import BY_VERSION, get_first_request_per_destination
from quayside.audit.runs import is_master, filter_successful_runs
from quayside.functions.times import time_or_now, timestamp_ntz_literal
from quayside.operators.aggregates import latest_per_key
from quayside.operators.joins import lookup
from quayside.operators.materialize import ScratchDir, checkpoint_rows
from quayside.plans.audited import ChangeLoader
from quayside.schemas import ROUTE_COLUMNS, SOURCE_COLUMNS, to_schema_ddl
from quayside.session import run_concurrently
from quayside.sources.datasets import create_local_dataframe
from quayside.sources.locations import Location

MAX_CONCURRENT_STATEMENTS = 64

_SQL_FILE_COLUMNS = ["sql_container", "sql_directory", "sql_insert_file_name"]


def run_statement_queue(
    loader: ChangeLoader,
    requests: DataFrame,
    sql_files: DataFrame,
    inputs: Mapping[str, DataFrame],
    at: datetime | None = None,
) -> DataFrame:
    """Run each destination's earliest valid request with its latest SQL file upload, and return the opened runs.

    A run whose SQL file is missing, blank or fails to execute is logged and left open, without blocking other
    runs. Master runs execute no SQL. A version-based run is closed with the highest change version for its
    source in the ``source_changes`` input.

    Calling this again with the same ``at`` is a retry: successful requests are skipped, and rows that unclosed
    runs wrote to the remaining destinations are rolled back first. Configure the ledger with a checkpoint per
    destination, or a retry would resume from the checkpoint of another destination with the same source.
    """
    at = time_or_now(at)
    successful_runs = filter_successful_runs(loader.ledger.runs()).filter(
        F.col("cdc_max_date") == timestamp_ntz_literal(at)
    )
    pending = checkpoint_rows(
        get_first_request_per_destination(requests).join(
            successful_runs.select(*ROUTE_COLUMNS), list(ROUTE_COLUMNS), "left_anti"
        )
    )
    loader.take_back_unclosed(pending, started_at=at)
    uploads = sql_files.withColumnRenamed("file_name", _SQL_FILE_COLUMNS[-1])
    latest_uploads = latest_per_key(uploads, _SQL_FILE_COLUMNS, ["upload_id"]).filter(
        F.col("statement").rlike(r"\S")
    )
    runs = loader.open(pending, at)
    runs_with_sql = checkpoint_rows(
        lookup(
            runs,
            latest_uploads.select(*_SQL_FILE_COLUMNS, "statement"),
            _SQL_FILE_COLUMNS,
        ).withColumn("digest", F.sha2("statement", 256))
    )
    load_runs = runs_with_sql.filter(~is_master())
    missing_sql_message = F.concat(
        F.lit("There is no statement in "), F.to_json(F.array(*_SQL_FILE_COLUMNS))
    )
    loader.fail(load_runs.filter("statement IS NULL"), missing_sql_message, at)
    empty_counts = create_local_dataframe(
        runs.sparkSession,
        [],
        dict.fromkeys(("task_key", "n_written", "n_gained"), "bigint"),
    )
    loader.close(runs_with_sql.filter(is_master()), empty_counts, at)
    statements = (
        load_runs.select("digest", "statement").dropna().distinct().toLocalIterator()
    )
    for batch in map(dict, batched(statements, MAX_CONCURRENT_STATEMENTS)):
        _run_statements(
            loader,
            load_runs.filter(F.col("digest").isin(*batch)).drop("statement"),
            batch,
            inputs,
            at,
        )
    return runs


def _run_statements(
    loader: ChangeLoader,
    runs: DataFrame,
    statements: Mapping[str, str],
    inputs: Mapping[str, DataFrame],
    at: datetime,
) -> None:
    spark = runs.sparkSession
    target_schema = to_schema_ddl(loader.target.columns())

    def execute_statement(digest: str) -> str | None:
        """Execute one statement against its staging folder. Return the error message, or None on success."""
        statement_runs = runs.filter(F.col("digest") == digest).withColumn(
            "cdc_type", F.col("cdc_type").cast("bigint")
        )
        Location(spark, staging_folders[digest]).make_folder()
        with _session_with_views(spark, {**inputs, "runs": statement_runs}) as session:
            session.read.schema(target_schema).parquet(
                staging_folders[digest]
            ).createTempView("stored_target")
            try:
                session.sql(statements[digest]).write.format("noop").mode(
                    "append"
                ).save()
            except (PySparkException, Py4JJavaError) as error:
                return f"{type(error).__name__}: {error}"
        return None

    with ScratchDir(spark) as scratch:
        staging_folders = {digest: scratch.new_folder() for digest in statements}
        errors = dict(
            zip(
                statements,
                run_concurrently(
                    spark, *(partial(execute_statement, d) for d in statements)
                ),
                strict=True,
            )
        )
        if failures := [
            {"digest": digest, "error": error}
            for digest, error in errors.items()
            if error
        ]:
            error_messages = create_local_dataframe(
                spark, failures, {"digest": "string", "error": "string"}
            )
            loader.fail(
                runs.join(F.broadcast(error_messages), "digest"), F.col("error"), at
            )
        if successful_digests := [
            digest for digest, error in errors.items() if not error
        ]:
            successful_runs = runs.filter(F.col("digest").isin(*successful_digests))
            with loader.ledger.log.reporting_errors(successful_runs, at):
                row_counts = loader.add_rows(
                    spark.read.schema(target_schema).parquet(
                        *map(staging_folders.get, successful_digests)
                    )
                )
                end_versions = _get_end_versions(
                    successful_runs, inputs["source_changes"]
                )
                loader.close(
                    successful_runs,
                    row_counts.join(end_versions, "task_key", "full"),
                    at,
                )


def _get_end_versions(runs: DataFrame, changes: DataFrame) -> DataFrame:
    max_versions = changes.groupBy(*SOURCE_COLUMNS).agg(
        F.max("change_version").alias("end_version")
    )
    version_based_runs = runs.filter(F.col("cdc_type").cast("bigint") == BY_VERSION)
    return version_based_runs.join(max_versions, list(SOURCE_COLUMNS)).select(
        "task_key", "end_version"
    )


@contextmanager
def _session_with_views(
    spark: SparkSession, views: Mapping[str, DataFrame]
) -> Iterator[SparkSession]:
    """Yield an isolated session with the caller's settings and the DataFrames registered as temp views."""
    session = spark.newSession()
    prefix = f"input_{uuid.uuid4().hex}_"
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    try:
        for name, df in views.items():
            df.createGlobalTempView(prefix + name)
            session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{prefix}{name}"
            ).createTempView(name)
        yield session
    finally:
        for name in views:
            spark.catalog.dropGlobalTempView(prefix + name)
