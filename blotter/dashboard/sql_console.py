"""Read-only ad hoc queries for the SQL tab, restricted to the seven stored tables.

Spark has no read-only connection, and ``spark.sql`` executes commands eagerly. The SQL text must
therefore first parse as a pure query with Spark's own parser, and its resolved plan is validated before
execution. Queries run in an isolated session that has no other views and cannot read files by path.
"""

from __future__ import annotations

import json
from functools import partial
from itertools import islice
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from blotter.concurrency import run_concurrently
from blotter.frames import create_literal_df
from blotter.schemas import NUMBER, STORED_TABLES, TEXT, struct_of
from blotter.session import derive_session
from blotter.sources.scratch import read_union, save
from blotter.sources.store import Tables, open_tables

OK, REFUSED, ERROR = "ok", "refused", "error"

SAMPLE_QUERY = """
SELECT incident_year, precinct_name, force_level, count(*) AS records, count(DISTINCT officer_id) AS officers
FROM incidents JOIN incident_types USING (type_id) LEFT JOIN precincts USING (precinct_id)
GROUP BY incident_year, precinct_name, force_level
"""

_QUERY_KEYWORDS = ("select", "with")
_JAVA_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")

# Allowlist of table-valued functions: generators that only expand their arguments.
_GENERATOR_FUNCTIONS = (
    "explode",
    "posexplode",
    "inline",
    "stack",
    "json_tuple",
    "variant_explode",
)

# Rows may come only from the views' underlying files, common table expressions, or literals.
_LITERAL_RELATIONS = ("LocalRelation", "ResolvedInlineTable", "OneRowRelation")
_SOURCE_RELATIONS = (
    "LogicalRelation",
    "CTERelationRef",
    "UnionLoopRef",
    *_LITERAL_RELATIONS,
)

_CONSOLE_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}
_REQUEST_BATCH_SIZE = 1000
_OUTCOME_SCHEMA = struct_of(
    request_id=NUMBER, status=TEXT, row_count=NUMBER, column_count=NUMBER, message=TEXT
)


class NotAQueryError(ValueError):
    """Raised when the SQL text does not start with SELECT or WITH."""


class ForbiddenQueryError(ValueError):
    """Raised when SELECT or WITH text is not a single read-only query, or accesses more than the stored tables."""


QUERY_ERRORS = (NotAQueryError, ForbiddenQueryError, PySparkException, Py4JJavaError)


def format_error_message(error: Exception) -> str:
    """Return a query's error message without Spark's plan and stack trace."""
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error
    return str(cause).strip().partition("\n")[0] or type(error).__name__


class SqlConsole:
    """Runs Spark SQL queries on one version of the stored tables."""

    def __init__(self, tables: Tables):
        self._session = derive_session(tables.spark, _CONSOLE_SETTINGS)
        for name in STORED_TABLES:
            tables.in_session(self._session)[name].createTempView(name)
        state = self._session._jsparkSession.sessionState()
        self._parser = state.sqlParser()
        for name in _JAVA_REFLECTION_FUNCTIONS:
            state.functionRegistry().dropFunction(
                self._parser.parseFunctionIdentifier(name)
            )
        table_functions = state.tableFunctionRegistry().listFunction().iterator()
        while table_functions.hasNext():
            if (function := table_functions.next()).funcName().removesuffix(
                "_outer"
            ) not in _GENERATOR_FUNCTIONS:
                state.tableFunctionRegistry().dropFunction(function)

    def query(self, text: str | None) -> DataFrame:
        """Validate a single read-only query and return its lazy result. Trailing semicolons are allowed."""
        text = (text or "").strip()
        if not text.lower().startswith(_QUERY_KEYWORDS):
            raise NotAQueryError("A query must begin with SELECT or WITH")
        self._require_single_query(text)
        result = self._session.sql(text)
        json.loads(
            result._jdf.queryExecution().analyzed().toJSON(),
            object_hook=_validate_plan_node,
        )
        return result

    def measure(
        self, text: str | None
    ) -> tuple[str, int | None, int | None, str | None]:
        """Fully evaluate a query, discard its output, and return (status, row count, column count, error message)."""
        try:
            result = self.query(text)
            observation = Observation()
            aliases = [f"c{index}" for index in range(len(result.columns))]
            # A plain count would let Spark optimize away columns and sorts, hiding any errors they raise.
            result.toDF(*aliases).observe(
                observation, count("*").alias("rows")
            ).write.format("noop").mode("append").save()
            return OK, observation.get["rows"], len(aliases), None
        except QUERY_ERRORS as error:
            return (
                REFUSED if isinstance(error, NotAQueryError) else ERROR,
                None,
                None,
                format_error_message(error),
            )

    def _require_single_query(self, text: str) -> None:
        """Raise unless the text parses as a single read-only query.

        Spark's statement grammar accepts any number of trailing semicolons, but its query grammar accepts none.
        Only the parser can distinguish a trailing semicolon from one in a string or comment, so try removing each.
        """
        self._parser.parsePlan(text)
        semicolons = [index for index, character in enumerate(text) if character == ";"]
        if self._is_query(text) or any(
            self._is_query(f"{text[:i]} {text[i + 1:]}") for i in semicolons[::-1]
        ):
            return
        raise ForbiddenQueryError("Only a single query that changes nothing is allowed")

    def _is_query(self, text: str) -> bool:
        try:
            self._parser.parseQuery(text)
        except ParseException:
            return False
        return True


def adhoc_sql_result(
    spark: SparkSession, data_dir: str, sql_text: str = SAMPLE_QUERY
) -> DataFrame:
    """Return the full result of one read-only query on the stored tables."""
    return SqlConsole(open_tables(spark, data_dir)).query(sql_text)


def readonly_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each SQL console request and return its row and column counts or its error message."""
    tables = open_tables(spark, data_dir)
    console = SqlConsole(tables)
    requests = tables["sql_requests"].toLocalIterator()
    saved_batches = []
    while batch := list(islice(requests, _REQUEST_BATCH_SIZE)):
        outcomes = run_concurrently(
            spark, [partial(console.measure, request.sql_text) for request in batch]
        )
        rows = [
            (request.request_id, *outcome) for request, outcome in zip(batch, outcomes)
        ]
        saved_batches.append(save(create_literal_df(spark, rows, _OUTCOME_SCHEMA)))
    return (
        read_union(saved_batches)
        if saved_batches
        else create_literal_df(spark, [], _OUTCOME_SCHEMA)
    )


def _validate_plan_node(node: dict[str, Any]) -> dict[str, Any]:
    """Validate one node of a resolved plan. Stored tables appear as unqualified views over plain files."""
    if _get_node_type(node) == "ScriptTransformation":
        raise ForbiddenQueryError("A query may not run programs")
    is_source = node.get("num-children") == 0 and ".expressions." not in node["class"]
    is_qualified_view = (
        _get_node_type(node) == "View" and "database" in node["desc"]["identifier"]
    )
    if (
        is_qualified_view
        or "catalogTable" in node
        or (is_source and _get_node_type(node) not in _SOURCE_RELATIONS)
    ):
        raise ForbiddenQueryError(f"A query may read only {', '.join(STORED_TABLES)}")
    return node


def _get_node_type(node: dict[str, Any]) -> str:
    return str(node.get("class", "")).rpartition(".")[2]
