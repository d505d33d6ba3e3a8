"""Build, update and search trusted tables and resolved people."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trustlake import tables
from trustlake.entities import queries as entities
from trustlake.layers import queries as layers
from trustlake.learning import queries as learning
from trustlake.matching import queries as matching
from trustlake.matching.scoring import sort_audit_log
from trustlake.plans import queries as plans
from trustlake.plans.rebuild import BUILT_TABLES, rebuild_all
from trustlake.quality import queries as quality
from trustlake.reports import queries as reports
from trustlake.search import queries as search
from trustlake.search.lookup import search_entities
from trustlake.session import build_session
from trustlake.sources.lakehouse import Lakehouse
from trustlake.streaming.files import merge_landed_files

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        layers,
        quality,
        reports,
        matching,
        entities,
        search,
        learning,
        plans,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def _rebuild(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Build every table from a landing folder of CSV files."""
    return rebuild_all(
        spark,
        given.landing,
        given.target,
        given.as_of,
        catalog_prefix=given.catalog_prefix,
    )


def _merge(spark: SparkSession, given: argparse.Namespace) -> None:
    """Bring the landed files that are not loaded yet into the stored tables."""
    merge_landed_files(
        Lakehouse(spark, given.target), given.landing, given.as_of, given.every
    ).awaitTermination()


def _search(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Find people in the stored golden records by a fragment of a name or an email."""
    return search_entities(
        Lakehouse(spark, given.target).read(tables.ENTITY_MASTER), given.term
    )


def _audit(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """List the stored match decisions contact by contact, the most similar customer first."""
    return sort_audit_log(Lakehouse(spark, given.target).read(tables.SCORED_PAIRS))


def _superseded(spark: SparkSession, given: argparse.Namespace) -> None:
    """Print the folders that earlier builds left and that no reader needs any more."""
    lake = Lakehouse(spark, given.target)
    for table in BUILT_TABLES:
        for folder in lake.superseded(table):
            print(folder)


def _query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run one query over a folder of raw exports."""
    return QUERIES[given.name](
        spark, given.data_dir, **({"target": given.target} if given.target else {})
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("trustlake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable, *positional: str, has_rows: bool = True
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        if has_rows:
            added.add_argument(
                "--output", help="a new folder for the whole result, as Parquet"
            )
            added.add_argument(
                "--show",
                type=int,
                default=20,
                help="rows to print if there is no --output",
            )
        return added

    rebuild = command(_rebuild, "landing", "target")
    merge = command(_merge, "landing", "target", has_rows=False)
    for build in (rebuild, merge):
        build.add_argument(
            "--as-of",
            type=date.fromisoformat,
            required=True,
            help="the day on which ages are taken",
        )
    rebuild.add_argument(
        "--catalog-prefix", default="", help="goes before the names that SQL users see"
    )
    merge.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '5 minutes'",
    )
    command(_search, "target", "term")
    command(_audit, "target")
    command(_superseded, "target", has_rows=False)

    query = command(_query, "name", "data_dir")
    query.add_argument("--target", help="where a query that stores tables keeps them")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:28}{run.__doc__.splitlines()[0]}" for name, run in QUERIES.items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    given = parser.parse_args(arguments)
    if given.run is _query and given.name not in QUERIES:
        parser.error(
            f"there is no query {given.name}; 'trustlake query --help' lists them"
        )
    if (
        given.run is _query
        and given.target
        and "target" not in inspect.signature(QUERIES[given.name]).parameters
    ):
        parser.error(f"{given.name} stores no table; keep its result with --output")

    result = given.run(SparkSession.getActiveSession() or build_session(), given)
    if result is None:
        return
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show(given.show, truncate=False)
