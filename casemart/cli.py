"""The command line: ``python -m casemart COMMAND WAREHOUSE ...``."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from casemart.operators import quality
from casemart.operators.enrichment import BatchModel, Enricher, TextModel, WordList
from casemart.plans import bronze, publication, silver
from casemart.plans.loads import (
    build_warehouse,
    load_files,
    retry_enrichment,
    roll_back_load,
)
from casemart.plans.warehouse import Warehouse
from casemart.runtime import log, show
from casemart.search.batch import SearchBatch
from casemart.search.index import fetch_documents
from casemart.search.ranking import search
from casemart.search.segments import SegmentedIndex
from casemart.session import build_session
from casemart.sources.csv_files import CsvFolder
from casemart.sources.folders import literal_path
from casemart.streaming.ingest import start_ingest
from casemart.streaming.triggers import DEFAULT_FRESHNESS

Command = Callable[[Warehouse, argparse.Namespace], int | None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    # Spark would warn about every file whose header differs from the column names, which is allowed here.
    spark.sparkContext.setLogLevel("ERROR")
    warehouse = Warehouse(spark, options.warehouse)
    if "landing" not in options and not warehouse.raw.parts():
        parser.error(f"there is no warehouse at {options.warehouse}")
    try:
        return options.run(warehouse, options) or 0
    except (
        AnalysisException,
        FileNotFoundError,
        ModuleNotFoundError,
        ValueError,
    ) as mistake:
        parser.error(str(mistake).strip().splitlines()[0])


def _build(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """create or replace all tables from the historical CSV files"""
    if CsvFolder(warehouse.spark, options.landing).files.isEmpty():
        raise FileNotFoundError(
            f"there is no file in {options.landing}, so nothing was replaced"
        )
    build_warehouse(
        warehouse.spark,
        options.landing,
        warehouse.root,
        _build_enricher(warehouse, options),
    )


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """apply the CSV files that were not loaded before, and finish any interrupted load"""
    finished = set(warehouse.audits.parts())
    if (
        load_files(warehouse, options.landing, _build_enricher(warehouse, options))
        is None
    ):
        log.info("There is no new file in %s.", options.landing)
    for load_no in sorted(set(warehouse.audits.parts()) - finished):
        show(f"Reports after load {load_no}", warehouse.audits.read_part(load_no))


def _watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """keep applying the uploads that appear in LANDING/load_no=N/"""
    enricher = _build_enricher(warehouse, options)
    checkpoint = f"{warehouse.root}/ingest-checkpoint"
    freshness = None if options.once else options.every
    start_ingest(
        warehouse, options.landing, enricher, checkpoint, freshness
    ).awaitTermination()


def _enrich(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """enrich the rows on which a model failed, and update their facts and the reports"""
    log.info(
        "Loads in which rows were enriched: %s",
        retry_enrichment(warehouse, _build_enricher(warehouse, options)),
    )
    log.info(
        "Loads that still have pending rows: %s", bronze.pending_loads(warehouse.raw)
    )


def _withdraw(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """take a load out of every table, and admit the later reviews that it kept out"""
    roll_back_load(warehouse, options.load_no)
    show(
        "Reports after the withdrawal",
        warehouse.audits.read_part(warehouse.audits.parts()[-1]),
    )


def _publish(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """copy the tables to plain Parquet folders and print their paths; later loads keep them current"""
    publication.publish(warehouse)
    print(*publication.published_paths(warehouse).values(), sep="\n")


def _index(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """create or replace a search index; later loads keep it current"""
    bronze.build_index(warehouse, _select_index(warehouse, options))


def _search(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """print the best hits for a query as JSON lines"""
    if not (index := _select_index(warehouse, options)).segments():
        flag = " --meaning" * options.meaning + " --cells" * options.cells
        raise FileNotFoundError(f"there is no such index yet; run 'index{flag}' first")
    wanted = {"report_year": options.year, "diagnosis_category": options.category}
    filters = {
        attribute: value for attribute, value in wanted.items() if value is not None
    }
    if index is warehouse.index:
        hits = search(
            index, options.query, [*wanted, "findings"], filters, options.limit
        )
    else:
        batch = SearchBatch.of_one(warehouse.spark, options.query, filters)
        found = (
            index.search_texts(batch, options.limit)
            if options.cells
            else index.search(batch, options.limit)
        )
        documents = warehouse.raw.read().selectExpr(
            "row_id", "load_no AS segment", *wanted, "findings"
        )
        order = ["hit_rank"] if options.cells else ["other_words", "hit_rank"]
        hits = fetch_documents(found.drop("search_id"), documents).orderBy(*order)
    _print_json_lines(hits.withColumnRenamed("segment", "load_no"))


def _check(warehouse: Warehouse, _: argparse.Namespace) -> int:
    """check the star's keys; the exit status is 1 if one is broken"""
    facts = warehouse.fact.read()
    members = warehouse.members()
    figures = silver.run_checks(warehouse)
    faults = [
        show(
            "Null foreign keys",
            figures.filter("check_name = 'Null Foreign Keys' AND value > 0"),
        ),
        show(
            "Keys without a member",
            quality.find_orphan_keys(facts, members).filter("orphan_rows > 0"),
        ),
        show(
            "Most repeated keys",
            quality.find_duplicate_keys(facts, members).orderBy(
                "num_rows", ascending=False
            ),
        ),
    ]
    return int(any(faults))


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """print the result of a query over the tables as JSON lines; try 'SHOW VIEWS'"""
    warehouse.create_views()
    _print_json_lines(warehouse.spark.sql(options.query))


def _unused(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """list the folders of superseded and failed writes, which may be removed"""
    stored = [*warehouse.tables().values(), *warehouse.indexes]
    for folder in chain(
        *(one.unused_folders() for one in stored), publication.unused_folders(warehouse)
    ):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casemart",
        description="Build, load and query a warehouse of claim reviews.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, loads_files: bool = False) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument("warehouse", help="the folder that holds the tables")
        if loads_files:
            added.add_argument("landing", help="the folder that holds the CSV files")
        if loads_files or run is _enrich:
            enricher = added.add_mutually_exclusive_group(required=True)
            enricher.add_argument(
                "--lexicon",
                help="a Parquet table of term and weight, for word-list sentiment",
            )
            enricher.add_argument(
                "--model",
                help="MODULE:FUNCTION that maps a text to (sentiment, summary)",
            )
            enricher.add_argument(
                "--batch-model",
                help="MODULE:FUNCTION that maps (set-up, texts) to such pairs",
            )
            added.add_argument(
                "--set-up",
                help="MODULE:FUNCTION that loads the batch model, once per worker",
            )
            added.add_argument(
                "--batch-size",
                type=int,
                default=32,
                help="texts per call (default: %(default)s)",
            )
        if run in (_index, _search):
            kind = added.add_mutually_exclusive_group()
            kind.add_argument(
                "--meaning",
                action="store_true",
                help="by learned meaning instead of by keywords",
            )
            kind.add_argument(
                "--cells",
                action="store_true",
                help="by meaning, approximately, reading only near rows",
            )
        return added

    command(_build, loads_files=True)
    command(_load, loads_files=True)
    watch = command(_watch, loads_files=True)
    watch.add_argument(
        "--every",
        default=DEFAULT_FRESHNESS,
        help="how often to look (default: %(default)s)",
    )
    watch.add_argument(
        "--once", action="store_true", help="stop when all present uploads are applied"
    )
    command(_enrich)
    command(_withdraw).add_argument("load_no", type=int, help="the number of the load")
    command(_publish)
    command(_index)
    find = command(_search)
    find.add_argument("query", help="words to find; join them with AND to require all")
    find.add_argument("--year", help="only reviews of this report year")
    find.add_argument("--category", help="only reviews of this diagnosis category")
    find.add_argument(
        "--limit",
        type=int,
        default=10,
        help="the number of hits (default: %(default)s)",
    )
    command(_check)
    command(_sql).add_argument(
        "query", help="Spark SQL over views such as bronze_raw and silver_fact"
    )
    command(_unused)
    return parser


def _select_index(warehouse: Warehouse, options: argparse.Namespace) -> SegmentedIndex:
    if options.cells:
        return warehouse.concept_cells
    return warehouse.concepts if options.meaning else warehouse.index


def _build_enricher(warehouse: Warehouse, options: argparse.Namespace) -> Enricher:
    if options.batch_model:
        set_up = pkgutil.resolve_name(options.set_up) if options.set_up else None
        return BatchModel(
            pkgutil.resolve_name(options.batch_model), set_up, options.batch_size
        )
    if options.model:
        return TextModel(pkgutil.resolve_name(options.model))
    return WordList(warehouse.spark.read.parquet(literal_path(options.lexicon)))


def _print_json_lines(rows: DataFrame) -> None:
    for (line,) in rows.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).toLocalIterator():
        print(line)
