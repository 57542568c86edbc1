"""Command-line interface: ``python -m quarterbook <command> --input <data folder> --output <folder>``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.analytics.answers import register_warehouse_views
from quarterbook.catalog import jobs, get_job_options
from quarterbook.errors import JobError, NotFoundError
from quarterbook.plans.landing import IMPORTERS
from quarterbook.plans.load_files import load_stage_files
from quarterbook.plans.stages import STAGES, Pipeline, read_landed_tables
from quarterbook.serving.overview import expense_overview
from quarterbook.serving.questions import insurer_history, insurer_page, lookup_insurer
from quarterbook.session import build_session
from quarterbook.sources.json_files import as_json
from quarterbook.sources.stored import write_and_read_back
from quarterbook.sources.tables import read_table, read_tables

_DEFAULT_SHOW_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``import``, ``stages``, ``load-files``, ``ask``, ``sql`` and one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="quarterbook", description="Spark jobs for health insurers' filings."
    )
    subparsers = parser.add_subparsers(
        dest="command", metavar="<command>", required=True
    )
    _configure_import_parser(
        subparsers.add_parser("import", help="Build input tables from raw files.")
    )
    _configure_stages_parser(
        subparsers.add_parser(
            "stages", help="Run the stages from landed files to the warehouse, or one."
        )
    )
    _configure_load_files_parser(
        subparsers.add_parser("load-files", **_get_help_kwargs(load_stage_files))
    )
    _configure_ask_parser(
        subparsers.add_parser(
            "ask", help="Put one question to a warehouse and print the answer as JSON."
        )
    )
    _configure_sql_parser(
        subparsers.add_parser(
            "sql", help="Query the tables warehouse_insurers and warehouse_expenses."
        )
    )
    add_job_commands(subparsers.add_parser, jobs())
    return parser


def add_job_commands(
    add_parser: Callable[..., argparse.ArgumentParser],
    jobs_by_name: Mapping[str, Callable],
) -> None:
    """Register each job as a subcommand, exposing its options as flags."""
    for name, job in jobs_by_name.items():
        parser = add_parser(name, **_get_help_kwargs(job))
        parser.set_defaults(execute=_execute_job, job=job)
        parser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        _add_result_options(parser)
        _add_options(parser, job)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run one command and return the exit status."""
    options = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)
    try:
        options.execute(SparkSession.getActiveSession() or build_session(), options)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _configure_import_parser(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(execute=_execute_import)
    subparsers = parser.add_subparsers(dest="kind", metavar="<kind>", required=True)
    for name, importer in IMPORTERS.items():
        subparser = subparsers.add_parser(name, **_get_help_kwargs(importer))
        subparser.add_argument(
            "--input", required=True, help="file or folder to import"
        )
        subparser.add_argument(
            "--output", required=True, help="data folder that receives the tables"
        )
        _add_options(subparser, importer)


def _configure_stages_parser(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(execute=_execute_stages)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with listing_pages, ledger_archives and registry_files",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stage files and the warehouse"
    )
    parser.add_argument(
        "--stage",
        choices=list(STAGES),
        help="run only this stage, even if it has finished before",
    )
    _add_options(parser, Pipeline)


def _configure_load_files_parser(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(execute=_execute_load_files)
    parser.add_argument(
        "--enriched", required=True, help="enriched stage file, or a folder of them"
    )
    parser.add_argument(
        "--consolidated",
        required=True,
        help="consolidated stage file, or a folder of them",
    )
    parser.add_argument("--output", required=True, help="folder for the warehouse")
    _add_options(parser, load_stage_files)


def _configure_sql_parser(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(execute=_execute_sql)
    parser.add_argument("statement", help="a query in Spark SQL")
    parser.add_argument(
        "--input",
        required=True,
        help="output folder of a load, or a folder of input tables",
    )
    _add_result_options(parser)


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="folder for the whole result and any other files; without it rows are shown",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=_DEFAULT_SHOW_ROWS,
        help="how many rows to show; default: %(default)r",
    )


def _configure_ask_parser(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(execute=_execute_question)
    subparsers = parser.add_subparsers(
        dest="question", metavar="<question>", required=True
    )
    _add_options(
        subparsers.add_parser(
            "list", help="One page of the insurers that match a name search."
        ),
        insurer_page,
    )
    subparsers.add_parser("detail", help="The insurer behind a tax id.").add_argument(
        "cnpj"
    )
    subparsers.add_parser(
        "history", help="The expense lines of a tax id, newest first."
    ).add_argument("cnpj")
    subparsers.add_parser(
        "overview", help="The total, the mean per line and the five largest insurers."
    )
    for subparser in subparsers.choices.values():
        subparser.add_argument(
            "--input",
            required=True,
            help="output folder of a load, or a folder of input tables",
        )


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a flag for each optional parameter of the function whose default is not ``None``."""
    for option, default in get_job_options(function).items():
        flag = "--" + option.replace("_", "-")
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif default is not None:
            parser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)r"
            )


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    description = inspect.getdoc(function).replace("``", "")
    return {
        "help": description.splitlines()[0].replace("%", "%%"),
        "description": description,
    }


def _get_option_values(function: Callable, options: argparse.Namespace) -> dict:
    """Return the parsed values for the function's optional parameters."""
    parsed_values = vars(options) | {"output_dir": options.output}
    return {name: parsed_values[name] for name in get_job_options(function)}


def _execute_import(spark: SparkSession, options: argparse.Namespace) -> None:
    importer = IMPORTERS[options.kind]
    print(
        json.dumps(
            importer(
                spark,
                options.input,
                options.output,
                **_get_option_values(importer, options),
            ),
            indent=2,
        )
    )


def _execute_stages(spark: SparkSession, options: argparse.Namespace) -> None:
    pipeline = Pipeline(
        read_landed_tables(spark, options.input),
        options.output,
        **_get_option_values(Pipeline, options),
    )
    print(json.dumps(pipeline.execute(options.stage), indent=2))


def _execute_load_files(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = options.enriched, options.consolidated, options.output
    print(
        json.dumps(load_stage_files(spark, *paths, options.brazilian_amounts), indent=2)
    )


def _execute_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_warehouse_views(*read_tables(spark, options.input, "insurers", "expenses"))
    _output_result(spark.sql(options.statement), options)


def _execute_question(spark: SparkSession, options: argparse.Namespace) -> None:
    for record in as_json(_answer_question(spark, options)).toLocalIterator():
        print(record.value)


def _answer_question(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    insurers = read_table(spark, options.input, "insurers")
    if options.question == "list":
        return insurer_page(
            insurers, options.search, options.page, options.limit, options.wildcards
        )
    if options.question == "detail":
        matched_insurer = lookup_insurer(insurers, options.cnpj)
        if matched_insurer.isEmpty():
            raise NotFoundError(f"No insurer has the tax id {options.cnpj}.")
        return matched_insurer
    expenses = read_table(spark, options.input, "expenses")
    if options.question == "history":
        return insurer_history(expenses, insurers, options.cnpj)
    return expense_overview(expenses, insurers)


def _execute_job(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(
        options.job(spark, options.input, **_get_option_values(options.job, options)),
        options,
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        write_and_read_back(result, f"{options.output}/results/{options.command}")
    else:
        result.show(options.rows, truncate=40)
