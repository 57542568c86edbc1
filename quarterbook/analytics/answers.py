"""Analysis stage: register the warehouse tables as SQL views and answer the three recurring business questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.analytics.above_mean import find_consistently_above_mean
from quarterbook.analytics.growth import top_growth
from quarterbook.analytics.states import top_states
from quarterbook.operators.columns import union_all
from quarterbook.operators.ordering import rank_rows
from quarterbook.schemas import QUARTER
from quarterbook.session import output_folder
from quarterbook.sources.stored import write_and_read_back
from quarterbook.sources.tables import read_tables

INSURERS_VIEW = "warehouse_insurers"
EXPENSES_VIEW = "warehouse_expenses"

_ANSWER_COLUMNS = (
    "answer_rank",
    "registry_id",
    "legal_name",
    "state_code",
    "first_amount",
    "last_amount",
    "growth_percent",
    "total_amount",
    "mean_per_insurer",
    "quarters_above",
)


def register_warehouse_views(insurers: DataFrame, expenses: DataFrame) -> None:
    """Register the two tables as the temporary views ``warehouse_insurers`` and ``warehouse_expenses``."""
    insurers.createOrReplaceTempView(INSURERS_VIEW)
    expenses.createOrReplaceTempView(EXPENSES_VIEW)


def build_business_answers(
    expenses: DataFrame, insurers: DataFrame
) -> dict[str, DataFrame]:
    """Build the top growth, top-spending states and consistently above-mean reports, each in ``answer_rank`` order."""
    above_mean = find_consistently_above_mean(expenses, insurers)
    return {
        "growth": top_growth(expenses, insurers).withColumnRenamed(
            "growth_rank", "answer_rank"
        ),
        "states": top_states(expenses, insurers).withColumnRenamed(
            "state_rank", "answer_rank"
        ),
        "above_mean": rank_rows(
            above_mean, [F.desc("quarters_above"), "registry_id"], "answer_rank"
        ),
    }


def run_publish_business_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the answers to the three business questions along with their source tables.

    Writes a warehouse snapshot to ``tables``, registers it as temporary views, and writes each full answer to
    ``answers``, overwriting previous output. Returns the written answers ordered by question and rank.
    """
    folder = output_folder(spark, "publish_business_answers", output_dir)
    insurers, expenses = read_tables(spark, data_dir, "insurers", "expenses")
    register_warehouse_views(
        write_and_read_back(insurers, f"{folder}/tables/{INSURERS_VIEW}"),
        write_and_read_back(
            expenses, f"{folder}/tables/{EXPENSES_VIEW}", partition_by=QUARTER
        ),
    )
    published_answers = (
        write_and_read_back(answer, f"{folder}/answers/{question}").withColumn(
            "question", F.lit(question)
        )
        for question, answer in build_business_answers(
            spark.table(EXPENSES_VIEW), spark.table(INSURERS_VIEW)
        ).items()
    )
    return (
        union_all(*published_answers)
        .select("question", *_ANSWER_COLUMNS)
        .orderBy(F.desc("question"), "answer_rank")
    )
