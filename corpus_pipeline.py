"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatehouse.llm.decontamination import drop_contaminated
from slatehouse.llm.language import fit_language_model, filter_by_language_score
from slatehouse.llm.line_templates import drop_template_lines
from slatehouse.llm.near_duplicates import drop_near_duplicates
from slatehouse.llm.queries import build_packing_plan, read_corpus_table, read_documents
from slatehouse.session import build_session
from slatehouse.sources.scratch import materialize_as_parquet, temporary_table

# Token count at which a line is treated as prose rather than a menu entry or banner.
PARAGRAPH_TOKENS = 30


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters or have no dominant language.

    The language model is trained on the documents that have a ``lang`` label.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop null or blank documents and recompute ``n_chars``.

    An article whose lines all recur in its near-duplicates is left intact, so that the next stage
    can keep one copy.
    """
    cleaned_df = drop_template_lines(
        docs, count_as=None, paragraph_tokens=PARAGRAPH_TOKENS
    )
    cleaned_df = cleaned_df.filter(F.col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the row with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence, treating null text as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory.

    Each intermediate result is deleted once the next is written, so at most two copies of the
    corpus exist at a time.
    """
    docs = read_documents(spark, sf_dir)
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(temporary_table(stage(spark, docs, sf_dir)))
        return materialize_as_parquet(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
