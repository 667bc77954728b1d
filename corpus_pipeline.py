"""Build packed training sequences from a raw corpus: filter, deduplicate, decontaminate, redact and pack.

Run it as ``spark-submit corpus_pipeline.py SOURCE OUTPUT``, or call ``run``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from touchmark.llm import stages
from touchmark.llm.corpus import read_table
from touchmark.session import get_session, resolve_output_dir

PIPELINE_STAGES = [
    ("quality", stages.keep_good_documents),
    ("near_duplicates", stages.keep_one_per_group),
    ("decontamination", stages.keep_uncontaminated),
    ("personal_data", stages.redact_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``PIPELINE_STAGES`` to the ``documents`` table in ``sf_dir`` and return the packed sequence segments.

    Each stage writes Parquet to a new subdirectory of ``output_dir`` named after the stage, and the next stage reads
    from it, so losing an executor requires recomputing at most part of one stage. ``output_dir`` defaults to a new
    directory under ``spark.checkpoint.dir``.
    """
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into packed training sequences."
    )
    parser.add_argument(
        "source",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder that gets one new subfolder per stage")
    arguments = parser.parse_args()
    run(get_session(), arguments.source, arguments.output)
