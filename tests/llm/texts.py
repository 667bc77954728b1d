"""Synthetic text generation and shared test helpers."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi xo yu".split()
_FUNCTION_WORDS = "the of and a to in is it".split()


def prose(seed: int, num_words: int = 120) -> str:
    """Generate one line of synthetic sentences. Texts from different seeds share no long word sequences."""
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    sentences = [
        " ".join(generate_word() for _ in range(min(10, num_words - start)))
        for start in range(0, num_words, 10)
    ]
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def create_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame with three partitions from rows and a DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def add_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those used by the operator under test."""
    return rows.withColumns({name: F.lit("mine") for name in names})


def runs_python(rows: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs outside the JVM."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", rows._jdf.queryExecution().executedPlan().toString()
        )
    )
