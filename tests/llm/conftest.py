"""Fixtures that build small corpora. All texts are synthetic."""

import random
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count key rank score place length start end fingerprint chunk words size fold".split()


@pytest.fixture
def table(spark, tmp_path):
    """Write rows as Parquet with extra conflicting columns, and read them back in two splits."""
    table_ids = count()

    def create_table(rows, schema):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        folder = tmp_path / str(next(table_ids))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
        for name in set(CONFLICTING_COLUMNS) - set(arrow_schema.names):
            arrow_table = arrow_table.append_column(name, pa.repeat("clash", len(rows)))
        folder.mkdir()
        for i, part in enumerate(
            (arrow_table[: len(rows) // 2], arrow_table[len(rows) // 2 :])
        ):
            pq.write_table(part, folder / f"{i}.parquet")
        return spark.read.parquet(str(folder))

    return create_table


@pytest.fixture
def corpus(table):
    """Build a corpus with ids 0, 1, ..., plus a duplicate of the first row and a null-id row."""

    def create_corpus(texts):
        edge_case_rows = [(0, texts[0]), (None, texts[0])] if texts else []
        return table([*enumerate(texts), *edge_case_rows], "doc_id bigint, text string")

    return create_corpus


@pytest.fixture
def prose():
    """Generate random words from a fixed seed."""
    rng = random.Random(7)

    def generate_text(num_words, syllables="ka lo mi ré stu ven ña th or Qu"):
        samples = (
            rng.choices(syllables.split(), k=rng.randint(1, 4))
            for _ in range(num_words)
        )
        return " ".join(map("".join, samples))

    return generate_text
