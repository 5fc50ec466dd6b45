"""Results must not change when tasks fail after emitting rows and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.llm.corpus import documents, random_text, load_vocabulary
from tests.support import collect_sorted_rows
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.queries import BYTE_VOCABULARY, standard_mix
from tillhouse.llm.token_store import read_token_store, write_token_store
from tillhouse.session import job_folder
from tillhouse.sources.tables import set_aside


def inject_task_failure(df: DataFrame) -> DataFrame:
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost the executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def stored_tokens(docs: DataFrame) -> DataFrame:
    store_dir = job_folder(docs.sparkSession, "store")
    write_token_store(
        docs, store_dir, load_vocabulary(BYTE_VOCABULARY)[0], end_id=0, by_doc_id=False
    )
    return read_token_store(docs.sparkSession, store_dir)


def mixed(docs: DataFrame) -> DataFrame:
    return standard_mix(docs).usage()


@pytest.mark.parametrize("operator", [stored_tokens, mixed, remove_repeated_lines])
def test_results_are_unchanged_when_input_tasks_are_retried(spark, operator):
    rows = [
        (n, "\n".join(random_text(n + line, 9) for line in range(5)), f"site{n % 2}")
        for n in range(60)
    ]
    docs = set_aside(documents(spark, rows), "documents")
    assert collect_sorted_rows(
        operator(inject_task_failure(docs))
    ) == collect_sorted_rows(operator(docs))
