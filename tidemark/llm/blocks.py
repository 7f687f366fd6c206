"""Blocks of documents that ask the whole corpus about the few keys they use.

Tokens, words or pairs of them are far more numerous than the different ones in a block of
documents. A block is therefore one row that lists its different keys once. Those lists are
counted or joined across the corpus, and the answers return to the block, where they are
spread over its documents. No key has more rows than there are blocks, however common it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import saved

#: Blocks that are read at once.
READ_TOGETHER = 4


def block_numbers() -> Iterator[int]:
    """Numbers for the blocks that a task makes, unlike those of all other tasks of the job."""
    return count(TaskContext.get().partitionId() << 32)


def saved_blocks(blocks: DataFrame, name: str) -> DataFrame:
    """The blocks written once and read back a few at a time, however many one task made."""
    return saved(blocks, name, "zstd", group_rows=READ_TOGETHER)


def keys_of(blocks: DataFrame, column: str) -> DataFrame:
    """(block, place, ...): the structs listed in ``column``, with their place in the block's list."""
    return blocks.select("block", F.posexplode(column).alias("place", "_key")).select("block", "place", "_key.*")


def with_answers(blocks: DataFrame, answers: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table],
                 schema: str) -> DataFrame:
    """Calls ``run`` with each block's row and its ``answers``, rows with the columns block and place in any order."""
    answers = answers.withColumnRenamed("block", "_block")
    return blocks.groupBy("block").cogroup(answers.groupBy("_block")).applyInArrow(run, schema)
