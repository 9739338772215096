"""Read and write a tokenized corpus as files of range-coded blocks, sorted by ascending `doc_id`.

Each block holds the token ids of complete documents (see `range_coder`). The blocks and their
index are stored in uncompressed Parquet, so the files are committed like any other table: on any
storage backend, and exactly once even when tasks are retried.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tillscope.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tillscope.llm.texts import to_binary_array
from tillscope.llm.tokenizing import ID_TYPE, DocumentTokenizer

_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block": pa.binary(),
    }
)
# Each row is a few megabytes, so the writer must check its buffer size after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_bytes: int = 8 << 20,
) -> None:
    """Tokenize `text`, append `end_id` to every document and write the ids to a new directory.

    Each `doc_id` range partition becomes one file, with one block per `block_bytes` of text. Null
    or empty text produces only `end_id`, and very long text produces an oversized block. Rows with
    a duplicate `doc_id` are all written, ordered by text hash; a null `doc_id` sorts first. Other
    columns are ignored, and empty input produces a directory with no blocks.
    """
    tokenizer = DocumentTokenizer(docs.sparkSession, tokenizer_file, end_id)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for doc_ids, lengths, ids in tokenizer.encode(batches, block_bytes):
            block = encode_block(ids, tokenizer.id_limit)
            row = partition_id, start, len(ids), doc_ids.to_pylist(), lengths, block
            yield pa.record_batch([[value] for value in row], schema=_BLOCK_SCHEMA)
            start += len(ids)

    sort_keys = "doc_id", xxhash64("text")
    sorted_df = (
        tokenizer.input(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = sorted_df.mapInArrow(compress_partition, from_arrow_schema(_BLOCK_SCHEMA))
    blocks.write.options(**_WRITE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    blocks = spark.read.schema(from_arrow_schema(_BLOCK_SCHEMA)).parquet(path)
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per write task, so the window and the broadcast are small.
    partition_offsets = (
        blocks.groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "part",
            coalesce(F.sum("n_tokens").over(preceding), lit(0)).alias("part_start"),
        )
    )
    return (
        blocks.join(broadcast(partition_offsets), "part")
        .selectExpr(
            "part_start + start_in_part AS start", "doc_ids", "lengths", "block"
        )
        .mapInArrow(_decompress, "doc_id long, start long, n_tokens long, ids binary")
    )


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = decode_block(block.as_py())
            offsets = np.append(0, np.cumsum(lengths.values.to_numpy()))
            if offsets[-1] != len(ids):
                raise CorruptBlockError("the block and its index differ in length")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": to_binary_array(offsets * ID_TYPE.itemsize, ids),
                }
            )
