"""Token counts of the documents in flat token files.

A token file is nothing but little-endian token ids, with a separator id after
each document and no index.  Blocks of a file are searched for separators
independently; a prefix scan over the blocks, one row each, then stitches the
documents that span blocks and numbers them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.storing import stored

BLOCK_TOKENS = 1 << 22


def _searched(batches: Iterator[pa.RecordBatch], separator: int, token_bytes: int) -> Iterator[pa.RecordBatch]:
    """The places of the separators in each block."""
    for batch in batches:
        for row in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as file:
                raw = file.read_at(row["n_block_tokens"] * token_bytes, row["first_token"] * token_bytes)
            found = np.flatnonzero(np.frombuffer(raw, f"<u{token_bytes}") == separator) + row["first_token"]
            yield pa.RecordBatch.from_pydict(
                {**{k: [v] for k, v in row.items()}, "separators": pa.array([found], pa.list_(pa.int64()))}
            )


def count_tokens(
    files: DataFrame, separator: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """(path, document, first_token, n_tokens) per document of ``files`` (path, n_bytes).

    Documents are numbered from 0 in each file; ``n_tokens`` leaves the
    separator out, so an empty document has 0.  Tokens after the last
    separator are a document too.  An empty file has none.  Paths are URIs or
    absolute paths that executors can open; bytes beyond the last whole token
    are ignored.
    """
    blocks = (
        files.where(f"path IS NOT NULL AND n_bytes >= {token_bytes}")
        .select("path", F.expr(f"n_bytes div {token_bytes}").alias("n_file_tokens"))
        .distinct()
        .withColumn("first_token", F.explode(F.expr(f"sequence(0L, n_file_tokens - 1, {block_tokens}L)")))
        .withColumn("n_block_tokens", F.expr(f"least({block_tokens}, n_file_tokens - first_token)"))
    )
    searched = stored(
        blocks.repartition("path", "first_token").mapInArrow(
            partial(_searched, separator=separator, token_bytes=token_bytes),
            "path string, n_file_tokens long, first_token long, n_block_tokens long, separators array<long>",
        ),
        "separators",
    )
    earlier = Window.partitionBy("path").orderBy("first_token").rowsBetween(Window.unboundedPreceding, -1)
    scan = (
        searched.select("path", "first_token", F.size("separators").alias("n"), F.try_element_at("separators", F.lit(-1)).alias("last"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("carried", F.coalesce(F.last("last", ignorenulls=True).over(earlier) + 1, F.lit(0)))
        .drop("n", "last")
    )
    # The file's end closes a last document that no separator does.
    closed = F.expr(
        """CASE WHEN first_token + n_block_tokens = n_file_tokens
                AND coalesce(try_element_at(separators, -1) + 1, carried) < n_file_tokens
           THEN concat(separators, array(n_file_tokens)) ELSE separators END"""
    )
    return (
        searched.join(scan, ["path", "first_token"])
        .withColumn("ends", closed)
        .withColumn("starts", F.expr("concat(array(carried), transform(ends, e -> e + 1))"))
        .withColumn("starts", F.expr("slice(starts, 1, size(ends))"))
        .select("path", "before", F.posexplode(F.arrays_zip("starts", "ends")).alias("i", "x"))
        .select(
            "path",
            (F.col("before") + F.col("i")).alias("document"),
            F.col("x.starts").alias("first_token"),
            (F.col("x.ends") - F.col("x.starts")).alias("n_tokens"),
        )
    )
