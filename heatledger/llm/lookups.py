"""Corpus-wide counts of keys, such as words, and per-document sums of their lookup values.

The lookup table grows with the corpus and stays distributed. A bounded number of hot keys are
broadcast and looked up map-side. The remaining keys are joined, and excluding the hot keys keeps
that join free of skew.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.llm.batches import (
    Columns,
    count_by_key,
    map_batches,
    parent_row_indices,
    slice_batches,
)
from heatledger.llm.corpus import select_doc_texts
from heatledger.session import stash

MAX_BROADCAST_KEYS = 750_000
MAX_BROADCAST_KEY_BYTES = 32

Splitter = Callable[[pa.Array], pa.ListArray]


def count_keys(
    docs: DataFrame, training: Column, splitter: Splitter, key_type: str
) -> DataFrame:
    """Return ``(key, uses, trained)``: each key's count in all texts and in training texts."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        key_lists = splitter(batch["text"])
        keys = key_lists.flatten().dictionary_encode()
        codes = keys.indices.to_numpy()
        n_distinct = len(keys.dictionary)
        train_mask = np.repeat(batch["trains"], key_lists.value_lengths())
        total_counts, train_counts = (
            np.bincount(subset, minlength=n_distinct)
            for subset in (codes, codes[train_mask])
        )
        return keys.dictionary, total_counts, train_counts

    texts = select_doc_texts(docs, F.coalesce(training, F.lit(False)).alias("trains"))
    return stash(
        count_by_key(
            texts, count_batch, f"key {key_type}", "uses bigint, trained bigint"
        )
    )


def sum_values(
    docs: DataFrame,
    splitter: Splitter,
    lookup: DataFrame,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Sum the values in ``lookup (key, uses, *values)`` over the keys of each text.

    The lookup table must be materialized and contain every key. Returns
    ``(doc_id, n_keys, *values)``; duplicate input rows produce a single output row.
    """
    value_cols = lookup.columns[2:]
    hot_keys = docs.sparkSession.sparkContext.broadcast(
        _select_hot_keys(lookup, broadcast_keys).toArrow()
    )

    def sum_hot_key_values(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = pd.Index(hot_keys.value["key"].to_numpy())
        value_arrays = [
            np.append(hot_keys.value[name].to_numpy(), 0.0) for name in value_cols
        ]
        for batch in slice_batches(batches):
            key_lists = splitter(batch["text"])
            keys = key_lists.flatten().dictionary_encode()
            positions, codes = (
                index.get_indexer(np.asarray(keys.dictionary)),
                keys.indices.to_numpy(),
            )
            row_indices, misses = parent_row_indices(key_lists), np.flatnonzero(
                (positions < 0)[codes]
            )
            offsets = np.searchsorted(row_indices[misses], np.arange(len(batch) + 1))
            rare_keys = pa.ListArray.from_arrays(
                offsets, keys.dictionary.take(codes[misses])
            )
            sums = (
                np.bincount(row_indices, values[positions][codes], len(batch))
                for values in value_arrays
            )
            yield batch["doc_id"], key_lists.value_lengths(), rare_keys, *sums

    rare_type = f"array<{lookup.schema['key'].dataType.simpleString()}>"
    fields = [
        "doc_id bigint",
        "n_keys bigint",
        f"rare {rare_type}",
        *(f"{name} double" for name in value_cols),
    ]
    partial_sums = stash(
        map_batches(select_doc_texts(docs), sum_hot_key_values, ", ".join(fields))
    )
    rare_values = partial_sums.select("doc_id", F.explode("rare").alias("key")).join(
        lookup, "key"
    )
    combined = partial_sums.drop("rare").unionByName(
        rare_values.select("doc_id", *value_cols), allowMissingColumns=True
    )
    totals = ((F.sum(name) / F.count("n_keys")).alias(name) for name in value_cols)
    return combined.groupBy("doc_id").agg(F.max("n_keys").alias("n_keys"), *totals)


def _select_hot_keys(lookup: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short keys, using a histogram to avoid a sort."""
    short_keys = lookup.filter(
        F.octet_length(F.col("key").cast("string")) <= MAX_BROADCAST_KEY_BYTES
    )
    bucket = F.floor(4 * F.log2("uses"))
    histogram = sorted(short_keys.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        -1,
    )
    return short_keys.filter(bucket > cutoff).drop("uses")
