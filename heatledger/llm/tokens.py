"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from heatledger.llm.batches import Columns, map_slices
from heatledger.llm.corpus import select_doc_texts

TOKEN_ID_DTYPE = np.dtype("<u4")
# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
BYTE_LEVEL_SPLIT = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s"
)
# Character runs long enough that tiktoken may take quadratic time or overflow the stack.
LONG_RUN = r"\S{500}|[\s\v\x85\pZ]{500}"


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Return ``(doc_id, piece, start, length, ids)``, with IDs as little-endian 32-bit integers.

    ``eos_token_id`` is appended to every document, so an empty one has length 1. Only documents
    longer than ``max_length`` are split, and only their first piece may be shorter than that.
    Duplicate rows produce duplicate pieces. The tokenizer file is read on the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        encoded = _get_cached_encoder(definition.value).encode(batch["text"])
        pieces = []
        for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded):
            ids = np.append(text_ids, TOKEN_ID_DTYPE.type(eos_token_id))
            bounds = [
                0,
                *range(len(ids) % max_length or max_length, len(ids) + 1, max_length),
            ]
            for piece_idx, (start, end) in enumerate(pairwise(bounds)):
                pieces.append(
                    (doc_id, piece_idx, start, end - start, ids[start:end].tobytes())
                )
        return list(zip(*pieces))

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_slices(select_doc_texts(docs), tokenize_batch, schema)


class Encoder:
    """A ``tokenizers`` wrapper with an equivalent ``tiktoken`` fast path for byte-level BPE."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._merger = self._rank_merger(json.loads(self._tokenizer.to_str())["model"])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token IDs of each text, without adding special tokens."""
        has_long_run = pc.match_substring_regex(texts, LONG_RUN).to_pylist()
        return list(map(self._ids, texts.to_pylist(), has_long_run))

    def _ids(self, text: str, has_long_run: bool) -> np.ndarray:
        if (
            self._merger is None
            or has_long_run
            or any(token in text for token in self._added)
        ):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids,
                TOKEN_ID_DTYPE,
            )
        return np.array(self._merger.encode_ordinary(text), TOKEN_ID_DTYPE)

    def _rank_merger(self, model: dict) -> tiktoken.Encoding | None:
        """Build a ``tiktoken`` encoding for byte-level BPE with IDs in merge order, else None."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if self._tokenizer.normalizer or not isinstance(
            pre_tokenizer, pre_tokenizers.ByteLevel
        ):
            return None
        if (
            model["type"] != "BPE"
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
        ):
            return None
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(set(merge_ids)):
            return None
        # The vocabulary stores printable bytes as is, and the rest as code points starting at 256.
        printable = {ord(char) for char in pre_tokenizer.alphabet()}
        byte_decoder = dict(enumerate(sorted(set(range(256)) - printable), start=256))
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in model["vocab"].items()
            if token not in self._added
        }
        return tiktoken.Encoding(
            "byte_level",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Return an encoder cached per Python worker, since loading takes longer than a small task."""
    return Encoder(definition)
