"""Test that sequence packing preserves every document's tokens and wastes little capacity."""

import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from heatledger.llm.packing import (
    best_two_fit,
    pack_pieces,
    build_packing_manifest,
    assemble_sequences,
)
from heatledger.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from heatledger.session import stash
from tests.support.tables import read_rows


def reference_best_two_fit(sizes, capacity):
    remaining = sorted(sizes, reverse=True)
    while remaining:
        packed = []
        for size in list(remaining):
            if sum(packed) + size <= capacity:
                packed.append(size)
                remaining.remove(size)
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if sum(packed[:-1]) + sum(pair) <= capacity
        ]
        best_pair = max(pairs, key=lambda pair: (sum(pair), min(pair)), default=())
        if len(packed) > 1 and sum(best_pair) > packed[-1]:
            remaining = sorted(
                (Counter([*remaining, packed.pop()]) - Counter(best_pair)).elements(),
                reverse=True,
            )
            packed += best_pair
        yield Counter(packed)


def expand_packing_plan(sizes, capacity):
    return [
        pattern
        for pattern, count in best_two_fit(Counter(sizes), capacity)
        for _ in range(count)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_per_item_reference(seed):
    rng = random.Random(seed)
    sizes = rng.choices(rng.sample(range(1, 41), 2 + seed), k=120)
    assert expand_packing_plan(sizes, 40) == list(reference_best_two_fit(sizes, 40))


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert expand_packing_plan([4, 4, 3, 3, 3, 3], 10) == [Counter([4, 3, 3])] * 2


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(sample_dir, name):
    rng = random.Random(1)
    fragments = [
        *"ab É'1²!\n\t\r\x1c\x85\xa0語🙂\0",
        "  ",
        "'ll",
        "\N{EM SPACE}",
        "\N{COMBINING TILDE}",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(2000)]
    texts += ["a  <|endoftext|> b", "z" * 5000, " " * 5000 + "x"]
    texts += [row["text"] for row in read_rows(sample_dir, "documents")[:150]]
    expected = Tokenizer.from_file(resolve_tokenizer_path(name)).encode_batch(
        texts, False, False
    )
    actual = Encoder(Path(resolve_tokenizer_path(name)).read_text("utf-8")).encode(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in actual] == [encoding.ids for encoding in expected]


def test_documents_round_trip_through_packed_sequences(corpus, prose):
    texts = [
        "twice",
        None,
        "",
        " a" * 63,
        " a" * 64,
        prose(20_000),
        *map(prose, range(60)),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    packed_df = stash(
        pack_pieces(
            tokenize_into_pieces(corpus(texts), resolve_tokenizer_path(), 64),
            64,
            lanes=3,
        )
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.drop("ids").collect())
    restored = [[] for _ in texts]
    for doc_id, piece, start, length, sequence_id, offset in pieces:
        assert piece == 0 or (length, start) == (64, len(restored[doc_id]))
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    expected = [[*tokenizer.encode(text or "").ids, 0] for text in texts]
    assert restored == [expected[0] * 2, *expected[1:]]
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) == len(
        expand_packing_plan([piece.length for piece in pieces], 64)
    )


def test_rejects_piece_exceeding_capacity(table):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(table([(1, 0, 9)], "doc_id bigint, piece int, length bigint"), 8)


def test_empty_input(corpus):
    assert build_packing_manifest(corpus([]), resolve_tokenizer_path()).collect() == []
