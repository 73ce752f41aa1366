"""Test sequence packing: token round trips and sum-of-squares bin packing."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import floor
from tokenizers import Tokenizer

from curbside.llm import packing, tokens
from curbside.llm.jobs import packed_sequences, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    write_input_folder,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece, start, len(chunk), chunk.tobytes()


def check_sequence_lengths(pieces):
    """Assert that pieces are contiguous and return the token count of each sequence."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in to_sorted_tuples(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return token_counts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_bytes", [0, tokens.CACHE_BYTES])
def test_encoder_matches_tokenizers_library(monkeypatch, name, cache_bytes):
    monkeypatch.setattr(tokens, "CACHE_BYTES", cache_bytes)
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    reference = Tokenizer.from_str(tokenizer_json)
    encoder = tokens.Encoder(tokenizer_json)
    rng = random.Random(0)
    extra_cases = [
        "ΟΔΟΣ e\u0301 \u0301x it 's",
        "a<|endoftext|>b <|endoftext|>",
        "\u2003",
        "x" * 5000,
    ]
    extra_cases += [
        "J\u030c İ. İİ a<\u0338 é. 🌮. IT'S don't'",
        "ends in a",
        ".starts with a mark",
    ]
    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        extra_cases,
        [generate_text(rng, 50) for _ in range(9)],
        EDGE_CASE_TEXTS,
    ):
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_each_placement_minimises_sum_of_squares():
    rng, capacity, gaps = random.Random(2), 20, []
    lengths = [rng.randint(1, capacity) for _ in range(400)]

    def placement_cost(bin_id, length):
        counts = Counter(gap - length * (i == bin_id) for i, gap in enumerate(gaps))
        return sum(count**2 for gap, count in counts.items() if gap), gaps[bin_id]

    placements = packing.place_by_sum_of_squares(lengths, capacity)
    for length, (bin_id, offset) in zip(lengths, placements):
        if candidates := [i for i, gap in enumerate(gaps) if gap >= length]:
            assert placement_cost(bin_id, length) == min(
                placement_cost(i, length) for i in candidates
            )
        else:
            gaps.append(capacity)
        assert offset == capacity - gaps[bin_id]
        gaps[bin_id] -= length


def test_packing_job_uses_near_optimal_sequence_count(spark, tmp_path):
    rng = random.Random(3)
    rows = list(
        enumerate(
            generate_text(rng, int(rng.lognormvariate(5, 1.2))) for _ in range(300)
        )
    )
    folder = write_input_folder(tmp_path, documents=documents(spark, rows))
    pieces = packed_sequences(spark, folder).toArrow()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 2048)
    ]
    assert (
        to_sorted_tuples(pieces, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    lengths = check_sequence_lengths(pieces).values()
    assert max(lengths) == 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_edge_case_rows_round_trip_across_multiple_pools(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_BYTES", 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a " * 15),
        (21, "a " * 16),
        (22, "long " * 30_000),
    ]
    rows += [(None, "unnamed"), *[(30, "repeated row")] * 40]
    docs = add_conflicting_columns(documents(spark, rows), "pool", "ids", "offset")
    pieces = packing.pack_documents(docs, get_tokenizer_path(), capacity=16)
    actual = pieces.toArrow()
    columns = ("doc_id", "piece", "start", "length", "ids")
    assert Counter(to_sorted_tuples(actual, *columns)) == Counter(
        expected_pieces(rows, 16)
    )
    assert max(check_sequence_lengths(actual).values()) == 16

    sequences = dict(
        to_sorted_tuples(packing.assemble_sequences(pieces), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in to_sorted_tuples(
        actual, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_sequences_are_ordered_by_stretch_key(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL_BYTES", 2000)
    docs = documents(spark, [(i, "a b c") for i in range(300)])
    pieces = packing.pack_documents(
        docs, get_tokenizer_path(), 16, stretch=floor(docs.doc_id / 10)
    )
    ordered_ids = [
        doc_id for _, doc_id in to_sorted_tuples(pieces, "sequence_id", "doc_id")
    ]
    assert (
        max(abs(doc_id - position) for position, doc_id in enumerate(ordered_ids)) < 50
    )


def test_empty_input_returns_no_pieces(spark):
    assert packing.pack_documents(documents(spark, []), get_tokenizer_path()).isEmpty()
