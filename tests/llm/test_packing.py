"""Packing: ids equal the tokenizer's, nothing is lost, and the plan is best-fit decreasing."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from plexus.llm.packing import pack_documents, plan_packing
from tests.llm.rows import ODD_TEXTS, documents, prose

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def best_fit_decreasing(lengths, capacity):
    """Number of sequences when every piece searches all open ones."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(8))
def test_plan_equals_plain_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 50, 64, 100])
    lengths = [min(capacity, int(rng.paretovariate(0.7))) for _ in range(rng.randrange(1, 600))]
    histogram = {x: lengths.count(x) for x in set(lengths)}
    rooms = defaultdict(lambda: capacity)
    plan = plan_packing(histogram, capacity).tolist()
    for length, piece, run, first, offset in sorted(plan, key=lambda row: (-row[0], row[1])):
        following = [p for n, p, *_ in plan if n == length and p > piece]
        for k in range(min(following, default=histogram[length]) - piece):
            assert rooms[first + k % run] == capacity - offset - length * (k // run)
            rooms[first + k % run] -= length
    assert sorted(rooms.values()) == best_fit_decreasing(lengths, capacity)


@pytest.mark.skipif(not os.path.isfile(PATH), reason="no tokenizer file")
def test_round_trip(spark):
    texts = (ODD_TEXTS + [prose(i, 30 * i) for i in range(40)] + [prose(3, 90)] * 3
             + ["one <|endoftext|> two", "<|ENDOFTEXT|>x", "a<|startoftext|><|endoftext|>", "<|endoftext |>"])
    packed = pack_documents(documents(spark, texts, extra={"length": 1, "offset": "x"}), PATH, capacity=256,
                            keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(PATH)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        pieces[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.ids) and r.length == len(r.ids) // 4 <= 256
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(pieces[i])
        assert np.frombuffer(b"".join(p[2] for p in parts), "<u4").tolist() == ids
        assert [p[:2] for p in parts] == [(k, 256 * k) for k in range(len(parts))]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) == len(best_fit_decreasing([r.length for r in packed], 256))


@pytest.mark.skipif(not os.path.isfile(PATH), reason="no tokenizer file")
def test_empty_table(spark):
    assert pack_documents(documents(spark, []), PATH).count() == 0
