"""Whitening, MinHash near-duplicates and token alignment against brute-force versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from recurio.llm import alignment, minhash, perfect_hash, whitening

WORDS = ["of", "the", "Inner", "strand", "é", "über", "tion,", "a", "rest.", "1984", "ñandú", "###", "x" * 70]


def near_copies(rng: random.Random) -> list[str | None]:
    """Unrelated texts, chains of ever more edited copies, equal texts and odd ones."""
    texts: list[str | None] = [None, "", " \t", "one", "One", "two words", "a b c", "a  B\nc", "ab " * 3000]
    for size in (10, 60, 200):
        words = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(size)]
        for _ in range(12):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, size // 60)):
                words[rng.randrange(size)] = "edited" + str(rng.randrange(1000))
    return texts + texts[-3:]


def test_near_duplicates_match_all_pairs(spark):
    texts = near_copies(random.Random(3))
    rows = [(i, t, "clash", True) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows + rows[:1] + rows[20:21], "doc_id long, text string, key string, kept boolean").repartition(3)
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    linked = {i: [j for j in sets if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])] for i in sets}
    for _ in sets:
        group = {i: min([group[i], *(group[j] for j in linked[i])]) for i in sets}
    found = minhash.near_duplicates(documents, shingle=3, percent=85).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
    assert minhash.near_duplicates(documents.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    agree = []
    for _ in range(200):
        base = rng.integers(0, 1 << 63, 400).astype(np.uint64)
        agree.append((minhash.signature(base[:300]) == minhash.signature(base[100:])).mean())
    assert abs(np.mean(agree) - 0.5) < 0.02


@pytest.mark.parametrize("scale", [1, 1e9])
def test_whitening_matches_numpy(spark, scale):
    rng = np.random.default_rng(4)
    entries = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * scale
    rows = [(i, v.tolist()) for i, v in enumerate(entries)] + [(300, None), (301, [None] * 6), (302, [float("nan")] * 6),
                                                              (303, [1.0]), (304, []), (305, [float("inf")] + [0.0] * 5)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    fitted = whitening.fit(vectors, components=4)
    white = whitening.transform(vectors, fitted)
    found = {r.vec_id: r for r in white.collect()}
    assert sorted(found) == list(range(300))
    whole = [[int(x) for x in row] for row in np.floor(1024 * entries) + 100_000]
    totals = [sum(c) for c in zip(*whole)]
    for i, row in enumerate(whole):
        exact = sum((300 * x - s) ** 2 for x, s in zip(row, totals))
        assert found[i].deviation == (exact if exact < 1 << 63 else None)
    values = np.array(whole, float)
    values -= values.mean(0)
    variances, directions = np.linalg.eigh(values.T @ values / 300)
    expected = np.abs(values @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4]))
    np.testing.assert_allclose(np.abs([found[i].whitened for i in range(300)]), expected, atol=1e-6)
    assert whitening.identity_error(white, fitted) < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<float>")
    fitted = whitening.fit(same)
    assert [(r.deviation, r.whitened) for r in whitening.transform(same, fitted).collect()] == [(0, [None, None])] * 2
    assert whitening.fit(same.limit(0)) is None


def test_perfect_hash_numbers_every_key():
    rng = np.random.default_rng(2)
    keys = np.unique(rng.integers(0, 1 << 63, 20_000).astype(np.uint64))
    bucket = (keys % np.uint64(7)).astype(np.int64)
    function = perfect_hash.PerfectHash([perfect_hash.build(keys[bucket == b]) for b in range(7)] + [[]])
    assert sorted(function(keys, bucket)) == list(range(len(keys)))
    assert function.starts.tolist() == [0, *np.cumsum(np.bincount(bucket, minlength=8)).tolist()]


ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "\n", "a \n b", "é ü  ñ", "x▁ y", "a\xa0 b", "<|endoftext|> <s> <0x0A>", "日本 🙂🙂 x",
       "x" * 3000, "it's we'll  I'd", "\x1c a\x1d b", "    indented\n        code(  )", "1984 3.14 $$$ ###", " " * 500, "of the of the"]


@pytest.mark.parametrize("bucket,part", [(1 << 16, 32), (10, 2)])
def test_alignment_matches_the_public_libraries(spark, monkeypatch, bucket, part):
    monkeypatch.setattr(alignment, "BUCKET", bucket)
    monkeypatch.setattr(alignment, "PART", part)
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    bytewise, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    bytewise.encode_special_tokens = True
    written = alignment.visible_bytes()

    def piece_bytes(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    aligned = {}
    for i, text in enumerate(ODD):
        a, b = bytewise.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        parts_a = [bytes(map(written.__getitem__, bytewise.id_to_token(t))) for t in a]
        parts_b = list(map(piece_bytes, b))
        if not text or b"".join(parts_b) != (" " + text).encode():
            continue
        ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b)))
        links = [(x, y) for x, end_a, own_a in zip(a, ends_a, parts_a) for y, end_b, own_b in zip(b, ends_b, parts_b)
                 if max(end_a - len(own_a), end_b - len(own_b)) < min(end_a, end_b)]
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))))
            start = end
        aligned[i] = len(a), len(b), groups, links
    counts = Counter(link for *_, links in aligned.values() for link in links)
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, n_a int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(documents, *files).collect()}
    assert len(found) == len(ODD) and len(aligned) == len(ODD) - 3
    for i in found:
        n_a, n_b, groups, links = aligned.get(i, (0, 0, [], []))
        assert found[i] == (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""), ODD[i]
    assert alignment.align_tokenizers(documents.limit(0), *files).count() == 0
