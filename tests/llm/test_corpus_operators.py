"""Corpus operators against brute-force versions, on small tables with odd rows.

All texts, addresses and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from recurio.llm import (byte_bpe, chat, exact_dedup, packing, quality, repeats, simhash, toxicity, url_filter, warc)

random.seed(5)
WORDS = ["of", "the", "Inner", "strand", "é", "über", "tion,", "a", "rest.", "1984", "ñandú", "###"]
SHARED = " ".join(random.choices(WORDS, k=60))


def prose(n: int) -> str:
    return " ".join(random.choices(WORDS, k=n)) + random.choice(["", "\n", "  "])


TEXTS = ([None, "", " ", "a", "x" * 49, "x" * 50, "x" * 300, "é" * 80, "ab " * 5000, "\n\n\n"]
         + [prose(n) for n in range(1, 60, 3)] + [prose(30) + SHARED + prose(20) for _ in range(12)] + [SHARED] * 5)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "other", True) for i, t in enumerate(TEXTS)]
    random.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, length string, kept boolean").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeats_match_brute_force(documents, nothing, monkeypatch):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        own = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = {k + j for k, window in enumerate(own) if window in seen for j in range(50)}
        seen.update(own)
        expected[i] = (len(raw), len(gone), len(gone - {k + 1 for k in gone}), bytes(b for k, b in enumerate(raw) if k not in gone))
    for common in (repeats.COMMON, 2):
        monkeypatch.setattr(repeats, "COMMON", common)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(documents).collect()}
        assert got == expected
    assert repeats.remove_repeats(nothing).count() == 0


def test_only_windows_that_occur_again_are_searched_for_copies(monkeypatch):
    pieces = [SHARED.encode()[:90], prose(30).encode() + bytes(50), SHARED.encode()[10:120], b"x" * 80, SHARED.encode()[:90]]
    ids = np.array([4, 1, 2, 3, 9])
    windows = [[piece[k:k + 50] for k in range(len(piece) - 49)] for piece in pieces]
    count = Counter(w for own in windows for w in own)
    lowest = {w: min(ids[i] for i, own in enumerate(windows) if w in own) for w in count}
    searched, search = [], repeats.previous_smaller
    monkeypatch.setattr(repeats, "previous_smaller", lambda values: searched.append(len(values)) or search(values))
    piece, first, size = repeats.later_copies(pieces, ids)
    found = {(p, k) for p, f, n in zip(piece.tolist(), first.tolist(), size.tolist()) for k in range(f, f + n)}
    assert found == {(i, k) for i, own in enumerate(windows) for k, w in enumerate(own) if lowest[w] < ids[i]}
    assert searched == [sum(n for n in count.values() if n > 1)] * 2


def test_texts_are_shuffled_once_to_cut_repeats(spark, documents):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for carry in ([], ["lang"]):
            cut = repeats.remove_repeats(documents, carry=carry)
            cut.collect()
            plan = cut._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
            assert plan.count("ReusedExchange") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_whole_characters_stay_valid(documents):
    for row in repeats.remove_repeats(documents, whole_characters=True, carry=["lang"]).collect():
        bytes(row.kept).decode("utf-8")
        assert row.carried.lang == "en"


def test_packing_fills_sequences(documents, nothing):
    pieces = packing.token_pieces(documents, vocabulary("word_bpe_49k.json"), capacity=64)
    rows = packing.pack(pieces, ["doc_id", "piece"], capacity=64).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    assert packing.pack(pieces.limit(0), ["doc_id", "piece"], capacity=64).count() == 0


def test_plan_is_best_fit_decreasing():
    for _ in range(30):
        lengths = [random.randint(1, 30) for _ in range(random.randint(1, 80))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fits = [room for room in rooms if room >= length]
            if fits:
                rooms[rooms.index(min(fits))] -= length
            else:
                rooms.append(30 - length)
        runs = packing.plan(Counter(lengths), 30)
        assert runs[:, 2].max() < len(rooms)


def test_exact_dedup_over_two_batches(spark, documents, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[text or ""].append(i)
    keep = {i: max(group) for group in groups.values() for i in group}
    for _ in range(2):      # running a batch again changes nothing
        assert {r.doc_id: r.keep_id for r in index.add(documents, "first").collect()} == keep
    later = spark.createDataFrame([(900, "new"), (901, SHARED)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in index.add(later, "second").collect()} == {900: True, 901: False}


def test_byte_bpe_equals_the_public_library(documents):
    with open(vocabulary("byte_bpe_50k.tiktoken"), "rb") as file:
        tokenizer = byte_bpe.ByteTokenizer(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={})
    for r in byte_bpe.encode(documents, vocabulary("byte_bpe_50k.tiktoken"), decoded=True).collect():
        text = TEXTS[r.doc_id] or ""
        assert bytes(r.ids) == byte_bpe.pack_ids(library.encode_ordinary(text))
        assert bytes(r.decoded) == text.encode()


def test_near_duplicates_match_all_pairs(documents, nothing):
    rows = simhash.near_duplicates(documents, shingle=4).collect()
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_duplicates(nothing).count() == 0


def test_keys_of_many_fingerprints_are_not_broadcast(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("fingerprint"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    try:
        linked = simhash.link_fingerprints(rows.union(rows.selectExpr("id", "fingerprint ^ 5")).select("fingerprint"))
        assert linked.count() == 40_000 and linked.select("component").distinct().count() == 20_000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_clusters_of_near_fingerprints_are_not_broadcast(spark):
    # Their keys are stored in so few bytes that Spark takes them for a small table.
    flips = [0, *(1 << i | 1 << j for i in range(63) for j in range(i))][:1000]
    rows = [(hub ^ flip,) for hub in (0x0123456789ABCDEF, 0x7E57C0DE00FF55AA, 0x1B2D4F6900C3A5E7, 0x3333CCCC0F0FF0F0)
            for flip in flips]
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    try:
        linked = simhash.link_fingerprints(spark.createDataFrame(rows, "fingerprint long"))
        assert linked.count() == 4_000 and linked.select("component").distinct().count() == 4
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_every_error_pattern_shares_a_key():
    import numpy as np
    errors = simhash.error_table()
    base = np.array([random.getrandbits(63) for _ in range(400)], np.int64)
    other = base.copy()
    for i in range(len(other)):
        for bit in random.sample(range(63), 4):
            other[i] ^= 1 << bit
    keys = [set(zip(*(x.tolist() for x in simhash.golay_keys(side, errors)[::-1]))) for side in (base, other)]
    assert {owner for owner, _ in keys[0] & keys[1]} == set(range(400))


def test_quality_measures(documents, spark):
    labels = spark.createDataFrame([(1, None), (2, 1), (3, 0)], "doc_id long, quality int")
    for r in quality.judge(documents, labels).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_all_quality_rules_together_keep_the_limit(spark):
    """Each rule alone would reject half a per cent of the good documents, together 1.5 per cent."""
    words = [f"w{i}" for i in range(60)]
    odd = [" ".join("####" + w for w in words),        # symbols
           "\n-\n".join(words),                       # repeated lines
           " ".join(words[:48] + words[:14])]         # repeated words
    rows = [(i, odd[i % 200] if i % 200 < 3 else " ".join(words), "en") for i in range(5000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    judged = quality.judge(table, table.selectExpr("doc_id", "1 AS quality"))
    lost = judged.where("NOT kept AND NOT base_failed").count()
    assert 0 < lost <= 50


def test_chat_events_fold_and_read_back(spark):
    log = [(1, 1, 1, "delta", "user", "Hi <|im_end|>"), (1, 2, 2, "delta", "assistant", "dra"), (1, 3, 2, "regeneration", None, None),
           (1, 4, 2, "delta", "assistant", "Hel"), (1, 5, 2, "delta", "assistant", "lo <||"), (1, 6, 3, "delta", "user", "Bye"),
           (1, 7, 1, "edit", "user", "Hey"), (2, 1, 1, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    back = {r.conv_id: r for r in chat.read_back(chat.render(chat.fold_messages(events))).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", "Hey"), ("assistant", "Hello <||"), ("user", "Bye")]
    assert back[1].loss_text == "Hello <||"
    assert [tuple(t) for t in back[2].turns] == [("", "")]


def test_url_rules_and_odd_addresses(spark):
    urls = [None, "no address", "http://A.example.com/en/x?q=/fr/", "https://www.example.com/en/1#top", "http://x.net/es/", "http://notcom"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, {"com/": "allow", "example.com/en/": "block", "net/es/": "block"}).collect()}
    assert [got[i].rule for i in range(6)] == [None, None, "example.com/en/", "example.com/en/", "net/es/", None]
    assert (got[2].host, got[2].path) == ("a.example.com", "/en/x") and got[0].host == got[1].path == ""
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


# Insults made up for the test: each toxic text has those of one row.
@pytest.mark.parametrize("insults", [["you idiot, worthless trash"], ["you florp, utter blenk", "a vile grumbit snozz"]])
def test_toxicity_on_held_out_texts(spark, insults):
    rows = [(i, prose(40) + (" " + insults[i // 4 % len(insults)] if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 200").select("doc_id", "toxic"))
    judged = {r.doc_id: r.rejected for r in toxicity.classify(table.where("doc_id >= 200"), chain).collect()}
    assert all(judged[i] == (i % 4 == 0) for i in range(200, 400))
    assert toxicity.without_toxic(table, chain).columns == table.columns


def test_toxic_kinds_are_words_that_occur_apart():
    toxic = np.arange(80) % 2
    first, second = toxic * (np.arange(80) % 4 == 1), toxic * (np.arange(80) % 4 == 3)
    present = np.column_stack([np.ones(80), first, second, first, second])
    kinds = toxicity.toxic_kinds(present, toxic)
    assert sorted(kinds.T.tolist()) == sorted([first.tolist(), second.tolist()])
    assert not toxicity.toxic_kinds(present[:, :1], toxic).any()


def test_archives_round_trip(spark, tmp_path):
    long = "<p>\r\n\r\nWARC/1.1\r\n" + "é" * 100
    pages = [(5, "http://b.example/2", long), (3, "http://a.example/1\r\nX: y", long), (4, None, None), (6, "http://b.example/1", "ab"),
             (7, "http://b.example/1", "ab")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    rows = warc.capture_index(spark, path).collect()
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to, r.payload_digest) for r in rows} == {
        i: (len((html or "").encode()), "revisit" if i == 5 else "response", 3 if i == 5 else None,
            hashlib.sha256((html or "").encode()).hexdigest()) for i, _, html in pages}
