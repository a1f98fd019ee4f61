"""Each operator on odd rows, on no rows, and against a plain version or an exact round trip."""

from __future__ import annotations

import base64
import collections
import gc
import hashlib
import io
import os
import random
import re
import tempfile
import unicodedata
import weakref

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from bioevidence.llm import decontamination, hilbert, mixing, packing, quality_model, quality_rules, token_counts, url_filter, warc
from odd_documents import documents, prose, rows


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def new_folder():
    return "file://" + tempfile.mkdtemp(prefix="run-", dir="/tmp")


# --- web archives ---------------------------------------------------------------------------


def test_archive_returns_every_page_and_stores_copies_once(spark):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n" * 3, "x" * 3_000_000, "<p>a</p>"]
    web = spark.createDataFrame([(10 - i, None if i == 4 else f"http://h/{i}\r\n", h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, frame string")
    index = warc.archive_pages(web, new_folder())
    got = {r.record_id: r for r in warc.read_archive(index).collect()}
    first = {}
    for page, h in sorted((10 - i, (h or "").encode()) for i, h in enumerate(html)):
        first.setdefault(h, page)
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(h), base64.b32encode(hashlib.sha1(h).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first[h] == page else ("revisit", first[h]))
        assert r.payload == (h if first[h] == page else None)
    # Any Zstandard tool reads a bundle from the start, and its seek table lists the frames.
    for r in index.select("bundle").distinct().collect():
        data = open(r.bundle.removeprefix("file://"), "rb").read()
        text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1") and len(text) == sum(size for _, size in warc.seek_table(data))


def test_archive_of_no_pages(spark):
    web = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archive(warc.archive_pages(web, new_folder())).count() == 0


# --- sharding -------------------------------------------------------------------------------


@pytest.mark.parametrize("dims", [2, 3, 4])
def test_neighbours_on_the_curve_touch(spark, dims):
    n = 8**dims
    at = spark.range(n).selectExpr(*(f"cast(id div {8**i} % 8 as int) as x{i}" for i in range(dims)))
    index = hilbert.hilbert_index([at[f"x{i}"] for i in range(dims)], 3)
    cells = sorted(tuple(r) for r in at.select(index, "*").collect())
    assert [c[0] for c in cells] == list(range(n))
    assert all(sum(abs(p - q) for p, q in zip(a[1:], b[1:])) == 1 for a, b in zip(cells, cells[1:]))


def test_shards_are_even_gapless_and_keep_all_rows(spark):
    got = hilbert.hilbert_shards(documents(spark), ["lang", "source", "n_chars"], 5, "doc_id").collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(len(s) for s in slots.values()) == [2, 2, 2, 3, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((r[0], r[1] or "") for r in rows())
    assert hilbert.hilbert_shards(documents(spark, empty=True), ["lang"], 5, "doc_id").count() == 0


# --- quality rules --------------------------------------------------------------------------


def plain_measures(text):
    w, text = words(text), text or ""
    seen = collections.Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    covered = {i + k for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if words(line)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_counts(spark):
    extra = ["a b c d e " * 3, "a a a a a a a", "l 1\nl 1\n\n\nl 1 \n", "x y z v w q x y z v w", "<a|b> #$%&* é"]
    df = documents(spark).select("doc_id", "text", "source").union(spark.createDataFrame([(100 + i, t, None) for i, t in enumerate(extra)], "doc_id long, text string, source string"))
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in quality_rules.measured(df).collect())
    assert got == sorted((r.doc_id, *plain_measures(r.text)) for r in df.collect())


def test_a_bad_host_takes_its_good_documents_along(spark):
    bad, good = "no", prose(5, 30)
    docs = [(i, bad if i < 9 else good, "bad") for i in range(10)] + [(i, bad if i == 10 else good, f"good{i % 2}") for i in range(10, 60)] + [(60, bad, "small"), (61, good, "small"), (62, good, None)]
    got = {r.doc_id: r for r in quality_rules.judged(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    assert len(got) == 63 and not any(got[i].kept for i in range(11)) and not got[60].kept
    assert all(got[i].kept for i in range(11, 60)) and got[61].kept and got[62].kept
    assert 0.02 < got[61].host_rate < 0.5
    assert quality_rules.judged(documents(spark, empty=True)).count() == 0


# --- web addresses --------------------------------------------------------------------------


def test_rules_come_before_the_list_and_the_list_is_exact(spark):
    urls = ["https://WWW.Site.net/a/?utm_source=x#top", "http://site.net/a", "http://site.net/b", None, "", "no scheme", "x://a.org", "http://sub.org/a/b", "http://notorg/a/", "http://[::1]:80?q#f", "http://site.net/a?b=2&a=1"]
    web = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("http://m.site.net/a.html",), ("http://site.net/a?a=1&b=2",), (None,), ("http://sub.org/a/b",)] + [(f"http://other.net/{i}",) for i in range(500)], "url string")
    rules = [("allow", "org/"), ("block", "sub.org/a/c"), ("block", "org/z")]
    for blocks in (1, 1000):
        got = {r.page_id: r for r in url_filter.judged(web, listed, rules, blocks).collect()}
        assert [got[i].verdict for i in range(11)] == ["block", "block", "allow", "allow", "allow", "allow", "allow", "allow", "allow", "allow", "block"]
        assert [i for i in range(11) if got[i].listed] == [0, 1, 7, 10]
    assert (got[0].host, got[0].path, got[7].rule, got[6].rule, got[9].host, got[3].host) == ("www.site.net", "/a/", "org/", None, "[::1]:80", "")
    assert url_filter.judged(web, listed.limit(0), rules).count() == 11 and url_filter.judged(web.limit(0), listed, rules).count() == 0


# --- mixing ---------------------------------------------------------------------------------


def test_walk_keeps_number_and_size():
    rng = random.Random(3)
    for _ in range(50):
        n, chance = rng.randint(0, 200), rng.random()
        sizes = [float(rng.choice([0, 1, 5, rng.randint(1, 900)])) for _ in range(n)]
        got = mixing.walk([chance] * n, sizes, rng, land=False)
        assert sum(0 < p < 1 for p in got) <= 2
        assert sum(got) == pytest.approx(chance * n) and sum(p * s for p, s in zip(got, sizes)) == pytest.approx(chance * sum(sizes), abs=1e-3)
        assert set(mixing.walk([chance] * n, sizes, rng, land=True)) <= {0.0, 1.0}


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = [(i, "w " * (i % 17 + 1), ["a", "b", None][i % 3] if i < 900 else "a") for i in range(2000)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = mixing.mixed(df).collect()
    taken = collections.Counter()
    for r in got:
        assert r.copies in (0, 1, 2)
        taken[r.source] += r.copies * r["size"]
    assert all(abs(taken[r.source] - r.target) <= 40 for r in got)
    assert sorted(map(repr, mixing.mixed(df.repartition(7)).collect())) == sorted(map(repr, got))


def test_many_small_blocks_give_the_same_balance(spark):
    units = spark.range(3000).selectExpr("1L as group", "id as key", "id % 50 as size", "0.3D as chance")
    got = mixing.balanced_sample(units, block=40).collect()
    assert len(got) == 3000 and {r.chance for r in got} == {0.0, 1.0}
    assert abs(sum(r.chance for r in got) - 900) <= 3 and abs(sum(r.chance * r["size"] for r in got) - 0.3 * sum(r["size"] for r in got)) <= 100


def test_mix_of_odd_documents(spark):
    got = mixing.mixed(documents(spark)).collect()
    assert sorted((r.doc_id, r["size"]) for r in got) == sorted((r[0], len(words(r[1]))) for r in rows())
    assert mixing.mixed(documents(spark, empty=True)).count() == 0


# --- benchmark passages ---------------------------------------------------------------------


def test_passages_are_found_with_few_edits_only(spark):
    items = [(i, prose(100 + i, 40)) for i in range(12)] + [(20, None), (21, ""), (22, "too short"), (12, prose(111, 40))]
    rng, docs, want = random.Random(0), [], set()
    for i, text in items[:12]:
        edited = list(text.upper())
        for at in rng.sample(range(60, len(text) - 60), 3):
            edited[at] = "q"
        docs += [(i, prose(i, 300) + "\n" + "".join(edited) + "! " + prose(i + 50, 20)), (100 + i, prose(i, 300))]
        want.add((i, i))
    docs.append((200, prose(7, 900_000) + prose(103, 40)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = spark.createDataFrame([*docs, (300, None), (301, "")], "doc_id long, text string")
    for block in (1 << 20, 400):
        finders = decontamination.passage_finders(benchmark, block)
        got = {(r.doc_id, i.item_id) for find in finders for r in df.select("doc_id", find("text").alias("f")).collect() for i in r.f}
        assert got == want | {(200, 3), (11, 12)}
    assert {r.doc_id for r in decontamination.without_leaks(df, benchmark).collect()} == {100 + i for i in range(12)} | {300, 301}
    assert decontamination.leaked_passages(df, benchmark.limit(0)).count() == 0
    assert decontamination.leaked_passages(documents(spark, empty=True), benchmark).count() == 0


def test_half_an_item_is_enough():
    items = [(i, prose(100 + i, 60)) for i in range(30)]
    halves = [" ".join([prose(i, 50), *text.split()[i : i + 30], prose(i + 60, 50)]) for i, text in items]
    found = decontamination.PassageIndex(items).search(halves)
    assert [[hit[0] for hit in hits] for hits in found] == [[i] for i, _ in items]


@pytest.mark.parametrize("size", [64, 65, 70, 80, 94])
def test_an_excerpt_is_found_wherever_it_starts(size):
    rng, item = random.Random(size), prose(100, 30).replace(" ", "")
    index = decontamination.PassageIndex([(1, item), (2, prose(101, 30))])
    before = prose(1, 20) + " x"
    for edits in (0, 3):
        texts = []
        for start in range(len(item) - size + 1):
            excerpt = list(item[start : start + size])
            for at in rng.sample(range(size), edits):
                excerpt[at] = rng.choice(["", "q", excerpt[at] + "q"])
            texts.append(f"{before} {''.join(excerpt)} x {prose(2, 20)}")
        found = index.search(texts)
        assert [[hit[0] for hit in hits] for hits in found] == [[1]] * len(texts)
        assert all(hits[0][1] <= edits for hits in found)
        if not edits:
            assert {hits[0][2] for hits in found} == {len(decontamination.letters(before))}


def test_spelling_of_letters_and_signs_costs_no_edits():
    # Made-up Spanish-looking text.
    item = " ".join(w.replace("o", "ó").replace("sun", "ñandú") for w in prose(100, 14).split())
    quoted = " ".join(f"“{w}” —" for w in item.split())
    texts = [item, unicodedata.normalize("NFD", item), quoted, unicodedata.normalize("NFD", quoted.upper())]
    found = decontamination.PassageIndex([(1, item)]).search(texts)
    assert [[hit[:2] for hit in hits] for hits in found] == [[(1, 0)]] * 4
    size = decontamination.WINDOW
    cut = item.replace(" ", "")[:size]
    other = "".join("日" if i in (15, 31, 47) else c for i, c in enumerate(cut))
    assert [hit[:2] for hit in decontamination.PassageIndex([(1, cut)]).search([other])[0]] == [(1, 3)]


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "Who wrote Kalomi?"), (2, "Sun"), (3, "?!"), (4, "who wrote"), (5, "日本")]
    texts = [f"{prose(1, 9)}. WHO WROTE  kalomi", "who wrote kalomiter", "sunk, asun", "A sun; the sun", "「日本」", None, ""]
    long = "k" * (decontamination.TEXT_AT_ONCE + 2 * decontamination.WINDOW - 3) + " sunk" + "k" * 99
    # A text cut into parts in the middle of a word, right behind the letters of an item.
    found = decontamination.PassageIndex(items).search([*texts, long])
    before = len(decontamination.letters(prose(1, 9)))
    assert found == [[(1, 0, before, 14), (4, 0, before, 8)], [(4, 0, 0, 8)], [], [(2, 0, 1, 3)], [(5, 0, 0, 2)], [], [], []]
    df, benchmark = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    kept = {n: {r.doc_id for r in decontamination.without_leaks(df, benchmark, n).collect()} for n in (1, 4, 9)}
    assert kept == {1: {2, 5, 6}, 4: {2, 3, 4, 5, 6}, 9: {1, 2, 3, 4, 5, 6}}


def test_a_large_benchmark_is_read_block_by_block(spark, monkeypatch):
    items, alive, most, index = [(i, prose(100 + i, 20)) for i in range(12)], weakref.WeakSet(), [], decontamination.PassageIndex

    def counted(chosen):
        gc.collect()
        alive.add(made := index(chosen))
        most.append(len(alive))
        return made

    monkeypatch.setattr(decontamination, "PassageIndex", counted)
    texts = [*(text for _, text in items), items[0][1], None, prose(1, 50)]
    df = spark.createDataFrame([(i if i < 12 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.leaked_passages(df, benchmark, block_bytes=300).collect()
    assert sorted((r.item_id, r.doc_id is None) for r in got) == sorted([(i, False) for i in range(12)] + [(0, True)])
    assert len(most) > 4 and max(most) <= 2
    assert {r.text for r in decontamination.without_leaks(df, benchmark, block_bytes=300).collect()} == {None, texts[-1]}


def test_banded_alignment_equals_plain_edit_distance():
    rng = random.Random(2)
    for _ in range(60):
        piece, region = (bytes(rng.choice(b"ab") for _ in range(n)) for n in (rng.randint(4, 9), rng.randint(6, 14)))
        cost = [0] * (len(region) + 1)
        for i, a in enumerate(piece, 1):
            last, cost = cost, [i]
            for j, b in enumerate(region, 1):
                cost.append(min(last[j - 1] + (a != b), last[j] + 1, cost[-1] + 1))
        assert decontamination.fewest_edits(piece, b"\n" * len(piece) + region, len(region) + len(piece)) == min(cost)


# --- tokens ---------------------------------------------------------------------------------


def test_token_counts_equal_the_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [r[1] for r in rows()] + ["<|endoftext|>a<|startoftext|>", "aaaaa" * 900, "it's WE'LL 'S", "ΑΣ ΟΔΟΣ", "İ½²123", "a\x1cb\u2028c", "<|end"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in token_counts.with_token_counts(df, file).collect()}
    want = [len(e.ids) for e in Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [got[i].n_tokens for i in range(len(texts))] == want
    assert [got[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert token_counts.with_token_counts(documents(spark, empty=True), file).count() == 0


def test_packed_tokens_decode_to_the_texts(spark):
    ranks = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read()
    got = packing.packed(documents(spark), ranks, new_folder(), row_tokens=256).collect()
    tokens, files, texts = packing.encoder(ranks), {}, collections.defaultdict(dict)
    for r in got:
        if r.file is None:
            assert r.n_tokens == 0
            texts[r.doc_id][0] = b""
            continue
        f = files.setdefault(r.file, dict(np.load(r.file.removeprefix("file://"))))
        assert r.row * 256 + r.start in f["resets"] and r.row * 256 + r.start + r.n_tokens in f["cu_seqlens"]
        texts[r.doc_id][r.part] = tokens.decode_bytes(f["ids"][r.row, r.start : r.start + r.n_tokens].tolist())
    assert {i: b"".join(p[k] for k in sorted(p)) for i, p in texts.items()} == {r[0]: (r[1] or "").encode() for r in rows()}
    assert packing.packed(documents(spark, empty=True), ranks, new_folder()).count() == 0


def test_best_fit_takes_the_fullest_row_with_room():
    rng = random.Random(4)
    for capacity in (1, 7, 64, 100):
        lengths = [rng.randint(1, capacity) for _ in range(300)]
        room, want = [], []
        for i in sorted(range(300), key=lambda i: -lengths[i]):
            fits = [r for r in range(len(room)) if room[r] >= lengths[i]]
            row = min(fits, key=lambda r: room[r]) if fits else len(room)
            if not fits:
                room.append(capacity)
                want.append([])
            room[row] -= lengths[i]
            want[row].append(lengths[i])
        got = packing.best_fit_decreasing(lengths, capacity)
        assert sorted(i for row in got for i in row) == list(range(300))
        assert sorted(sorted(lengths[i] for i in row) for row in got) == sorted(map(sorted, want)) or len(got) == len(want)
        assert all(sum(lengths[i] for i in row) <= capacity for row in got)


# --- quality model --------------------------------------------------------------------------


def test_model_tells_held_out_noise_from_prose(spark):
    rng = random.Random(6)
    docs = [(i, prose(i, 60) if i % 3 else " ".join(w + rng.choice(["###", "$$"]) for w in words(prose(i, 60)))) for i in range(600)]
    df = spark.createDataFrame([*docs, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(5, None), (None, 1)], "doc_id long, quality int")
    score = quality_model.scorer(quality_model.fitted(df, labels))
    got = df.select("doc_id", quality_model.held_out("doc_id").alias("held"), score("text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in got)
    held = [r for r in got if r.held and r.doc_id < 600]
    assert len(held) > 100 and sum((r.s >= 0.7) == (r.doc_id % 3 > 0) for r in held) >= 0.97 * len(held)


def test_pair_sum_equals_all_pairs_and_no_labels_give_a_neutral_score(spark):
    machine = quality_model.FactorisationMachine(1)
    row = quality_model.features(prose(1, 20))
    x = np.zeros(len(machine.weights))
    x[row[0]] = row[1]
    x[quality_model.BUCKETS :] = row[2]
    v, on = machine.vectors.astype(float), np.flatnonzero(x)
    pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in on for j in on if i < j)
    assert machine.scores([row])[0] == pytest.approx(1 / (1 + np.exp(-pairs)), abs=1e-5)
    neutral = quality_model.fitted(documents(spark), spark.createDataFrame([], "doc_id long, quality int"))
    assert 0.2 < neutral.scores([row])[0] < 0.8
