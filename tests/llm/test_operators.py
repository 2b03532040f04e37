"""Training-data operators against plain brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgepulse.llm import chat, decontaminate, near_duplicates, packing, quality, repeats, tables, token_counts, token_files, tokens, toxicity, warc

WORDS = ["alpha", "Beta", "gamma,", "délta", "eps-ilon", "日本", "eta.", "theta", "iota", "kappa"]
DDL = "doc_id long, text string, row string, at long"


def texts() -> list[str | None]:
    """Made-up texts: random ones, copies, near copies, shared passages, and null, empty, blank and very long ones."""
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))
    base, passage = say(120), say(40)
    near = [base.replace(w, "changed", 1) for w in base.split()[10:100:15]]
    return [None, "", " \n ", "one", base, base, base.upper(), *near, *(f"{say(20)} {passage}\n{say(15)}" for _ in range(5)),
            say(9) + "\n" + say(3), (say(7) + "\n") * 8, say(6000), "x" * 700, *(say(rng.randrange(3, 60)) for _ in range(12))]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like the operators' own must not disturb them.
    return spark.createDataFrame([(k, t, "extra", 5) for k, t in enumerate(texts())], DDL)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DDL)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("size, percent, weight", [(3, 90, 4_000_000), (5, 80, 4_000_000), (3, 80, 2500)])
def test_near_duplicates(docs, size, percent, weight):
    sets = []
    for text in texts():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    expected = {k: (len(s), group.index(group[k])) for k, s in enumerate(sets)}
    got = near_duplicates.near_duplicate_groups(docs, size, percent, weight).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_one_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(5, a), (3, a + " more"), (None, a), (5, b), (5, b), (None, c), (None, c + " more"), (None, ""), (None, None), (7, ""), (7, "")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, at string")
    kept = [(r.doc_id, r.text) for r in near_duplicates.keep_one_of_each_group(docs).collect()]
    without_ids = [k for k in kept if k in rows[5:7]]
    assert len(without_ids) == 1
    kept.remove(without_ids[0])
    assert sorted(kept, key=repr) == sorted([(3, a + " more"), (5, b), *rows[7:]], key=repr)


def test_repeated_passages(docs):
    data = [(t or "").encode() for t in texts()]
    places = defaultdict(int)
    for t in data:
        for k in range(len(t) - 199):
            places[t[k : k + 200]] += 1
    got = {r.row.doc_id: r for r in repeats.cut_repeats(docs, batches=3).collect()}
    for i, t in enumerate(data):
        gone = [False] * len(t)
        for k in range(len(t) - 199):
            if places[t[k : k + 200]] > 1:
                gone[k : k + 200] = [True] * 200
        assert bytes(got[i].kept) == bytes(b for b, g in zip(t, gone) if not g)
        assert (got[i].n_removed, got[i].n_spans) == (sum(gone), sum(g and not p for g, p in zip(gone, [False, *gone])))


def test_decontamination(spark, docs):
    long_, short = texts()[4].split()[30:60], texts()[14].split()[:2]
    items = spark.createDataFrame([(10, " ".join(long_)), (9, " ".join(short)), (3, None), (4, "??"), (None, "one")], "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items.collect():
        w = word.findall(lower(text))
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(item)
    for block in (1 << 24, 60):
        got = {r.row.doc_id: r for r in decontaminate.find_passages(docs, items, block_bytes=block).collect()}
        for i, text in enumerate(texts()):
            w, hit, found = word.findall(lower(text)), set(), set()
            for window, of in windows.items():
                for k in range(len(w) - len(window) + 1):
                    if tuple(w[k : k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found |= of - {None}
            assert got[i].n_words == len(w) and got[i]["items"] == sorted(map(str, found))
            assert {k for a, b in zip(got[i].hit_starts, got[i].hit_ends) for k in range(a, b)} == hit


def test_decontamination_holds_one_block_of_the_benchmark(spark, docs):
    items = docs.where("length(text) > 100").selectExpr("doc_id item_id", "text")
    whole, blocks = (decontaminate.find_passages(docs, items, block_bytes=n) for n in (1 << 24, 20_000))
    assert blocks._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    rows = lambda found: sorted(map(repr, found.select("row.doc_id", "n_words", "hit_starts", "hit_ends", "items").collect()))
    assert rows(blocks) == rows(whole)


def test_quality(docs):
    text = docs.text
    got = docs.select("doc_id", quality.repeated_words(quality.words(text)).alias("again"), quality.repeated_lines(text).alias("lines"), quality.word_chars(text).alias("chars")).collect()
    for i, again, lines, chars in got:
        t = texts()[i] or ""
        w, places = re.findall(r"[^\x20\x09-\x0D]+", t), defaultdict(list)
        for k in range(len(w) - 4):
            places[tuple(w[k : k + 5])].append(k)
        full = [line for line in t.split("\n") if line.strip(" \t\n\x0b\f\r")]
        assert (again, lines, chars) == (len({p + j for v in places.values() if len(v) > 1 for p in v for j in range(5)}), len(full) - len(set(full)), sum(map(len, w)))
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert 4 in kept and not kept & {0, 1, 2, 3}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_the_library(name):
    rng = random.Random(1)
    odd = ["".join(rng.choice(" \n\t  é.'sa1-　\xa0́ñ") for _ in range(rng.randrange(12))) for _ in range(5000)]
    odd += ["a  <|endoftext|> b", "don't  stop\r\n", *(t or "" for t in texts())]
    encoder = tokens.PieceEncoder(tokens.definition(tokenizer_path(name)))
    ids, starts = encoder.encode(pa.array(odd))
    expected = [e.ids for e in Tokenizer.from_file(tokenizer_path(name)).encode_batch(odd, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == expected


def test_token_counts_use_the_cache(docs, tmp_path, monkeypatch):
    path = tokenizer_path("word_bpe_49k.json")
    counts = {r.row.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path, str(tmp_path)).collect()}
    library = Tokenizer.from_file(path)
    assert counts == {k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(texts())}
    # With every text known, nothing is encoded any more.
    before = sum(docs.sparkSession.read.parquet(*map(str, tmp_path.glob("*"))).groupBy().count().first())
    assert {r.row.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path, str(tmp_path)).collect()} == counts
    assert sum(docs.sparkSession.read.parquet(*map(str, tmp_path.glob("*"))).groupBy().count().first()) == before


@pytest.mark.parametrize("limits", [(4096, 256, None), (512, 3, 400)])
def test_packing(docs, limits):
    path = tokenizer_path("word_bpe_49k.json")
    pieces = packing.pack(docs, path, *limits).collect()
    library, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.row.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
    for k, text in enumerate(texts()):
        assert [i for p in sorted(by_doc[k], key=lambda p: p.start) for i in p.ids] == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for placed in by_sequence.values():
        at = 0
        for p in sorted(placed, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= min(limits[0], limits[2] or limits[0]) and len(placed) <= limits[1]


def test_token_files(docs, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, path, str(tmp_path), length=64, file_tokens=3000)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(docs.sparkSession, str(tmp_path)).collect()}
    library, start = Tokenizer.from_file(path), 0
    for k, text in enumerate(texts()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[k] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_archives(spark, tmp_path):
    page = "<p>é</p>" * 200
    rows = [(1, "http://a/é x", page), (2, None, page), (5, "b", page), (5, "b", page), (3, "c", "short"), (4, "d", "short"), (6, "e", None), (None, "f", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), archive_bytes=500)
    got = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got if r.page_id != 5) == [
        (0, "response", None), (1, "revisit", 5), (2, "revisit", 5), (3, "response", None), (4, "response", None), (6, "response", None)]
    assert sorted(r.record_type for r in got if r.page_id == 5) == ["response", "revisit"]
    assert all(r.payload_digest == hashlib.sha1(page.encode()).hexdigest() and r.payload_bytes == len(page.encode()) for r in got if r.page_id in (1, 2, 5))
    warc.write_archives(pages, str(tmp_path / "b"), archive_bytes=500)
    content = lambda folder: {p.name: p.read_bytes() for p in folder.glob("*.warc.gz")}
    assert content(tmp_path / "a") == content(tmp_path / "b")


def test_chat_round_trip(spark):
    rng = random.Random(2)
    bits = ["###", " ", "</turn>", "\\", "\n", "Assistant:", "x"]
    turns = [(1, k, rng.choice(["user", "assistant", "a:B\\"]), "".join(rng.choice(bits) for _ in range(rng.randrange(7)))) for k in range(300)]
    rows = spark.createDataFrame([*turns, (2, 0, None, None)], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(rows)).collect()}
    said = "".join(t for _, _, r, t in turns if r == "assistant")
    assert got[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in turns).encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)


def test_turns_of_one_conversation_are_formatted_by_many_tasks(spark):
    # Made-up turns, all without a conversation id.
    rows = spark.range(0, 400, 1, 4).selectExpr("cast(null as long) conv_id", "id turn", "'user' role", "concat('turn ', id) text")
    formatted = chat.format_turns(rows)
    assert formatted.select(F.spark_partition_id()).distinct().count() == 4
    said = "".join(f"user\nturn {k}\n" for k in range(400))
    assert [(r.n_turns, r.turns_sha256) for r in chat.conversation_digests(formatted).collect()] == [(400, hashlib.sha256(said.encode()).hexdigest())]


def test_toxicity_finds_made_up_insults(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(40)) + (f" zork{rng.randrange(99)}" * 3 if k % 4 == 0 else "")) for k in range(600)]
    docs = spark.createDataFrame([*rows, (600, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(7, None)], "doc_id long, toxic int")
    got = toxicity.score(docs, labels).where("crc32(cast(row.doc_id as string)) % 5 = 0").collect()
    assert len(got) > 90 and all((r.score >= 0.5) == (r.row.doc_id % 4 == 0) for r in got if r.row.doc_id < 600)


def test_toxicity_does_not_depend_on_what_tasks_hold(spark):
    rng = random.Random(5)
    # Made-up texts; the insults are frequent, rare or only in documents without a label.
    rows = [(k, " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(30)) + (f" zork{rng.randrange(99)}" if k % 3 == 0 else "")) for k in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, ""), (402, "zorkest")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(400)], "doc_id long, toxic int")
    whole, joined = ({r.row.doc_id: r.score for r in toxicity.score(docs, labels, n).collect()} for n in (1_000_000, 20))
    assert len(whole) == 403 and joined == pytest.approx(whole)


@pytest.mark.parametrize("toxic, ordinary", [("extraordinarily{}vile", "extraordinarily{}mild"), ("天地玄黄{}宇宙洪荒", "天地玄黄{}日月盈昃"), ("непереносимо{}злой", "непереносимо{}милый")])
def test_toxicity_reads_words_to_their_end(spark, toxic, ordinary):
    # Made-up words that stand for insults and differ from ordinary ones only near their end.
    rng = random.Random(6)
    say = lambda k: " ".join(rng.choice(WORDS) for _ in range(20)) + " " + (toxic if k % 3 == 0 else ordinary).format(rng.choice(["", "", "x"]))
    docs = spark.createDataFrame([(k, say(k)) for k in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(300)], "doc_id long, toxic int")
    got = toxicity.score(docs, labels).where("crc32(cast(row.doc_id as string)) % 5 = 0").collect()
    assert len(got) > 40 and all((r.score >= 0.5) == (r.row.doc_id % 3 == 0) for r in got)


def test_toxicity_learns_from_the_texts_that_fit_the_curve(spark):
    # Made-up texts: one insult is common, the other has labels only where the curve may be fitted.
    rng = random.Random(7)
    part = lambda k: zlib.crc32(str(k).encode()) % 5
    insult = lambda k: "" if k % 3 else " blarg blarg" if part(k) == 1 and k % 2 or k >= 600 else " zork zork"
    rows = [(k, " ".join(rng.choice(WORDS) for _ in range(20)) + insult(k)) for k in range(660)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)], "doc_id long, toxic int")
    got = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("row.doc_id >= 600").collect()
    assert len(got) == 60 and all((r.score >= 0.5) == (r.row.doc_id % 3 == 0) for r in got)


def test_words_of_unspaced_scripts_start_at_every_character():
    data, first, end, of_doc = toxicity._words(pa.array(["ab天地玄黄宇cd e", None, "ไทย", "𠀀𠀁"]))
    assert [bytes(data[a:b]).decode() for a, b in zip(first, end)] == [
        "ab", "天地玄黄", "地玄黄宇", "玄黄宇cd", "黄宇cd", "宇cd", "cd", "e", "ไทย", "ทย", "ย", "𠀀𠀁", "𠀁"]
    assert of_doc.tolist() == [0, 8, 8, 11, 13]


def test_empty_tables(spark, none):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.keep_one_of_each_group(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert decontaminate.remove_contaminated(none, items).count() == 0
    assert quality.keep_good(none).count() == 0
    assert packing.pack(none, tokenizer_path("word_bpe_49k.json")).count() == 0
    assert toxicity.score(none, labels).count() == 0


def test_repeats_are_the_same_when_joined_in_turns(docs, monkeypatch):
    whole = {r.row.doc_id: r.kept for r in repeats.cut_repeats(docs).collect()}
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 3)
    assert {r.row.doc_id: r.kept for r in repeats.cut_repeats(docs).collect()} == whole
