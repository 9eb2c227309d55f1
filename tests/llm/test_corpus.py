"""Corpus operators against plain versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import collections
import gzip
import hashlib
import io
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ntscope.llm import archives, decontamination, exact_dedup, html_text, license_scan, near_copies, packing, quality, repeats, text_keys, token_counts

# score, kept, n_words and passages also are names that the operators use.
SCHEMA = "doc_id bigint, text string, score string, kept int, n_words int, passages string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def made_up_texts() -> list[str | None]:
    rnd = random.Random(7)
    words = ["".join(rnd.choices("aeiourstln", k=rnd.randint(1, 9))) for _ in range(400)] + ["Ünder", "12", "don't", "!!", " x", "一二"]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    passage, base = text(120), text(200).split(" ")
    texts: list[str | None] = [None, "", " ", "\n", "one", "One", "a b c", "A  b\tc", "x" * 5000, "<|endoftext|> a<|endoftext|>", "\x1c!\x1c", "é é"]
    texts += [text(rnd.randint(1, 300)) for _ in range(20)] + [text(9000)]
    texts += [f"{text(30)} {passage} {text(30)}" for _ in range(5)]
    for changes in (0, 0, 1, 2, 3, 8, 20, 40):
        copy = list(base)
        for at in rnd.sample(range(200), changes):
            copy[at] = text(1) + "q"
        texts.append(" ".join(copy))
    texts += ["Under the MIT  License, cc-by-nc; Apache License, Version 2.0 under the mit license", "Licensed under the GNU General Public License, version 3."]
    return texts + ["same text"] * 4


TEXTS = made_up_texts()


def documents(spark, texts=None):
    texts = TEXTS if texts is None else texts
    return spark.createDataFrame([(i, t, "s", 1, 2, "p") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def by_id(frame):
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name: str, texts: list[str | None] = TEXTS) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_exact_copies(spark):
    groups = collections.defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[t or ""].append(i)
    got = by_id(exact_dedup.copy_groups(documents(spark)))
    for i, t in enumerate(TEXTS):
        own = groups[t or ""]
        assert tuple(got[i])[1:] == (max(own), len(own), i == max(own), hashlib.sha256((t or "").encode()).hexdigest())
    kept = exact_dedup.unique_documents(documents(spark))
    assert kept.columns == documents(spark).columns
    assert {r.doc_id: r.text for r in kept.collect()} == {max(g): TEXTS[max(g)] for g in groups.values()}


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, None)], "doc_id bigint, text string")
    assert sorted(map(str, exact_dedup.unique_documents(rows).collect())) == ["Row(doc_id=1, text='a')", "Row(doc_id=None, text=None)"]


def test_token_counts(spark):
    got = by_id(token_counts.add_token_counts(documents(spark), vocabulary("byte_bpe_50k.json")))
    assert [got[i].n_tokens for i in range(len(TEXTS))] == [len(x) for x in encoded("byte_bpe_50k.json")]


def test_packing_round_trip(spark):
    # Words that end in a capital sigma, and a letter that Unicode has only had since version 16.
    texts = [*TEXTS, "\u039f\u0394\u039f\u03a3 \u03a3 \u03bf\u03c2", "a\ua7cb"]
    pieces = packing.pack_documents(documents(spark, texts), vocabulary("word_bpe_49k.json"), capacity=256).collect()
    ids = [np.array([*x, 1], "<u4") for x in encoded("word_bpe_49k.json", texts)]
    ends = collections.Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        ends[p.doc_id] += p.length
    assert ends == {i: len(x) for i, x in enumerate(ids)}
    filled = collections.Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 256 and 256 * len(filled) < 1.1 * sum(filled.values())


def test_benchmark_passages(spark):
    words = [WORD.findall((t or "").translate(ASCII_LOWER)) for t in TEXTS]
    items = [("7", " ".join(TEXTS[35].split(" ")[40:70])), ("12", "one"), ("3", None), ("4", "..."), ("5", "one two three four five six seven eight nine ten eleven")]
    windows = collections.defaultdict(set)
    for name, text in items:
        w = WORD.findall((text or "").translate(ASCII_LOWER))
        for k in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows[tuple(w[k : k + 10])].add(name)
    table = spark.createDataFrame(items, "item_id string, text string")
    for block in (1 << 20, 50):
        got = by_id(decontamination.passage_report(documents(spark), table, block_bytes=block))
        for i, w in enumerate(words):
            hit, names = set(), set()
            for k in range(len(w)):
                for n in {len(x) for x in windows}:
                    if tuple(w[k : k + n]) in windows and k + n <= len(w):
                        hit |= set(range(k, k + n))
                        names |= windows[tuple(w[k : k + n])]
            assert tuple(got[i])[1:4] == (len(w), len(hit), len(names))
            assert got[i].items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    clean = decontamination.without_passages(documents(spark), table)
    assert clean.columns == documents(spark).columns
    assert {r.doc_id for r in clean.collect()} == {i for i, r in got.items() if not r.contaminated}


def test_clashing_hashes_are_found(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (2, 5), (2, 6), (3, 7)], "first bigint, second bigint")
    assert text_keys.clashing(rows) == [2]


@pytest.fixture(params=[False, True], ids=["", "clashing hashes"])
def clashes(request, monkeypatch):
    """Runs a test again as if all first hashes clashed."""
    if request.param:
        monkeypatch.setattr(text_keys, "clashing", lambda hashes: [r[0] for r in hashes.select("first").distinct().collect()])


def test_near_copy_groups(spark, clashes):
    sets = []
    for t in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(ASCII_LOWER))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = by_id(near_copies.near_copy_groups(documents(spark)))
    assert [tuple(got[i])[1:] for i in range(len(sets))] == [(len(s), n) for s, n in zip(sets, label, strict=True)]
    assert len(set(label)) < len(label) - 6


@pytest.mark.parametrize("shared,full", [(repeats.SHARED, repeats.FULL), (2, repeats.FULL), (0, 0), (repeats.SHARED, 0)])
def test_repeated_strings_are_removed(spark, monkeypatch, clashes, shared, full):
    monkeypatch.setattr(repeats, "SHARED", shared)
    monkeypatch.setattr(repeats, "FULL", full)
    window = 100
    data = [(t or "").encode() for t in TEXTS]
    seen = collections.Counter(d[k : k + window] for d in data for k in range(len(d) - window + 1))
    got = by_id(repeats.remove_repeats(documents(spark), window=window))
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for k in range(len(d) - window + 1):
            if seen[d[k : k + window]] > 1:
                gone[k : k + window] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(d), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert bytes(got[i].kept) == kept


@pytest.mark.parametrize("shared", [49, 50])
def test_repeats_fill_a_window(shared):
    texts = [b"a" * 20 + bytes(range(100, 100 + shared)) + b"b" * 20, b"c" * 20 + bytes(range(100, 100 + shared)) + b"d" * 20]
    array = repeats.SuffixArray(texts, np.array([len(t) - 49 for t in texts]), 50)
    assert [length for _, _, length, _ in array.maximal_repeats()] == [50] * (shared == 50)


def test_license_notices(spark):
    got = by_id(license_scan.license_report(documents(spark)))
    n = len(TEXTS)
    assert tuple(got[n - 6])[2:] == (4, 0, 12, "apache-2,cc-by-nc,mit", "apache-2,cc-by-nc,mit", 1.0)
    assert (got[n - 5].n_base, got[n - 5].first_word, got[n - 5].labels) == (0, None, "gpl-3")
    assert all(r.labels == "" and r.score == 0 for i, r in got.items() if i < n - 6)


def test_license_notices_with_a_changed_word(spark):
    texts, labels = ["This work is licensed under the Creative Commons Attribution 4.0 International License"], ["cc-by"]
    for wording, label in license_scan.NOTICES.items():
        words = wording.split(" ")
        for at in range(len(words)):
            if words[at] != license_scan.NEEDED.get(label):
                texts += [" ".join(["so", *words[:at], *new, *words[at + 1 :], "on"]) for new in (["other"], [])]
                labels += [label] * 2
    others = ["under the terms of the GNU General Public License", "licensed under the Other Union Public License version 3"]
    got = by_id(license_scan.license_report(documents(spark, texts + others)))
    assert [t for i, (t, label) in enumerate(zip(texts, labels, strict=True)) if label not in got[i].labels.split(",")] == []
    assert [got[len(texts) + i].labels for i in range(len(others))] == [""] * len(others)


def test_quality_on_held_out_texts(spark):
    rnd = random.Random(3)
    plain = lambda: " ".join("".join(rnd.choices("aeiorstln", k=rnd.randint(2, 8))) for _ in range(60)) + "."
    texts = [plain() if i % 4 else plain().upper().replace(" ", "!! ") for i in range(600)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 300, 3)], "doc_id bigint, quality int")
    model = quality.train(docs.filter("doc_id < 400"), labels)
    scored, name = quality.add_scores(docs.filter("doc_id >= 400"), model)
    assert np.mean([(r[name] >= 0.7) == (r.doc_id % 4 > 0) for r in scored.collect()]) > 0.95
    odd, name = quality.add_scores(documents(spark), model)
    assert all(0 <= r[name] <= 1 for r in odd.collect())
    assert quality.good_documents(docs, quality.train(docs, labels.limit(0))).count() == 600


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("plain &amp; simple", "plain & simple"),
        ("<body><nav><a href=/>menu</a></nav><article><h1>T</h1><p>One\n two<br>three<p>Four &lt;</article><footer>f</footer>", "T\n\nOne two three\n\nFour <"),
        ("<div class='sidebar'>no no no no</div><main><p>yes<script>var a='</p>'</script></p><section class=comments><p>reader reader</p></section></main>", "yes"),
        ("<article><div class='cookie-notice'>ok?</div><form>f<input></form><ul><li>a<li>b</ul></article>", "a\n\nb"),
    ],
)
def test_main_text(page, text):
    assert html_text.main_text(page, None) == text


STORY = "A long made-up story. " * 9


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'><article>{}</article><div class='sidebar'>no</div></div>",
        "<div class='content sidebar'><main>{}</main></div><p>no",
        "<body><form action=/><div class='page'>{}</div><div class='login'>no</div></form></body>",
        "<main><div class='with-header-image'>{}<div class='related'>no</div></div></main>",
        "<article>{}<div class='comments-area'>" + "no " * 200 + "</div></article>",
        "<div class='has-sidebar'><article>{}<div class='related-posts'><article>no</article></div></article></div>",
    ],
)
def test_boilerplate_names_on_wrappers(page):
    assert html_text.main_text(page.format(f"<p>{STORY}</p>"), None) == STORY.strip()


@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class=page>{}</div>"])
def test_page_builder_blocks_are_kept(around):
    blocks = "".join(f"<div class='elementor-widget elementor-widget-{kind}'><p>{kind} {STORY}</p></div>" for kind in ("heading", "text", "list"))
    assert html_text.main_text(around.format(blocks), None) == "\n\n".join(f"{kind} {STORY.strip()}" for kind in ("heading", "text", "list"))


def test_only_whole_boilerplate_names_count_in_an_article():
    page = f"<article><p>{STORY}<p class='share-price'>12<p class='ad-hoc'>13<div class='ad-slot'>no</div><div class='share-buttons'>no</div></article>"
    assert html_text.main_text(page, None) == f"{STORY.strip()}\n\n12\n\n13"


@pytest.mark.parametrize(
    "page,length",
    [
        ("<p>x</p>" + "<a " * 350_000, 1_050_002),
        ("<div>" * 20_000 + "story", 5),
        ("<div>x" * 20_000, 59_998),
        ("<div class=ad-x>x" * 20_000, 59_998),
        ("<a \">" * 250_000, 0),
        ("<![CDATA[" * 100_000, 900_000),
        ("<b>" * 20_000 + "</i>" * 20_000 + "x", 1),
    ],
    ids=["open tags", "deep", "deep text", "deep marks", "open quotes", "open sections", "strange ends"],
)
def test_broken_pages_take_seconds(page, length):
    start = time.process_time()
    assert len(html_text.main_text(page, None)) == length
    assert time.process_time() - start < 20


@pytest.mark.parametrize(
    "page",
    [
        "<body><div class=post><h1>T</h1><p>lead</p><div class=text>{}</div></div><div class=end>(c)</div></body>",
        "<body><div class=post><div class=title><h1>T</h1></div><div class=b><p>lead</p><div class=text>{}</div></div></div></body>",
        "<body><section class=a>T</section><section class=b>lead</section><section class=c>{}</section></body>",
        "<table><tr><td class=left>" + "no " * 40 + "<td class=mid><h1>T</h1>lead<div class=text>{}</div></table>",
    ],
)
def test_pages_of_plain_containers_are_whole(spark, page):
    html = page.format(f"<p>{STORY}</p>")
    whole = f"T\n\nlead\n\n{STORY.strip()}"
    assert html_text.main_text(html, None) == whole
    pages = spark.createDataFrame([(i, "http://a.example/", html) for i in range(2)], "page_id bigint, url string, html string")
    assert {r.text for r in html_text.extract_main_text(pages).collect()} == {whole}


def test_hosts_vote(spark):
    # The last page has more text in its list of links to stories than in the story.
    page = lambda story, other: f"<div class='story-1'><p>{story}</p></div><div class='teasers'><p>{other}</p></div>"
    rows = [(i, "http://A.example/x", page("long story " * 9, "short")) for i in range(3)] + [(3, "http://a.example/y", page("story", "teaser " * 9)), (4, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert got[3] == "story" and got[4] == "" and got[0] == ("long story " * 9).strip()


def test_archive_conversion(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nX-Id: %d\r\n\r\n"
    blocks = [http % 1 + b"same", http % 2 + b"same", http % 3 + b"\r\n\r\nWARC/1.0\n\xff", b"no http", http % 4]
    os.makedirs(f"{scratch}/arc")
    for version, middle in ((1, b""), (2, b"200 - - 0 f ")):
        head = b"%d 0 Made-Up\nURL IP-address ...\n" % version
        with open(f"{scratch}/arc/{version}.arc", "wb") as file:
            file.write(b"filedesc://f 0.0.0.0 20260105120000 text/plain " + middle + b"%d\n" % len(head) + head + b"\n")
            for block in blocks if version == 1 else blocks[:1]:
                file.write(b"http://a.example/ 192.0.2.1 20260105120000 text/html " + middle + b"%d\n" % len(block) + block + b"\n")
    archives.convert_to_warc(archives.read_arc(spark, f"{scratch}/arc"), f"{scratch}/warc", archives.http_field("X-Id").cast("long"))
    rows = archives.read_warc(spark, f"{scratch}/warc").collect()
    whole = {r.record_id: bytes(r.payload) for r in rows if r.record_type != "revisit"}
    assert sorted(whole.values()) == sorted([b"same", b"\r\n\r\nWARC/1.0\n\xff", b"no http", b""])
    again = [r for r in rows if r.record_type == "revisit"]
    assert len(again) == 2 and all(whole[r.refers_to] == b"same" and r.payload_digest == archives.payload_digest(b"same") for r in again)
    assert all(b"X-Id: 1" in bytes(r.http_header) for r in again)


def test_large_archives_are_unpacked_record_by_record():
    page = b"HTTP/1.1 200 OK\r\n\r\n" + b"long " * 400_000
    record = b"http://a.example/ 192.0.2.1 20260105120000 text/html %d\n" % len(page) + page + b"\n"
    packed = io.BytesIO()
    with gzip.GzipFile(fileobj=packed, mode="wb", compresslevel=1) as file:
        for _ in range(100):
            file.write(record)
    schema = pa.schema([("url", pa.string()), ("payload", pa.binary())])
    batch = pa.record_batch({"name": ["a.arc.gz"], "content": pa.array([packed.getvalue()], pa.binary())})
    tracemalloc.start()
    sizes = [(b.num_rows, tracemalloc.reset_peak()) for b in archives.parse_batches(iter([batch]), archives.arc_records, schema)]
    assert sum(n for n, _ in sizes) == 100
    assert tracemalloc.get_traced_memory()[1] < 60 << 20 < 100 * len(page)
    tracemalloc.stop()


def made_up_scores(share: float, count: int) -> np.ndarray:
    """Features of `count` texts, of which `share` are good."""
    rnd = np.random.default_rng(count)
    good = rnd.random(count) < share
    return rnd.normal(size=(count, 4)) + np.where(good, 1.5, -1.5)[:, None]


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_prior_is_found_without_bad_labels(share):
    found = quality.estimate_prior(made_up_scores(1, 4000), made_up_scores(share, 6000))
    assert abs(found - share) < 0.05


def test_only_good_labels_are_needed(spark):
    rnd = random.Random(4)
    prose = lambda: " ".join("".join(rnd.choices("aeiourstln", k=rnd.randint(2, 9))) for _ in range(60)) + "."
    junk = lambda: "".join(rnd.choices("$%#@ 0123456789{}", k=300))
    texts = [prose() if i % 5 < 3 else junk() for i in range(1500)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1) for i in range(0, 900, 5)], "doc_id bigint, quality int")
    model = quality.train(docs, labels)
    assert 0.4 < model.prior < 0.65
    scored, score = quality.add_scores(docs, model)
    rows = [r for r in scored.select("doc_id", score).collect() if r.doc_id < 1500]
    assert sum((r[1] >= 0.7) == (r.doc_id % 5 < 3) for r in rows) > 0.97 * len(rows)


def test_only_the_near_copy_of_two_texts_under_one_id_goes(spark, clashes):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text), (2, f"{text} more"), (2, "quite another text that stays as it is"), (3, None), (None, text), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in near_copies.without_near_copies(docs).collect()]
    assert sorted(kept, key=str) == sorted((r for r in rows if r[1] != f"{text} more"), key=str)


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert exact_dedup.copy_groups(none).count() == exact_dedup.unique_documents(none).count() == 0
    assert near_copies.near_copy_groups(none).count() == repeats.remove_repeats(none).count() == 0
    assert license_scan.license_report(none).count() == 0
    assert packing.pack_documents(none, vocabulary("word_bpe_49k.json")).count() == 0
    assert token_counts.add_token_counts(none, vocabulary("byte_bpe_50k.json")).count() == 0
    assert decontamination.without_passages(documents(spark), items).count() == len(TEXTS)
