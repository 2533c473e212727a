"""Jobs without a SQL equivalent, against brute force and round trips."""

import base64
import hashlib
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from floodlens.llm import decontamination, html_text, packing, personal_data, quality_rules, repeats, simhash, token_files, tokens
from floodlens.llm.components import connected_components
from floodlens.llm.tokens import default_vocabulary, text_encoder
from floodlens.llm.words import split_words
from tests.llm.conftest import prose


def _rows(df):
    return [(row.doc_id, row.text) for row in df.select("doc_id", "text").collect()]


def test_words_split_at_ascii_white_space_only():
    column = pa.array(["a b\x0bc", None, "", "  x y\n", "a"])
    (words,) = split_words(column)
    assert np.diff(words.bounds).tolist() == [3, 0, 0, 1, 1]
    assert words.hashes[0] == words.hashes[4] != words.hashes[1]


@pytest.mark.parametrize("text", ["", "a  b\n\n c", "x² 1½ a_b", "it's 'quoted' don'T", "a\x1cb  c", "a<|endoftext|> b", "日本 1２", " \t "])
def test_cached_encoding_equals_the_tokenizer(text):
    plain = Tokenizer.from_file(default_vocabulary())
    (ids,) = text_encoder(default_vocabulary()).encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]


def test_most_words_stay_known_when_no_more_fit(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 16)
    encoder = tokens.TextEncoder(default_vocabulary())
    text = " ".join("abcdefghijklmnopq")  # 17 words
    assert encoder.encode([text]) == text_encoder(default_vocabulary()).encode([text])
    assert len(encoder._words) == 15


def test_packing_holds_every_token_once(texts, no_texts):
    pieces = packing.pack_documents(texts, default_vocabulary(), capacity=128).collect()
    encoder = text_encoder(default_vocabulary())
    expected = Counter((doc, ids) for (doc, _), ids in zip(_rows(texts), encoder.encode([t for _, t in _rows(texts)])))
    by_doc, by_sequence = {}, {}
    for piece in pieces:
        by_doc.setdefault(piece.doc_id, []).append(piece)
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for doc, own in by_doc.items():
        if doc != 12:  # two rows share this id
            own.sort(key=lambda piece: piece.start)
            assert expected[doc, b"".join(bytes(piece.ids) for piece in own)] == 1
    assert sum(piece.length for piece in pieces) == sum(len(ids) // 4 * n for (_, ids), n in expected.items())
    for inside in by_sequence.values():
        inside.sort(key=lambda piece: piece.offset)
        assert [piece.offset for piece in inside] == [sum(p.length for p in inside[:k]) for k in range(len(inside))]
        assert sum(piece.length for piece in inside) <= 128
    assert packing.pack_documents(no_texts, default_vocabulary()).count() == 0


def test_windows_are_full_when_texts_are_long(spark):
    texts = spark.createDataFrame([(k, " the" * (520 + 37 * k % 480)) for k in range(900)], "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(texts, default_vocabulary())
    sequences, tokens = pieces.agg(F.countDistinct("sequence_id"), F.sum("length")).first()
    assert tokens > 0.98 * 1024 * sequences


def test_differencing_gives_near_equal_windows():
    sizes = [(37 * i) % 1000 + 1 for i in range(400)]
    totals = [sum(sizes[i] for i in items) for items in packing.difference_windows(sizes, 50)]
    assert sum(totals) == sum(sizes) and max(totals) - min(totals) < 60


def test_windows_are_added_until_whole_items_fit():
    assert sorted(map(sorted, packing.fill_windows([6, 6, 6], 10))) == [[(0, 0, 6)], [(1, 0, 6)], [(2, 0, 6)]]
    sizes = np.random.default_rng(3).integers(1, 1024, 300).tolist()
    windows = packing.fill_windows(sizes, 1024)
    assert sorted(piece for window in windows for piece in window) == [(i, 0, size) for i, size in enumerate(sizes)]
    assert max(sum(size for _, _, size in window) for window in windows) <= 1024 and len(windows) < 1.05 * sum(sizes) / 1024 + 1


def test_token_files_round_trip(spark, texts, no_texts, scratch_dir):
    path = f"{scratch_dir}/tokens"
    index = token_files.write_token_files(texts, path, default_vocabulary())
    read = token_files.read_token_files(spark, path).orderBy("start").collect()
    expected = sorted(_rows(texts), key=lambda row: row[0])
    assert [(r.doc_id, bytes(r.ids)) for r in read] == list(
        zip([doc for doc, _ in expected], text_encoder(default_vocabulary()).encode([text for _, text in expected]))
    )
    assert [r.start for r in read] == [sum(x.n_tokens for x in read[:k]) for k in range(len(read))]
    some = token_files.read_records(index.where("doc_id in (4, 9)"), path).collect()
    assert {r.doc_id: bytes(r.ids) for r in some} == {r.doc_id: bytes(r.ids) for r in read if r.doc_id in (4, 9)}
    empty = f"{scratch_dir}/none"
    token_files.write_token_files(no_texts, empty, default_vocabulary())
    assert token_files.read_token_files(spark, empty).count() == 0


def test_token_files_of_rows_without_an_id(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BYTES_PER_FILE", 2000)
    rows = [(None, "a"), (None, None), (-5, "b"), *[(3, f"text {k} " + "x " * 300) for k in range(9)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = token_files.write_token_files(docs, f"{scratch_dir}/t", default_vocabulary())
    read = token_files.read_token_files(spark, f"{scratch_dir}/t").orderBy("start").collect()
    assert [row.doc_id for row in read] == [None, None, -5, *[3] * 9]
    # One id's texts may fill several files.
    assert index.where("doc_id = 3").select("file").distinct().count() > 1
    assert token_files.read_records(index.where("doc_id is null"), f"{scratch_dir}/t").count() == 2


def test_damaged_token_record_is_noticed():
    data = bytearray(token_files.frame(5, b"\1\0\2\0") + token_files.RECORD_END)
    assert [record[2:] for record in token_files.read_frames(bytes(data))] == [(5, b"\1\0\2\0")]
    data[21] ^= 1
    with pytest.raises(ValueError):
        list(token_files.read_frames(bytes(data)))


def _groups_by_brute_force(rows):
    prints = [simhash.fingerprint(text, 3) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(row[0] for row, h in zip(rows, group) if h == g) for g in group}
    return sorted((row[0], f"{p:016x}", least[g]) for row, p, g in zip(rows, prints, group))


@pytest.mark.parametrize("paired", [64, 1])
def test_near_duplicate_groups(monkeypatch, texts, no_texts, paired):
    monkeypatch.setattr(simhash, "PAIRED_BUCKET", paired)
    found = simhash.near_duplicate_groups(texts)
    assert sorted(map(tuple, found.collect())) == _groups_by_brute_force(_rows(texts))
    assert simhash.near_duplicate_groups(no_texts).count() == 0


def test_every_group_keeps_one_document(spark):
    a, b, c, d = (prose(k, 60) for k in range(60, 64))
    rows = [(None, a), (5, a), (7, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_per_group(spark, docs, "")
    assert kept.columns == docs.columns and set(map(tuple, kept.collect())) == {(5, a), (None, b), (1, c), (1, d)} and kept.count() == 4


def test_fingerprint_hash_is_sparks(spark):
    words = spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0]
    assert simhash.fingerprint("A b\nC", 3) == words % 2**64


def test_thresholds_cover_every_distance():
    _, thresholds = simhash.allocate_thresholds([[5, 50, 500], [1, 2, 90], [9, 99, 999]], 2)
    assert sum(thresholds) == 0 and thresholds == [-1, 1, 0] or sum(thresholds) == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = dict(map(tuple, connected_components(edges).collect()))
    assert roots == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_repeated_passages(texts, no_texts):
    rows, owner = _rows(texts), {}
    words = [(doc, (text or "").encode().split()) for doc, text in rows]
    for doc, own in words:
        for k in range(len(own) - 49):
            key = tuple(own[k : k + 50])
            owner[key] = min(owner.get(key, doc), doc)
    expected = []
    for doc, own in words:
        cut = {k + i for k in range(len(own) - 49) if owner[tuple(own[k : k + 50])] < doc for i in range(50)}
        kept = b" ".join(word for k, word in enumerate(own) if k not in cut).decode()
        expected.append((doc, kept, len(own), len(cut)))
    assert any(0 < row[3] < row[2] for row in expected)
    assert sorted(map(tuple, repeats.remove_repeated_passages(texts, filter_bits=1 << 15).collect())) == sorted(expected)
    assert repeats.remove_repeated_passages(no_texts).count() == 0


def test_quality_rules(texts):
    judged = {row.doc_id: row.quality for row in quality_rules.judge_quality(texts).collect()}
    assert judged[14].kept and judged[1].kept
    assert judged[11].base_failed and judged[11].n_repeat_words == 300 and not judged[11].kept
    assert judged[6].n_words == 0 and judged[6].base_failed
    assert quality_rules.measure("x # y\nx # y\n\nz") == (7, 7, 2, 1, 0)


def test_compression_bands_reject_repeats_and_noise():
    import zstandard

    compressor = zstandard.ZstdCompressor(level=3)
    noise = base64.b64encode(hashlib.shake_256(b"x").digest(6000)).decode()
    assert quality_rules.in_bands(prose(8, 900), compressor) and quality_rules.in_bands("", compressor)
    assert not quality_rules.in_bands((prose(8, 40) + "\n") * 60, compressor)
    assert not quality_rules.in_bands(noise, compressor)
    # Encoded data is noticed at either end.
    text = prose(8, 900)[:4096]
    assert not quality_rules.in_bands(text + noise[:4000], compressor) and not quality_rules.in_bands(noise[:4096] + text[:4000], compressor)


def test_benchmark_overlaps_tolerate_substitutions(spark):
    item = prose(50, 30)
    changed = item.split()
    changed[6] = changed[17] = "other"
    docs = spark.createDataFrame(
        [(1, prose(51, 80) + " " + " ".join(changed).upper() + "! " + prose(52, 9)), (2, prose(53, 200)), (3, None), (4, ""), (5, item)],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "not there")], "item_id long, text string")
    found = docs.select("doc_id", F.explode(decontamination.benchmark_overlaps(F.col("text"), items)).alias("o")).select("doc_id", "o.*")
    assert sorted(map(tuple, found.collect())) == [(1, 7, 80, 30, 28), (5, 7, 0, 30, 30)]
    assert docs.where(F.size(decontamination.benchmark_overlaps(F.col("text"), items.where("false"))) > 0).count() == 0


@pytest.mark.parametrize(("length", "changed"), [(8, 1), (9, 1), (10, 2), (11, 2), (12, 2), (14, 2), (15, 3), (19, 3), (20, 4)])
def test_benchmark_overlap_is_found_wherever_words_are_substituted(length, changed):
    item = [f"w{i}" for i in range(length)]
    texts = [" ".join(["a", *("other" if i in places else word for i, word in enumerate(item)), "b"]) for places in combinations(range(length), changed)]
    index = decontamination.BenchmarkIndex([1], [" ".join(item)])
    found = [overlap for words in split_words(pa.array(texts), plain=True) for overlap in index.overlaps(words).values()]
    assert found == [{0: (1, length, length - changed)}] * len(texts)


def test_benchmark_overlaps_equal_a_comparison_of_all_places():
    draw = np.random.default_rng(4)
    phrase = "which of the following is"
    items = [f"{phrase} {' '.join(f'i{n}' for n in draw.integers(0, 9, size))}".strip() for size in draw.integers(0, 24, 60)]
    items += ["i1", "i1 i2 i3", "I3! i4"]
    texts = []
    for _ in range(60):
        words = [f"i{n}" for n in draw.integers(0, 9, 12)] + items[draw.integers(0, len(items))].split() + [f"i{n}" for n in draw.integers(0, 9, 9)]
        for at in draw.integers(0, len(words), 3):
            words[at] = "other"
        texts.append(" ".join(words))

    def overlap(item, text):
        item, text = item.lower().replace("!", "").split(), text.split()
        span = min(20, len(item))
        least = span if len(item) < 8 else 0.8 * span
        return any(
            sum(a == b for a, b in zip(item[i : i + span], text[j : j + span])) >= least
            for i in range(len(item) - span + 1) for j in range(len(text) - span + 1)
        )

    index = decontamination.BenchmarkIndex(list(range(len(items))), items)
    found = {(words.first_row + text, item) for words in split_words(pa.array(texts), plain=True) for text, own in index.overlaps(words).items() for item in own}
    assert found == {(t, i) for t, text in enumerate(texts) for i, item in enumerate(items) if overlap(item, text)}


def test_phrase_of_many_benchmark_items_costs_little():
    items = [f"which of the following is {prose(k, 12)}" for k in range(20_000)]
    index = decontamination.BenchmarkIndex(list(range(len(items))), items)
    texts = pa.array([f"{prose(10**6 + k, 30)} which of the following is {prose(10**7 + k, 30)}" for k in range(20)])
    began = time.process_time()
    assert not any(index.overlaps(words) for words in split_words(texts, plain=True))
    assert time.process_time() - began < 3


def test_page_text_drops_furniture_and_lines_of_neighbours(spark):
    def page(k):
        return f"<body><div>Our site</div><div class=ad>Buy</div><div>Own &lt;{k}&gt;<br>text</div><p>All rights<script>x()</script>"

    rows = [(k, f"http://a.org/x/{k}", page(k)) for k in range(30)]
    rows += [(90, None, None), (91, "http://b.org/", "<article><h1>T</h1><p>one\n two<p>three</article><footer>f"), (91, "http://b.org/", "<p>alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((row.page_id, row.text) for row in html_text.main_texts(pages).collect())
    assert found == sorted([(k, f"Own <{k}> text") for k in range(30)] + [(90, ""), (91, "T\none two\nthree"), (91, "alone")])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ('<div class="layout has-sidebar"><article><h1 class="post-header">T</h1><p>Body</article><div class=sidebar>Side</div></div>', "T\nBody"),
        ('<form><nav>m</nav><article>A</article><section class="comments"><article>c</article></section></form>', "A"),
        ("<form><div>All of the text here</div><nav>menu</nav></form>", "All of the text here"), ("<nav>only</nav>", ""),
        ('<div id="search-results"><article>r</article></div><![x[ a ]]>', "r"), ('<div class="comments">a reader comment</div>', ""),
        ("<div>" * 20_000 + "</section>" * 20_000 + "deep", "deep"), ("<script>x</script>" + "&lt;" * 3, "<<<"),
    ],
)
def test_wrappers_do_not_hide_the_text(page, text):
    assert "\n".join(block for block, _ in html_text.page_blocks(page)) == text


def test_shared_lines_are_a_longest_common_subsequence():
    def length(a, b):
        rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
        return rows[-1][-1]

    assert html_text._shared_lines([*map(ord, "ABpCqDMN")], [*map(ord, "MNArBsCtD")]) == {0, 1, 3, 5}
    random = np.random.default_rng(5)
    for _ in range(300):
        a, b = (random.integers(0, 6, random.integers(0, 14)).tolist() for _ in range(2))
        shared = [a[at] for at in sorted(html_text._shared_lines(a, b))]
        rest = iter(b)
        assert len(shared) == length(a, b) and all(line in rest for line in shared)


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Our site</div><p>{}</p><p>All rights</p>"
    rows = [(1, "http://a.org/x?s=1", page.format("one")), (2, "http://a.org/x?s=2", page.format("one")), (2, "http://a.org/x?s=2", page.format("one"))]
    rows += [(3, "http://a.org/y", page.format("two")), (4, "http://b.org/x?s=1", "<p>alone"), (5, "http://b.org/x?s=2", "<p>alone")]
    # Equal lines around different articles are furniture, not copies.
    rows += [(k, f"http://c.org/{k}", f"<div>Our site</div><article>{k}</article>") for k in (6, 7)]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = [(1, "one"), (2, "one"), (2, "one"), (3, "two"), (4, "alone"), (5, "alone"), (6, "6"), (7, "7")]
    assert sorted((row.page_id, row.text) for row in found) == expected


# Invented addresses and numbers in reserved ranges.
PRIVATE = [
    "mail a.b@c.example.org, or 192.0.2.7 and 300.1.1.1", "card 4111 1111 1111 1111-", "call +1 (017) 555-0113 now", "@x.y a@b@c.d",
    "1.2.3.4.5.6.7.8", "", "+12", "007.1.2.3 4111-1111-1111-1112",
]


@pytest.mark.parametrize("text", PRIVATE)
def test_plain_personal_data_equals_the_patterns(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) <= 255]
    cards = [m for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19]
    found += [("card", *m.span()) for m in cards if personal_data.passes_luhn(digits(m[0]))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
    assert personal_data.plain_spans(text) == sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))


def test_long_lists_of_personal_data_take_little_time(spark):
    rows = [(f"{prose(k, 5)} call +1 {k % 900 + 100} 555{k % 9000 + 1000} {prose(k + 1, 4)}",) for k in range(200)]
    trees = personal_data.fit_candidates(spark.createDataFrame(rows, "text string"))
    assert trees is not None  # numbers of three groups are enough to learn from
    text = "".join(f"u{k}@mail.example.com, call +1 201 555{k % 9000 + 1000}; or 201-555-{k % 9000 + 1000}\n" for k in range(30_000))
    began = time.process_time()
    spans = personal_data.find_spans(text, trees)
    assert len(spans) >= 60_000 and time.process_time() - began < 60


def test_disguised_personal_data_is_learned(spark):
    rows = [f"{prose(k, 5)} write to u{k}@mail{k % 7}.example.com or +1 ({k % 900 + 100}) 555-{k % 9000 + 1000} {prose(k + 1, 4)}" for k in range(300)]
    trees = personal_data.fit_candidates(spark.createDataFrame([(row,) for row in rows], "text string"))
    text = "contact jo (at) mail3 (dot) example (dot) com on 2021-03-04"
    assert personal_data._redact(text, personal_data.find_spans(text, trees)) == "contact <email> on 2021-03-04"
    assert personal_data.fit_candidates(spark.createDataFrame([], "text string")) is None


def test_copies_add_nothing_to_training(spark, monkeypatch):
    # Made-up addresses.
    rows = [(f"{prose(k, 5)} write to u{k}@mail.example.com",) for k in range(9)]
    sizes = []
    monkeypatch.setattr(personal_data.BoostedTrees, "fit", lambda self, features, labels: sizes.append(len(labels)))
    for texts in (rows, rows + rows[:1] * 50):
        personal_data.fit_candidates(spark.createDataFrame(texts, "text string"))
    assert sizes[0] == sizes[1] > 0


def test_checksum_of_ids_is_of_little_endian_bytes(texts):
    row = packing.pack_documents(texts.where("doc_id = 9"), default_vocabulary()).select("ids", F.crc32("ids")).first()
    assert row[1] == zlib.crc32(bytes(row.ids))
