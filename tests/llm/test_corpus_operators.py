"""The corpus operators against plain versions, on small made-up rows with odd cases."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from onair.llm import language_id, merkle, nearest, quality
from onair.llm.chunks import ChunkTable, encode_words, packed, read_model
from onair.llm.nearest import largest_inner_products
from onair.llm.packing import binary_lengths, pack
from onair.llm.pieces import decode_pieces, encode_pieces
from onair.llm.simhash import fingerprint, near_duplicates
from onair.llm.site_lines import drop_site_lines
from onair.llm.token_store import read_token_ids, write_token_ids
from onair.llm.url_rules import judge_urls
from onair.session import scratch_path

TEXTS = [None, "", " ", "a", "It's  WORTH 1,234.50 €!", "H̱ier <|endoftext|> <|ENDOFTEXT|> don't\x1cstop", "Été à Köln\nΣΟΦΟΣ ▁x ",
         "one two three four five", "One two  three four five", "日本語 text \x00 end ", "word " * 30000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "here", 1) for i, t in enumerate(TEXTS)] + [(3, "a", "here", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, part int")


def test_token_files_hold_the_library_ids_in_order(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(read_model(None, "word_bpe_49k.json"))
    for table in (docs, docs.limit(0)):
        path = scratch_path(spark, "tokens")
        write_token_ids(table, path)
        start = 0
        texts = {r.doc_id: r.text or "" for r in table.collect()}
        for row in read_token_ids(spark, path).orderBy("start").collect():
            assert row.ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [1]
            assert row.start == start and row.n_tokens == len(row.ids)
            start += row.n_tokens


def test_packing_covers_every_token_with_binary_lengths(docs):
    assert binary_lengths(13, 8) == [8, 4, 1]
    rows = pack(docs.where("doc_id <> 3"), longest=64).orderBy("doc_id", "start").collect()
    for before, row in zip([None, *rows], rows):
        same = before is not None and before.doc_id == row.doc_id
        assert row.start == (before.start + before.length if same else 0)
        assert row.length == len(row.ids) == 1 << row.bucket <= 64
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())


def test_pieces_equal_the_library(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=read_model(None, "piece_bpe_32k.model"))
    for row in decode_pieces(encode_pieces(docs)).collect():
        assert row.piece_ids == library.encode(row.text or "", add_eos=True)
        assert row.decoded == library.decode(row.piece_ids)


def test_pieces_of_uneven_spaces_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_proto=read_model(None, "piece_bpe_32k.model"))
    rng = np.random.default_rng(6)
    parts = np.array([" ", " ", " ", "  ", "a", "the", "Köln", "\n", "\t", "\u3000", "\xa0", "x=1", ".", "▁", "日本", "\x00"])
    texts = ["".join(rng.choice(parts[parts != "▁"] if i % 9 else parts, rng.integers(0, 12))) for i in range(4000)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.piece_ids for r in encode_pieces(table).collect()}
    assert [found[i] for i in range(len(texts))] == library.encode(texts, add_eos=True)


def _plain_fingerprint(text):
    words = text.translate({c: c + 32 for c in range(65, 91)}).encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 400, 90)) for _ in range(25)]
    texts = [t if i % 3 else t + " end" for t in base for i in range(4)] + [None, "", "One", "one"]
    prints = [_plain_fingerprint(t or "") for t in texts]
    assert prints == [fingerprint(t or "") for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(table).collect()} == dict(enumerate(label))


def test_nearest_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-3, 4, 5).tolist()) for i in range(900)] + [(900, None), (901, []), (902, [1, None, 1, 1, 1])]
    table = spark.createDataFrame(vectors, "id long, vector array<long>")
    found = largest_inner_products(table, table.where("id % 50 = 0"), 4).collect()
    want = {(q, k + 1, i, -s) for q in range(0, 900, 50) for k, (s, i) in enumerate(sorted(
        (-int(np.dot(vectors[q][1], v)), i) for i, v in vectors[:900] if i != q)[:4])}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_nearest_matches_brute_force_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_QUERIES", 9)
    rng = np.random.default_rng(4)
    centres = rng.integers(-900, 900, (12, 6))
    vectors = [(i, (centres[i % 12] + rng.integers(-40, 40, 6)).tolist()) for i in range(1500)]
    vectors += [(2000 + i, [7, 7, 7, 7, 7, 7]) for i in range(700)] + [(3000 + i, [i, 5 - i]) for i in range(6)] + [(4000, [2**30] * 6)]
    table = spark.createDataFrame(vectors, "id long, vector array<long>")
    found = largest_inner_products(table, table.where("id % 100 = 0"), 5, shard_bytes=5000).collect()
    want = {(q, k + 1, i, -s) for q, own in vectors if q % 100 == 0 for k, (s, i) in enumerate(sorted(
        (-sum(a * b for a, b in zip(own, v)), i) for i, v in vectors if i != q and len(v) == len(own))[:5])}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_longest_url_rule_decides(spark):
    urls = [(None, "", None, "allow"), ("nothing", "", None, "allow"), ("http://WWW.Shop.org/a/b?x", "www.shop.org", "shop.org/a/", "block"),
            ("http://shop.org/a/free/1", "shop.org", "shop.org/a/free", "allow"), ("http://myshop.org/a/", "myshop.org", "org/", "allow"),
            ("http://shop.org", "shop.org", None, "allow")]
    pages = spark.createDataFrame([(u, 1) for u, *_ in urls] * 2, "url string, rule int")
    rules = spark.createDataFrame([("org", "/", "allow"), ("shop.org", "/a/", "block"), ("shop.org", "/a/free", "allow")],
                                  "host string, path string, verdict string")
    found = [(r.url, r.host, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()]
    assert sorted(found, key=repr) == sorted(urls * 2, key=repr)


def test_fingerprints_tell_equal_edited_and_other_texts_apart():
    text = "\n".join(" ".join(f"w{p}x{i}" for i in range(40)) for p in range(12))
    edited, other = text.replace("w7x3 ", "changed "), text.replace("w", "v")
    a, b, c = map(merkle.fingerprint, (text, edited, other))
    assert merkle.likeness(a, merkle.fingerprint(text)) == 1 > merkle.likeness(a, b) > 0.9 > 0.1 > merkle.likeness(a, c)
    assert merkle.changed_branches(a, b) == [(s, p) for s, section in enumerate(merkle.tree(text))
                                             for p, paragraph in enumerate(section) if "w7x3 " in " ".join(paragraph)]


def test_languages_are_told_apart(spark):
    words = {"en": "the cat and this house with that thing", "de": "der hund und das haus mit einem ding"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.permutation(words[lang].split())), lang) for i in range(60) for lang in words]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 40"))
    assert all(r.lang == r.lang_pred and r.score > 0.9 for r in language_id.identify(table.where("doc_id >= 40"), model).collect())
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify(odd, model).collect()} == {("und", 0.0)}


def test_site_lines_go_where_common_and_stay_elsewhere(spark):
    rows = [(i, f"menu\npage {i}\n", "a" if i < 20 else None) for i in range(40)] + [(40, "menu\nalone", "b"), (41, None, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: (r.text, r.dropped_lines) for r in drop_site_lines(table).collect()}
    assert found == {**{i: (f"page {i}\n", 1) for i in range(40)}, 40: ("menu\nalone", 0), 41: (None, 0)}


def test_frame_lines_go_on_large_and_small_sites_but_shared_text_of_near_copies_stays(spark):
    # Words, headers, footers and copies are all made up for this test.
    draw = np.random.default_rng(5)
    prose = lambda: [" ".join(f"w{n}" for n in draw.integers(0, 5000, 12)) for _ in range(6)]
    rows, frames = [], {}
    for site, pages in (("large", 1500), ("small", 40), ("tiny", 3)):
        for i in range(pages):
            header = ["Home", "News and weather"] if i % 30 == 0 or site == "tiny" else []
            footer = ["All rights are ours."] if i % 150 == 1 or site != "large" else []
            rows.append((len(rows), header * (site != "small") + prose() + footer, site))
            frames[rows[-1][0]] = len(header) * (site != "small") + len(footer)
    for site, copies in (("large", 30), ("small", 8), ("few copies", 4), ("copies", 30)):
        page = prose() + prose()
        for i in range(copies):
            edited = [line.replace(" ", f" new{i} ", 1) if n == i % 12 else line for n, line in enumerate(page)]
            frames[len(rows)] = 0
            rows.append((len(rows), edited, site))
    texts = {i: "\n".join(lines) for i, lines, _ in rows}
    table = spark.createDataFrame([(i, texts[i], site) for i, _, site in rows], "doc_id long, text string, source string")
    found = drop_site_lines(table).collect()
    assert {r.doc_id: r.dropped_lines for r in found} == frames
    assert all(r.text == texts[r.doc_id] for r in found if not frames[r.doc_id])


def test_quality_is_learned_from_labels(spark):
    rows = [(i, "CLICK!! NOW!! " * 9 if i % 4 == 0 else "a calm line of text. " * 9, "s", int(i % 4 != 0)) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int")
    model = quality.train(table, table.select("doc_id", "quality").where("doc_id < 160"), metadata_cols=("source",))
    held = quality.score_quality(table.where("doc_id >= 160"), model).collect()
    assert all((r.quality_score > 0.5) == bool(r.quality) for r in held)
    assert quality.train(table, table.select("doc_id", "quality").limit(0), metadata_cols=("source",)) is None


def test_quality_sees_words_and_repetition_and_not_only_their_shape(spark):
    # Texts are made up for this test: all words have the same length and case.
    draw = np.random.default_rng(3)
    words = ["".join(draw.choice(list("abcdefgh"), 5)) for _ in range(400)]
    spam, plain = words[:40], words[40:]

    def text(kind):
        if kind == "repeated":
            return " ".join(w for w in draw.choice(plain, 6) for _ in range(10))
        if kind == "lines":
            return "\n".join([" ".join(draw.choice(plain, 6))] * 10)
        return " ".join(draw.choice(spam if kind == "spam" else plain, 60))

    kinds = ["repeated", "lines", "spam", "good", "good", "good"]
    rows = [(i, text(kinds[i % 6]), "s", int(i % 6 > 2)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int")
    model = quality.train(table, table.select("doc_id", "quality").where("doc_id < 600"), metadata_cols=("source",))
    held = quality.score_quality(table.where("doc_id >= 600"), model).collect()
    for kind in set(kinds):
        right = [(r.quality_score > 0.5) == bool(r.quality) for r in held if kinds[r.doc_id % 6] == kind]
        assert np.mean(right) > 0.95, kind


def test_encoding_gives_memory_back_after_each_slice_and_at_the_end(monkeypatch):
    given_back = []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: given_back.append(1)))
    table = ChunkTable(lambda words: packed([[len(w)] if w else [] for w in words]))
    assert [ids.tolist() for _, ids, _ in encode_words(pa.array(["one three", None]), table, 0)] == [[3, 5, 0, 0]]
    assert len(given_back) == 1
    table.forget()
    assert len(given_back) == 2
