"""The corpus operators against brute force, round trips and held-out texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import jaccard_join as jaccard
from encore.llm import table_jobs, vector_near_dedup
from encore.llm.components import connected_components
from encore.llm.html_text import main_text
from encore.llm.jaccard_join import jaccard_join
from encore.llm.license_scan import NAMES, NOTICES, Scanner
from encore.llm.line_dedup import drop_repeated_lines, suspected_lines
from encore.llm.packing import TokenIds, load_tokenizer, pack_documents
from encore.llm.quality_rules import keep_good_documents, quality_rules
from encore.llm.source_mixing import mix_sources
from encore.llm.vector_near_dedup import near_duplicate_vectors
from tests.conftest import scale_dir

SYLLABLES = ["ba", "ko", "ri", "tem", "sul", "no", "vek", "la"]


def made_up_texts(n: int, seed: int) -> list[str]:
    """Invented words; every third text is an earlier one with a few words changed."""
    rng, texts = random.Random(seed), []
    for k in range(n):
        if k % 3 == 2:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.randrange(0, 5)):
                words[rng.randrange(len(words))] = rng.choice(SYLLABLES)
        else:
            words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(3, 150))]
        texts.append(" ".join(words))
    return texts


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.parametrize("bucket, block", [(100, 512), (6, 16)])
def test_jaccard_join_finds_every_link(spark, monkeypatch, bucket, block):
    """Also where buckets are split again, and compared in blocks once they stop shrinking."""
    monkeypatch.setattr(jaccard, "BUCKET", bucket)
    monkeypatch.setattr(jaccard, "BLOCK", block)
    texts = made_up_texts(400, 1)
    passage, notice = made_up_texts(2, 5)
    texts += [f"{passage} {own}" for own in made_up_texts(60, 6)]
    texts += [f"{notice} {notice[k:]} {notice} {SYLLABLES[k % 7]}" for k in range(0, 60, 2)]
    texts += ["Same, words HERE again and again!", "same words here again and again"]
    sets = []
    for text in texts:
        words = re.findall("[a-z]+", text.lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))})
    links = defaultdict(set)
    for a in range(len(sets)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b), links[b].add(a)
    found = {r.doc_id: r for r in jaccard_join(documents(spark, texts)).collect()}
    assert {k: r.n_links for k, r in found.items()} == {k: len(links[k]) for k in range(len(texts))}
    assert all(found[a].group_id == found[b].group_id for a in links for b in links[a])
    assert found[len(texts) - 1].class_id == len(texts) - 2


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(2)
    order = rng.sample(range(200), 200)
    links = list(zip(order, order[1:])) + [(1000, k) for k in range(1001, 1400)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{k: 0 for k in range(200)}, **{k: 1000 for k in range(1000, 1400)}}


@pytest.mark.parametrize("block", [1024, 16])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_near_dedup, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = centres[rng.integers(0, 40, 600)] + rng.standard_normal((600, 16)) * rng.choice([0, 0.05, 0.12, 0.3], (600, 1))
    labels = rng.integers(0, 3, 600)
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    rows = [(k, v.tolist(), int(label)) for k, (v, label) in enumerate(zip(vectors, labels))]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((linked.sum(axis=1) - 1).tolist()))


def test_unrelated_vectors_seldom_meet():
    """Pairs that share a bucket, over all rounds, and how often near pairs do."""
    rng = np.random.default_rng(4)
    unit = rng.standard_normal((3000, 32))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    aside = rng.standard_normal((3000, 32))
    aside -= (aside * unit).sum(axis=1)[:, None] * unit
    near = 0.981 * unit + np.sqrt(1 - 0.981 ** 2) * aside / np.linalg.norm(aside, axis=1)[:, None]
    along, rounds = vector_near_dedup.buckets_needed(3000, 0.98, 0.9999)
    column = pa.array([*unit.tolist(), *near.tolist()], pa.list_(pa.float64()))
    found = next(vector_near_dedup._with_cells(2.0, along, rounds)(iter([pa.record_batch({"vector": column})])))
    cells = np.asarray(found.column("cells").flatten()).reshape(6000, rounds)
    assert (cells[:3000] == cells[3000:]).any(axis=1).mean() > 0.999
    sizes = [np.unique(cells[:3000, k], return_counts=True)[1] for k in range(rounds)]
    assert sum((n * (n - 1) // 2).sum() for n in sizes) < 0.01 * 3000 ** 2 / 2


def test_repeated_lines_stay_only_in_the_last_document(spark):
    common = "This line is long enough to be a repeated one."
    texts = [f"own {k}\n {common.upper()} \nshort\nshort" for k in range(6)] + [f"x\n{'y' * 40}"] * 4 + [f"{common}\n{common}"]
    found = {r.doc_id: r for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert [found[k].text for k in range(6)] == [f"own {k}\nshort\nshort" for k in range(6)]
    assert [found[k].text for k in range(6, 11)] == texts[6:]
    assert [found[k].n_dropped for k in (0, 10)] == [1, 0] and found[0].n_lines == 4


def test_line_counts_and_checksums_equal_a_plain_count(spark):
    tables = scale_dir("odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    for r in table_jobs.documents_without_repeated_lines(spark, tables).collect():
        lines = texts[r.doc_id].split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 5 or max(holders[key(x)]) == r.doc_id]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.mark.parametrize("n", [2_000, 200_000])
def test_few_unrepeated_lines_are_suspected_at_any_size(spark, n):
    lines = spark.range(n * 10, numPartitions=8).selectExpr("id div 10 as doc_id", "concat('This line appears but once, number ', lpad(id, 12, '0')) as line")
    repeated = F.lit("Every document ends with this very same line.")
    texts = lines.groupBy("doc_id").agg(F.concat_ws("\n", F.collect_list("line"), repeated).alias("text"))
    assert n <= suspected_lines(texts, 40).count() <= n * 1.6


def test_packed_pieces_are_the_documents(spark):
    texts = [*made_up_texts(200, 4), "", " \n\n  x", "It's <|endoftext|> 中文 é́   12345", "la " * 3000]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [[*x.ids, 0] for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    rows = pack_documents(documents(spark, texts), length=512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, own in enumerate(ids):
        at = 0
        for number, r in enumerate(sorted(pieces[k], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at) and (number == 0 or r.length == 512)
            assert r.ids_crc32 == zlib.crc32(np.array(own[at:at + r.length], "<u4"))
            at += r.length
        assert at == len(own)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= 1.02 * sum(map(len, ids)) / 512 + 1
    assert load_tokenizer().encode(texts[2], allowed_special="all") == ids[2][:-1]


@pytest.mark.parametrize("text", [" " * 1_200_000, "a" + "\n" * 1_200_000 + "b", "\u3000 " * 60_000 + "<|endoftext|>" + "\t" * 60_000 + ", x"])
def test_very_long_white_space_has_its_token_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert TokenIds(None).of(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_rule_counts_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["a", "b#", "c\n", "\n", "d e", "|", "f\x0bg"], k=rng.randrange(0, 60))) for _ in range(300)]
    for r in quality_rules(documents(spark, texts)).collect():
        text = texts[r.doc_id]
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search("[^ \t-\r]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_rules_remove_lines_and_then_documents(spark):
    text = "A harbour at dawn is quiet, and the boats lie still in the cold water.\nGulls wait on the wall for the first nets to come in."
    texts = [text, f"Home | News | About | Contact\n{text}", f"{text}\n" + "BUY THIS NOW AND SAVE A LOT OF MONEY\n" * 5 + "SALE ENDS TODAY AT NOON SHARP",
             "one## two$$ three%% four** five&& six## seven$$ eight%% nine** ten&& eleven##"]
    assert {r.doc_id: r.text for r in keep_good_documents(documents(spark, texts)).collect()} == {0: text, 1: text}


@pytest.mark.parametrize("line, stays", [
    ("It cost $5.", True), ("# The catch", True), ("### R&D at 5% of sales", True), ("* one item", True), ("The Long Road Home", True),
    ("The court found that the privacy policy was unlawful.", True), ("Salt & pepper", True), ("See About Time in the cinema", True),
    ("Home News About Contact Login", False), ("Home | News | About | Contact", False), ("Read our privacy policy", False),
    ("All rights reserved.", False), ("w## ord$$ x%% y", False), ("<<< *** >>>", False), ("BUY THIS NOW AND SAVE", False),
])
def test_good_short_lines_stay(spark, line, stays):
    text = "A harbour at dawn is quiet, and the boats lie still in the cold water while gulls wait on the wall."
    kept = keep_good_documents(documents(spark, [f"{text}\n{line}"])).first()
    assert (line in kept.text.split("\n")) == stays


def test_rules_take_long_lines_of_capitals_and_many_failing_lines(spark):
    capitals, menu = "ABCDEFGHIJ" * 50_000, "".join(f"HOME NEWS ABOUT {k}\n" for k in range(50_000))
    found = {r.doc_id: r for r in quality_rules(documents(spark, [f"{capitals} A {capitals}", f"{menu}the sea is calm"])).collect()}
    assert found[0].cleaned == f"{capitals} A {capitals}"
    assert found[1].cleaned == "the sea is calm" and not found[1].kept


@pytest.mark.parametrize("text, names, notices", [
    ("Released under the MIT License.", ["mit"], [("mit", 0)]),
    ("Relased under te mit license", ["mit"], [("mit", None)]),
    ("GNU,General\nPublic -- License", ["gpl"], []),
    ("permit licenses; commit license; mit licensed", [], []),
    ("licensed under CC BY-NC 4.0 and CC BY", ["cc-by", "cc-by"], [("cc-by-nc", 0)]),
    ("All rghts reserved", [], [("all-rights-reserved", None)]),
    ("All rights reservedall rights reserved", [], [("all-rights-reserved", 0)] * 2),
    ("The sea was calm.", [], []),
])
def test_licences(text, names, notices):
    scanner = Scanner(NAMES, NOTICES)
    assert [label for _, label in scanner.named(text.lower())] == names
    found = scanner.noticed(text.lower())
    assert [label for *_, label in found] == [label for label, _ in notices]
    assert all(exact is None or errors == exact for (*_, errors, _), (_, exact) in zip(found, notices))


def test_many_notices_in_one_text():
    text = "the sea is calm. all rights reserved. " * 20_000
    assert len(Scanner({}, {"all rights reserved": "reserved"}).noticed(text)) == 20_000


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>t</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><h2>A &amp; B</h2><p>First <b>bo</b>ld&nbsp;  line.<br>Next<p>Short.<aside>See also</aside>
    <form><input><label>Mail</label></form><script>var x = "<p>no</p>";</script><p>Last.</article>
    <section id="comments"><p>First!</p></section><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == "A & B First bold line. Next Short. Last."
    plain = "<body><div><a>One</a> <a>Two</a> <a>Three</a></div><div><p>" + "A long sentence of the article. " * 9 + "<p>Short.</div><div><a>x</a><a>y</a></div>"
    assert main_text(plain) == ("A long sentence of the article. " * 9 + "Short.").strip()


@pytest.mark.parametrize("around", ['div class="content no-sidebar"', 'div id="page" class="has-sidebar"', 'div class="widget"', "form"])
def test_main_text_is_found_in_whatever_surrounds_all_of_it(around):
    text = ("A long sentence of the article. " * 9).strip()
    page = f'<body><{around}><p>{text}</p><div class="share">Share this</div></{around.split()[0]}></body>'
    assert main_text(page) == text


def test_main_text_keeps_lists_articles_and_ordinary_paragraphs():
    text = ("A long sentence of the article. " * 13).strip()
    links = "<div><a>One</a> <a>Two</a> <a>Three</a></div>"
    listed = f"<body>{links}<div><p>{text}</p><ul><li>a<li>b<li>c<li>d<li>e<li>f<li>g<li>h</ul><p>{text}</p></div>"
    assert main_text(listed) == f"{text} a b c d e f g h {text}"
    assert main_text(f"<body>{links}<div><p>{text}</p><div><p>Short.</div></div>") == f"{text} Short."
    very_long = " ".join([text] * 200)
    assert main_text(f"<body>{links}<section><p>{text}</p></section><section><p>{very_long}</p></section>") == f"{text} {very_long}"
    assert main_text(f"<body><article><p>Short news.</p></article><div><p>{text}</p></div>").startswith("Short news.")


@pytest.mark.parametrize("name", ["comment-list", "reader-comments", "comments-area", "site-footer", "ad-slot", "sidebar-left", "main-nav"])
def test_main_text_leaves_out_named_parts_of_an_article(name):
    assert main_text(f'<article><p>One.</p><div class="box {name}"><p>No <b>such</b> text.</p></div><p>Two.</p></article>') == "One. Two."
    assert main_text(f'<article><p>One.</p><ul id="{name}"><li>x<li>y</ul><p>Two.</p></article>') == "One. Two."


def test_main_text_keeps_short_blocks_and_drops_menus_whatever_their_name():
    text = ("A long sentence of the article. " * 13).strip()
    links = "<div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div>"
    page = f"<title>No</title>{links}<div><h1>Title</h1></div><div>By Ann</div><div><p>{text}</p></div><section><p>Yes.</p></section><div><p>{text}</p></div>{links}"
    assert main_text(page) == f"Title By Ann {text} Yes. {text}"
    assert main_text(f"<article><p>{text}</p><ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul>{links}<p>See <a>this</a>.</p></article>") == f"{text} See this."
    assert main_text('<article><div class="has-sidebar with-comments no-ads"><p>Kept.</div></article>') == "Kept."


@pytest.mark.parametrize("element", ['div class="widget"', "form", "div", 'span class="ad"'])
def test_main_text_of_deeply_nested_pages(element):
    text, began = ("A long sentence of the article. " * 900).strip(), time.monotonic()
    page = f"<{element}>x" * 10_000 + f"<p>{text}</p>" + f"</{element.split()[0]}>" * 10_000
    assert text in main_text(page)
    assert time.monotonic() - began < 1


def test_main_text_of_a_very_long_page():
    text = " ".join(f"Sentence number {k} of a very long article." for k in range(100_000))
    assert main_text(f"<nav>Menu</nav><article><p>{text}</p></article>") == text


def test_classifiers_on_held_out_documents(spark):
    tables = scale_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = [r for r in table_jobs.document_languages(spark, tables).collect() if r.held_out]
    assert held and sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    held = [r for r in table_jobs.document_quality(spark, tables).collect() if r.held_out and r.doc_id in labels]
    assert held and sum(r.predicted == labels[r.doc_id] for r in held) >= 0.95 * len(held)


def test_mixture_meets_its_weights(spark):
    rows = table_jobs.language_mixture(spark, scale_dir("sf0.01")).collect()
    total = sum(r.n_tokens * r.rate for r in rows)
    for language, weight in table_jobs.LANGUAGE_WEIGHTS.items():
        assert abs(sum(r.n_tokens * r.rate * r.belongs[language] for r in rows) / total - weight) < 0.002
    assert min(r.copies for r in rows) == 1 and all(abs(r.copies - r.rate) < 1 for r in rows)


@pytest.mark.parametrize("total, off", [(None, 0.01), (1600, 0.3)])
def test_copies_meet_the_weights_near_whole_rates_and_in_a_small_corpus(spark, total, off):
    docs = spark.range(19600).selectExpr(
        "id as doc_id", "if(id < 10000, 'red', 'blue') as domain", "concat(domain, ' one two ', id) as text")
    rows = mix_sources(docs, docs, {"red": 0.5, "blue": 0.5}, total).collect()
    for domain in ("red", "blue"):
        tokens = sum(r.n_tokens * r.copies * r.belongs[domain] for r in rows)
        assert tokens == pytest.approx((total or 80000) / 2, rel=off)


def test_documents_that_are_connected_already_make_one_link():
    """However many of them are close to the one that asks."""
    n = 600
    rows = pa.record_batch({
        "task": pa.array([1] * n, pa.int64()), "home": pa.array([7] * (n - 1) + [9], pa.int64()), "asks": pa.array([0] * (n - 1) + [1]),
        "sketch": pa.array([list(range(jaccard.PLACES))] * n, pa.list_(pa.int32()))})
    found = [tuple(row.values()) for batch in jaccard._close_across(35)(iter([rows])) for row in batch.to_pylist()]
    assert found == [(9, 7)]
