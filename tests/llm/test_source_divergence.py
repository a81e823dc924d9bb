"""Source divergence against a plain count in Python integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from encore.llm.source_divergence import radix_order, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, most_terms):
    in_docs, in_source, in_lang, sources = (defaultdict(Counter) for _ in range(4))
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        in_docs[lang].update({*words})
        in_source[lang, source].update(words)
        in_lang[lang].update(words)
        sources[lang][source] += 1
    out = []
    for lang in sources:
        kept = [w for w, n in in_docs[lang].items() if n >= 3]

        def shares(counts):
            total = sum(counts[w] for w in kept)
            return {w: 1 + 10 ** 9 * (counts[w] + 1) // (total + len(kept)) for w in kept}

        of = {s: shares(in_source[lang, s]) for s in sources[lang]}
        whole = shares(in_lang[lang])
        for s, p in of.items():
            pairs = [(-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), o.encode()) for o, q in of.items() if o != s]
            terms = [(-((p[w] - whole[w]) ** 2 // whole[w]), w.encode()) for w in kept if in_source[lang, s][w] and p[w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_equals_a_plain_count(spark):
    rng = random.Random(6)
    # Words of one to forty bytes: equal beginnings, bucket limits at 8 and 16, accents, digits and signs between words.
    words = ["a", "abcdefgh", "abcdefghi", "abcdefghijklmnop", "abcdefghijklmnopq", "abcdefghijklmnopr", "\u00c9t\u00e9", "\u00e9t\u00e9",
             "\u4e2d\u6587", "x" * 40, "Home", "HOME", "home2go", "it's", "b-c", "\u0130", "zz"]
    rows = [(None, None, None), ("", "en", ""), ("1 2 3", "xx", "only"), ("rare words here", "xx", "other")]
    for k in range(300):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None, "\u00e9"])
        own = words[:6 + 3 * (ord((source or "z")[0]) % 4)]
        rows.append((" ".join(rng.choices(own, k=rng.randrange(0, 40))), lang, source))
    frame = spark.createDataFrame(rows, "text string, lang string, source string")
    assert sorted(map(tuple, source_divergence(frame, most_terms=5).collect())) == expected(rows, 5)


def test_radix_order_is_the_stable_order():
    columns = [np.random.default_rng(k).integers(0, 1 << 64, 500, np.uint64) >> np.uint64(shift) for k, shift in enumerate((62, 3))]
    assert radix_order(columns).tolist() == np.lexsort((columns[1], columns[0])).tolist()
