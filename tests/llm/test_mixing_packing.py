"""Source mixing and sequence packing."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ringside.llm.mixing import mix_sources
from ringside.llm.packing import WordIds, pack_documents, sum_of_squares

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    rows = [(i, " w" * rng.randint(0, 40), s) for s, n in (("b", 3000), ("a", 900), ("é", 10), (None, 300), ("c", 700)) for i in range(n)]
    rows = [(k, t, s) for k, (_, t, s) in enumerate(rows)] + [(9999, None, "d")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    size = defaultdict(int)
    for _, t, s in rows:
        size[s] += len((t or "").split())
    order = sorted(size, key=lambda s: (s is None, s or ""))
    target, total = {}, sum(size.values())
    while len(target) < len(order):
        rest = [s for s in order if s not in target]
        share = (total - sum(target.values())) / sum(order.index(s) % 3 + 1 for s in rest)
        above = {s: 3.0 * size[s] for s in rest if share * (order.index(s) % 3 + 1) > 3 * size[s]}
        target |= above or {s: share * (order.index(s) % 3 + 1) for s in rest}
    taken = defaultdict(int)
    for r in got:
        assert r["source_size"] == size[r["source"]] and abs(r["target"] - target[r["source"]]) < 1e-6 * total
        assert r["taken"] <= 3 * r["size"] and r["taken"] == r["copies"] * r["size"]
        taken[r["source"]] += r["taken"]
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 60 for s in order)


def test_pack_gives_every_token_one_place(make_docs):
    texts = ["Don't stop... a.b,c (x). É İstanbul ΑΣ. <|endoftext|> 12,5 hello!!", None, "", " \n"] + ["Word number %d, again." % i * (i % 90) for i in range(150)]
    got = pack_documents(make_docs(texts), TOKENIZER, capacity=64, with_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, rows in got.sort_values("piece").groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(rows["ids"]), "<u4").tolist() == ids
        assert rows["start"].tolist() == list(range(0, len(ids), 64)) and (rows["length"][:-1] == 64).all()
        assert rows["ids_crc32"].tolist() == [zlib.crc32(x) for x in rows["ids"]]
    assert got["doc_id"].nunique() == len(texts)
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 64
    assert got["sequence_id"].nunique() <= 1.02 * got["length"].sum() / 64 + 1


def test_each_place_has_the_smallest_sum_of_squares():
    rng = np.random.default_rng(6)
    lengths = rng.integers(1, 11, 400)
    bins, offsets = sum_of_squares(lengths, 10)
    left: dict[int, int] = {}
    squares = lambda gaps: sum(c * c for g, c in enumerate(np.bincount([*gaps.values()], minlength=11)) if g)
    for size, b, offset in zip(lengths.tolist(), bins.tolist(), offsets.tolist()):
        options = [squares(left | {k: left.get(k, 10) - size}) for k in {g: k for k, g in left.items() if g >= size}.values()]
        options.append(squares(left | {len(left): 10 - size}))
        assert left.get(b, 10) == 10 - offset
        left[b] = left.get(b, 10) - size
        assert squares(left) == min(options)


def test_empty_tables(make_docs):
    assert mix_sources(make_docs([])).count() == 0
    assert pack_documents(make_docs([]), TOKENIZER).count() == 0


def test_words_whose_small_form_is_longer_keep_their_tokens():
    tokenizer, words = Tokenizer.from_file(TOKENIZER), WordIds(TOKENIZER)
    for text in ("İ!", "xİ.", "İ", "É!", "ß?", "ΑΣ.", "क़!", "ŉ!", "á!"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert list(np.frombuffer(words.text_ids(text.encode()), "<u4")) == ids, text
