"""Token files, source mixing and benchmark overlap against plain Python."""

import os
import re
import zlib

import pytest
from tokenizers import Tokenizer

from almanac.llm.decontaminate import find_benchmark_text, remove_contaminated
from almanac.llm.mixing import emit_copies, mix_sources
from almanac.llm.token_files import read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, source string, size string, row int"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def docs_of(spark, texts, sources=None):
    # Columns named like the operators' own must not disturb them.
    rows = [(i, t, (sources or ["a"] * len(texts))[i], "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    texts = ["Hello  world", None, "", " a \n b\t c   d ", "x" * 5000, "one two\n\nthree <|endoftext|> four",
             "tab\tand nbsp  em", "é ñ  ü 漢字 it's 12 345", "word " * 3000, "a", "a", " ", "  \n "]
    write_token_files(docs_of(spark, texts).orderBy("text"), scratch + "/t", TOKENIZER, length=64)
    got = read_token_files(spark, scratch + "/t").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    assert [r.doc_id for r in got] == list(range(len(texts)))
    for row, text in zip(got, texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(packed))
        start += len(ids)


def test_token_files_of_no_documents(spark, scratch):
    write_token_files(docs_of(spark, ["a"]).limit(0), scratch + "/t", TOKENIZER)
    assert read_token_files(spark, scratch + "/t").count() == 0


def filled(sizes, weights, share, ceiling):
    """Targets by repeated sharing out."""
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while left > 1e-9:
        open_ = [s for s in sizes if target[s] < ceiling * sizes[s]]
        total, over = sum(weights[s] for s in open_), 0.0
        for s in open_:
            target[s] += left * weights[s] / total
            over += max(0.0, target[s] - ceiling * sizes[s])
            target[s] = min(target[s], ceiling * sizes[s])
        left = over
    return target


def test_mix_meets_its_targets(spark):
    sources = [["b", None, "a", "é", "c", "B"][i * i % 11 % 6] for i in range(900)]
    texts = [None if i % 97 == 0 else "w " * (i * 7919 % 50 + (3000 if i % 301 == 5 else 0)) for i in range(900)]
    rows = mix_sources(docs_of(spark, texts, sources)).collect()
    assert len(rows) == 900
    size = {i: len((t or "").split()) for i, t in enumerate(texts)}
    whole = {}
    for i, s in enumerate(sources):
        whole[s] = whole.get(s, 0) + size[i]
    order = sorted(whole, key=lambda s: (s is None, s or ""))
    target = filled(whole, {s: [3, 1, 2][i % 3] for i, s in enumerate(order)}, 1.5, 2.0)
    taken, largest = dict.fromkeys(whole, 0), max(size.values())
    for r in rows:
        assert r["size"] == size[r.row.doc_id] and 0 <= r.copies <= 2
        assert r.source_size == whole[r.row.source] and r.target == pytest.approx(target[r.row.source])
        taken[r.row.source] += r["size"] * r.copies
    for s in whole:
        assert abs(taken[s] - target[s]) <= 0.03 * whole[s] + largest / 2
    again = mix_sources(docs_of(spark, texts, sources).repartition(5, "text"))
    assert {r.row.doc_id: r.copies for r in again.collect()} == {r.row.doc_id: r.copies for r in rows}
    assert emit_copies(again).count() == sum(r.copies for r in rows)
    assert mix_sources(docs_of(spark, texts).limit(0)).count() == 0


def found_plainly(texts, items, width):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    out = []
    for text in texts:
        own, hit, ids = split(text), set(), set()
        for key, item in items:
            words = split(item)
            n = min(width, len(words))
            for a in range(len(words) - n + 1 if n else 0):
                for p in range(len(own) - n + 1):
                    if own[p:p + n] == words[a:a + n]:
                        hit.update(range(p, p + n))
                        ids.add(key)
        out.append((len(own), len(hit), sorted(map(str, ids - {None}))))
    return out


@pytest.mark.parametrize("at_once", [2, 1000])
def test_benchmark_text_is_found_word_for_word(spark, at_once):
    items = [(1, "The quick-brown fox jumps over it"), (20, "Été à Paris!"), (3, ""), (4, None), (5, "yes"),
             (3, "a b a b a b a b"), (1, "the quick brown fox jumps over it"), (None, "lazy dogs sleep here now")]
    texts = ["so THE Quick (brown) fox jumps over a b a b a", "été  à_paris", None, "", "Yes yes no", "a b", "a b a b",
             "quick brown fox", "lazy dogs sleep here now", "the quick brown fox jumps over it " * 40, "over it the quick"]
    docs = docs_of(spark, texts)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_text(docs, table, width=4, items_at_once=at_once).orderBy("row.doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in got] == found_plainly(texts, items, 4)
    kept = {r.doc_id for r in remove_contaminated(docs, table, 4).collect()}
    assert kept == {r.row.doc_id for r in got if not r.n_hit}
    assert find_benchmark_text(docs, table.limit(0), 4).where("n_hit > 0").count() == 0
    assert find_benchmark_text(docs.limit(0), table, 4).count() == 0
