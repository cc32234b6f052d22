"""Language-model scores from a probabilistic suffix tree.

Texts are sequences of words with an end sign.  The next word depends on the longest
suffix of the words before it that the tree has kept as a context.  A context of any
length is kept if its next-word distribution diverges from that of the context one
shorter by more than chance allows; distributions are smoothed towards the shorter
context's, and words without context are add-one smoothed.

Only wide contexts are made longer: those with a next word that is frequent enough,
and rare enough among the others, for a part of its occurrences to diverge.  What a
longer context counts is part of what the shorter one counts, so no context behind a
narrow one can be kept, and none is lost.

The tree is never gathered.  Texts stay in blocks where they are, and each block asks
for the sums over all blocks of what it has counted: how often a word follows a
context, and by how much a context diverges.  The divergence is a sum over places in
the texts, so no task needs all next words of a context.  What stands in one block
alone is not asked for.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Generator, Iterator
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from almanac.llm.texts import mix, store, text_blocks, words
from almanac.session import ship_library

_U = np.uint64
_END, _START, _ALL, _DISTINCT = 2, 4, 6, 8  # beside words, whose hashes are odd
_TOTAL = _U(0x5851F42D4C957F2D)  # sets a context apart from a next word in one
_NEAREST = 3  # the longest context that many places have
_WHOLE = 1 << 32
_HEARD = "struct<turn:int,part:int,answer:binary>"

Question = tuple[np.ndarray, np.ndarray, np.ndarray]  # distinct keys in order, counts, gains
Answer = tuple[np.ndarray, np.ndarray, np.ndarray]  # counts, whether gains are above 0, and whether no other block asked


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words with an end sign after each row's last, and where each
    row's begin."""
    codes, first = words(data, offsets)
    return np.insert(codes, first[1:], _U(_END)), first + np.arange(len(first))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, a place of each, and which of them stands at each place."""
    bits = _U(len(keys).bit_length())
    # Sorting whole numbers is several times faster than sorting places by them.
    packed = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    order, top = (packed & (_U(1) << bits) - _U(1)).astype(np.int64), packed >> bits
    ordered = keys[order]
    mixed = top[1:][(top[1:] == top[:-1]) & (ordered[1:] != ordered[:-1])]
    if len(mixed):
        at = np.flatnonzero(np.isin(top, mixed))
        order[at] = order[at][np.argsort(ordered[at], kind="stable")]
        ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], order[new], which


def _sums(keys: np.ndarray, n: np.ndarray, gain: np.ndarray | None, own: np.ndarray
          ) -> Generator[Question, Answer, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each key: its count in all blocks, whether its gain is above 0 there, and
    whether it stands in this block alone.  Keys that are ``own`` are known to."""
    distinct, first, which = _distinct(keys)
    counts = np.bincount(which, n, len(distinct)).astype(np.int64)
    gains = np.zeros(len(distinct)) if gain is None else np.bincount(which, gain, len(distinct))
    up, alone = gains > 0, own[first]
    ask = ~alone
    counts[ask], up[ask], alone[ask] = yield distinct[ask], counts[ask], gains[ask]
    return counts[which], up[which], alone[which]


def _near(codes: np.ndarray, begin: np.ndarray, learned: np.ndarray, prior: float) -> Generator[Question, Answer, dict[str, np.ndarray]]:
    """Follow all words through contexts of up to ``_NEAREST`` words."""
    n_rows, lengths = len(learned), np.diff(begin)
    learns = np.repeat(learned, lengths)
    room = np.arange(len(codes)) - np.repeat(begin[:-1], lengths)
    signs = np.array([_ALL, _START], np.uint64)
    n, _, own = yield from _sums(np.concatenate([codes, signs]), np.concatenate([learns, [learns.sum(), learned.sum()]]), None,
                                 np.zeros(len(codes) + 2, bool))
    (n_all, n_texts), n, own = n[-2:], n[:-2], own[:-2]
    # Each block adds its share of every word, which makes one for each distinct word.
    share = np.round(np.sum(learns[n > 0] / n[n > 0]) * _WHOLE)
    n_distinct, _, _ = yield from _sums(np.array([_DISTINCT], np.uint64), np.array([share]), None, np.zeros(1, bool))
    n_distinct = round(n_distinct[0] / _WHOLE)
    of = np.repeat(np.arange(n_rows), lengths)
    p = (n + 1.0) / (n_all + n_distinct + 1)
    out = {"n_tokens": lengths, "n_known": np.bincount(of, n > 0, n_rows).astype(np.int64), "n_all": np.array([n_all]),
           "base": np.bincount(of, np.log10(p), n_rows)}
    at, context, gram = np.arange(len(codes)), np.zeros(len(codes), np.uint64), codes
    state = {"at": at, "room": room, "context": context, "gram": gram, "rate": n / max(n_all, 1), "p": p, "own": np.zeros(len(codes), bool), "own_gram": own}
    before, before_own = np.where(room > 0, np.roll(n, 1), n_texts), (room > 0) & np.roll(own, 1)
    score = np.log10(p)
    for length in range(1, _NEAREST + 1):
        known = None
        if length <= 2:
            known = before[state["at"]], before_own[state["at"]]
        state, places, logs, n, own = yield from _longer(state, codes, learns, length, 1, n_all, prior, known)
        score[places] = logs
        if length == 1:
            # A context of two words is a next word behind the first of them.
            before, before_own = np.roll(n, 1), np.roll(own, 1)
    return out | {"score": np.bincount(of, score, n_rows)} | {f"open_{k}": v for k, v in state.items()}


def _longer(state: dict[str, np.ndarray], codes: np.ndarray, learns: np.ndarray, length: int, steps: int, n_all: int, prior: float,
            known: tuple[np.ndarray, np.ndarray] | None = None) -> Generator[Question, Answer, tuple]:
    """Follow open places through ``steps`` contexts from ``length`` words on: those
    still open, all places, their log10 probabilities, and counts of the last step."""
    chance = 0.5 * log(max(n_all, 2))
    every, p = state["at"], state["p"].copy()
    pick, context, gram, levels = np.arange(len(every)), state["context"], state["gram"], []
    for size in range(length, length + steps):
        at, room = every[pick], state["room"][pick]
        earlier = np.where(room >= size, codes[np.maximum(at - size, 0)], _U(_START))
        context = mix(context * _U(0x9E3779B97F4A7C15) + earlier)
        gram = context ^ gram
        levels.append((pick, context, gram))
        on = room >= size
        pick, context, gram = pick[on], context[on], gram[on]
    picks, contexts, grams = (np.concatenate(x) for x in zip(*levels))
    # What holds something that stands in this block alone does so, too.
    learn, own, own_gram = learns[every[picks]], state["own"][picks], state["own_gram"][picks]
    if known is None:
        n, _, here = yield from _sums(np.concatenate([grams, contexts ^ _TOTAL]), np.tile(learn, 2), None, np.concatenate([own | own_gram, own]))
        (n, total), (own_gram, own) = np.split(n, 2), np.split(here, 2)
    else:
        total, own = known[0], own | known[1]
        n, _, own_gram = yield from _sums(grams, learn, None, own | own_gram)
    # What each place adds to its context's divergence, less what chance allows a next word.
    rate = n / np.maximum(total, 1)
    shorter = np.zeros(len(picks))
    ends = np.cumsum([len(x[0]) for x in levels])
    spread, last = np.zeros(len(every)), state["rate"]
    for end, (pick, _, _) in zip(ends, levels):
        part = slice(end - len(pick), end)
        shorter[part] = last[pick]
        last = spread.copy()
        last[pick] = rate[part]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(learn, np.log(rate / shorter) - chance / n, 0.0)
        wide = learn & (-n * np.log(rate) > chance)
    wide, kept, _ = yield from _sums(contexts, wide, gain, own)
    still = np.ones(len(every), bool)
    for end, (pick, _, _) in zip(ends, levels):
        part = slice(end - len(pick), end)
        use = still[pick] & kept[part]
        p[pick[use]] = (n[part][use] + prior * p[pick[use]]) / (total[part][use] + prior)
        goes_on = np.zeros(len(every), bool)
        goes_on[pick] = (wide[part] > 0) & (state["room"][pick] >= length + int(np.searchsorted(ends, end)))
        still &= goes_on
    pick, context, gram = levels[-1]
    on, part = still[pick], slice(ends[-1] - len(pick), ends[-1])
    pick = pick[on]
    return ({"at": every[pick], "room": state["room"][pick], "context": context[on], "gram": gram[on], "rate": rate[part][on],
             "p": p[pick], "own": own[part][on], "own_gram": own_gram[part][on]}, every, np.log10(p), n, own_gram)


def _far(start: dict[str, np.ndarray], prior: float) -> Generator[Question, Answer, dict[str, np.ndarray]]:
    """Follow the places still open after ``_near`` through all longer contexts."""
    state = {k[5:]: v for k, v in start.items() if k.startswith("open_")}
    codes = start["names"][start["words"]]
    learns, of, score, length = start["learns"], start["of"], start["score"].copy(), int(start["length"][0])
    while len(state["at"]):
        before = np.log10(state["p"])
        # Twice the lengths of the time before.
        state, places, logs, _, _ = yield from _longer(state, codes, learns, length, length, int(start["n_all"][0]), prior)
        score += np.bincount(of[places], logs - before, len(score))
        length *= 2
    return {k: start[k] for k in ("n_tokens", "n_known", "n_all", "base")} | {"score": score}


def _pack(values: np.ndarray) -> bytes:
    """The values' bytes by place, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, dtype: type | str) -> np.ndarray:
    n, dtype = int.from_bytes(data[:8], "little"), np.dtype(dtype)
    planes = np.frombuffer(pa.decompress(data[8:], n * dtype.itemsize, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(dtype.itemsize, n).T).view(dtype).reshape(n)


def _save(arrays: dict[str, np.ndarray]) -> bytes:
    return pickle.dumps({k: (v.dtype.str, _pack(v)) for k, v in arrays.items()})


def _load(data: bytes) -> dict[str, np.ndarray]:
    return {k: _unpack(v, dtype) for k, (dtype, v) in pickle.loads(data).items()}


def _coded(codes: np.ndarray) -> dict[str, np.ndarray]:
    """The distinct words, common ones first, and the number of each word among them,
    which takes less room than its code."""
    names, _, which = _distinct(codes)
    order = np.argsort(-np.bincount(which, minlength=len(names)), kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    return {"names": names[order], "words": rank[which]}


def _answer(asked: pa.Table) -> pa.Table:
    """Add up what all blocks have counted for the keys of one part."""
    questions = [pickle.loads(q) for q in asked["question"].to_pylist()]
    keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k, _, _ in questions]
    distinct, _, which = _distinct(np.concatenate(keys))
    counts, gains = (np.bincount(which, np.concatenate([_unpack(q[i], t) for q in questions]), len(distinct))
                     for i, t in ((1, np.int64), (2, np.float64)))
    flags = (gains > 0) + 2 * (np.bincount(which) == 1)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    answers = [pickle.dumps((_pack(n), _pack(f))) for n, f in zip(np.split(counts.astype(np.int64)[which], cuts),
                                                                 np.split(flags.astype(np.uint8)[which], cuts))]
    return pa.table([asked["block"], asked["part"], pa.array(answers, pa.binary())], ["block", "part", "answer"])


def _replay(steps: Generator, heard: list[dict], turns: int | None = None) -> tuple[Question | None, dict | None]:
    """Take the steps again with the answers of the first ``turns`` questions: the next
    question.  Without ``turns``: the result; what has no answer needed none."""
    answers = defaultdict(list)
    for a in sorted(heard, key=lambda a: a["part"]):
        answers[a["turn"]].append(pickle.loads(a["answer"]))
    try:
        question, turn = next(steps), 0
        while turn != turns:
            counts = np.concatenate([np.zeros(0, np.int64)] + [_unpack(n, np.int64) for n, _ in answers[turn]])
            flags = np.concatenate([np.zeros(0, np.uint8)] + [_unpack(f, np.uint8) for _, f in answers[turn]])
            question, turn = steps.send((counts, flags & 1 > 0, flags > 1)), turn + 1
        return question, None
    except StopIteration as end:
        return None, end.value


def _ask(batches: Iterator[pa.RecordBatch], follow: Callable, turns: int, bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, state, heard in zip(*batch.columns):
            question, _ = _replay(follow(_load(state.as_py())), heard.as_py(), turns)
            if question is None or not len(question[0]):
                continue
            keys, counts, gains = question
            edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << _U(64 - bits)) if bits else []
            edges = [0, *edges, len(keys)]
            for part, (a, b) in enumerate(zip(edges, edges[1:])):
                if a < b:
                    packed = pickle.dumps((_pack(np.diff(keys[a:b], prepend=_U(0))), _pack(counts[a:b]), _pack(gains[a:b])))
                    yield pa.record_batch([pa.array([block.as_py()]), pa.array([part], pa.int32()), pa.array([packed], pa.binary())],
                                          ["block", "part", "question"])


def _talk(blocks: DataFrame, follow: Callable, n_blocks: int, cached: list[DataFrame], most: int | None = None) -> DataFrame:
    """Let all blocks ask until none has a question, or ``most`` times: the blocks with
    all answers.  What it keeps in memory is added to ``cached``."""
    bits, turns = max(0, n_blocks - 1).bit_length(), 0
    # Blocks stay where they are; only questions and answers move.
    blocks = known = blocks.repartition(2 * n_blocks, "block").withColumn("heard", F.array().cast(f"array<{_HEARD}>")).persist()
    cached.append(blocks)
    while turns != most:
        asked = known.select("block", "state", "heard").mapInArrow(partial(_ask, follow=follow, turns=turns, bits=bits),
                                                                   "block long, part int, question binary")
        answers = store(asked.groupBy("part").applyInArrow(_answer, "block long, part int, answer binary"), "answers")
        # Every second question is about contexts.  If all stand in one block alone, longer ones do, too.
        if turns % 2 and answers.isEmpty():
            break
        new = (answers.repartition(2 * n_blocks, "block").groupBy("block")
               .agg(F.collect_list(F.struct(F.lit(turns).alias("turn"), "part", "answer").cast(_HEARD)).alias("new")).persist())
        cached.append(new)
        known = known.join(new, "block", "left").withColumn("heard", F.concat("heard", F.coalesce("new", F.array().cast(f"array<{_HEARD}>")))).drop("new")
        turns += 1
    return known


def score_texts(docs: DataFrame, learn: Column, text: str = "text", keep: list[str] | None = None, prior: float = 20.0,
                block_bytes: int = 8 << 20, frequent: int | None = None) -> DataFrame:
    """Each document as ``row`` (all its columns, or those to ``keep``) with
    ``n_tokens`` (words and the end sign), ``n_known`` (of them, seen in training),
    ``train_tokens``, ``base_score`` (an add-one word-frequency model's log10
    probability) and ``score`` (the suffix tree's).

    Null and empty texts are the end sign alone.  Repeated rows are scored each
    on their own.  Blocks hold about ``block_bytes`` of text.  ``frequent`` has no
    effect any more; it is accepted for older callers.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.col(text).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learned"))
    row_type = rows.schema["row"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, texts, learned = batch.columns
            for first, end, data, offsets in text_blocks(texts, block_bytes):
                codes, begin = _words(data, offsets)
                held = pa.ListArray.from_arrays(pa.array([0, end - first], pa.int32()), row.slice(first, end - first))
                state = _save(_coded(codes) | {"begin": begin, "learned": learned.slice(first, end - first).to_numpy(zero_copy_only=False)})
                yield pa.record_batch([held, pa.array([state], pa.binary())], ["rows", "state"])

    def near(state: dict[str, np.ndarray]) -> Generator:
        return _near(state["names"][state["words"]], state["begin"], state["learned"], prior)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep only texts with open places for longer contexts."""
        for batch in batches:
            for i, (state, heard) in enumerate(zip(batch.column("state"), batch.column("heard"))):
                state = _load(state.as_py())
                _, out = _replay(near(state), heard.as_py())
                lengths = np.diff(state["begin"])
                of, codes = np.repeat(np.arange(len(lengths)), lengths), state["names"][state["words"]]
                stays = (np.bincount(of[out["open_at"]], minlength=len(lengths)) > 0)[of]
                out["open_at"] = (np.cumsum(stays) - 1)[out["open_at"]]
                out |= _coded(codes[stays]) | {"of": of[stays], "learns": state["learned"][of[stays]], "length": np.array([_NEAREST + 1])}
                yield pa.record_batch([batch.column("block").slice(i, 1), batch.column("rows").slice(i, 1), pa.array([_save(out)], pa.binary())],
                                      ["block", "rows", "state"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (state, heard) in enumerate(zip(batch.column("state"), batch.column("heard"))):
                _, out = _replay(_far(_load(state.as_py()), prior), heard.as_py())
                n = len(out["score"])
                yield pa.record_batch([batch.column("rows").slice(i, 1).flatten(), *(pa.array(x) for x in (
                    out["n_tokens"], out["n_known"], np.repeat(out["n_all"], n), out["base"], out["score"]))],
                    ["row", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    blocks = rows.mapInArrow(cut, f"rows array<{row_type}>, state binary").withColumn("block", F.monotonically_increasing_id())
    n_blocks = (docs.agg(F.sum(F.octet_length(text))).head()[0] or 0) // block_bytes + 1
    cached: list[DataFrame] = []
    # Two questions for each length, and two about single words.
    known = _talk(blocks, near, n_blocks, cached, 2 + 2 * _NEAREST)
    open_ = known.mapInArrow(carry, f"block long, rows array<{row_type}>, state binary")
    known = _talk(open_, partial(_far, prior=prior), n_blocks, cached)
    scored = store(known.mapInArrow(
        finish, f"row {row_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "scored-texts")
    for df in cached:
        df.unpersist()
    return scored
