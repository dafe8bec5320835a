"""Removing passages that occur more than once, to the byte.

A byte goes when a string of ``width`` bytes that covers it also starts anywhere
else. Every such string is assigned to the smallest hash of the shorter strings
within it, so equal ones meet under one key wherever they stand. Neighbouring
strings with the same key form a fragment of the text. Keys that occur once are
dropped before any text is moved, and equal fragments are counted once. A fragment
that holds its short string twice can repeat itself within and is kept as well.

The different fragments under a key are put in the order of their suffixes, where
equal strings are neighbours. The order is built by linear grouping: groups of
suffixes with a common Lyndon prefix are processed from the highest down, with
pointers to the previous smaller suffix, then each group's order is read off.
Phrases of a few bytes serve as letters there; a suffix that starts within a phrase
takes its place from the phrase's rest and the order of what follows.
Keys with very many different fragments are spread by the strings' own hashes.

Defined results: a null text is an empty one; texts under ``width`` bytes stay."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.arrow import batched
from hostpulse.llm.staging import stage

#: Length of the hashed strings that choose a key, as a share of ``width``.
GRAM = 0.5
#: Starts in one fragment at most, and bytes of a text that are hashed at once.
LONGEST_RUN, CHUNK = 1000, 1 << 20
#: Different fragments of one key that a task sorts; larger groups are spread.
SORTED_AT_ONCE = 2000
#: Bytes of several keys' fragments that are sorted together.
SORTED_BYTES = 1 << 15
#: Bytes of a phrase at most: two 64-bit numbers.
PHRASE = 16
_BASE = np.uint64(0x100000001B3)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def suffix_array(text: Sequence[int]) -> list[int]:
    """Starts of all suffixes in their order, in linear time.

    A group is a range of the result; ``low[i]`` is where suffix i's group begins."""
    n = len(text)
    counts, begin, low, size = Counter(text), {}, [0] * n, {}
    total = 0
    for letter in sorted(counts):
        begin[letter], size[total] = total, counts[letter]
        total += counts[letter]
    members: dict[int, set[int]] = {start: set() for start in size}
    begins = {start + size[start]: start for start in size}  # by where a group ends
    for i, letter in enumerate(text):
        low[i] = begin[letter]
        members[low[i]].add(i)

    previous, end = [-1] * n, n
    while end:
        group = begins[end]
        if size[group] == 1:
            (i,) = members[group]
            j = i - 1
            while j >= 0 and low[j] >= group:
                j = previous[j]
            previous[i] = j
            if j >= 0 and size[low[j]] > 1:
                old = low[j]
                size[old] -= 1
                new = low[j] = old + size[old]
                begins[new + 1], begins[new] = new, old
                size[new], members[new] = 1, {j}
                members[old].discard(j)
            end = group
            continue
        for i in sorted(members[group]):
            j = i - 1
            while j >= 0 and low[j] >= group:
                j = previous[j]
            previous[i] = j
        pointed = Counter(previous[i] for i in members[group])
        pointed.pop(-1, None)
        for times in sorted(set(pointed.values()), reverse=True):
            moved: dict[int, list[int]] = {}
            for j, hits in pointed.items():
                if hits == times:
                    moved.setdefault(low[j], []).append(j)
            for old, suffixes in moved.items():
                if len(suffixes) == size[old]:
                    continue
                size[old] -= len(suffixes)
                new = old + size[old]
                begins[new + len(suffixes)], begins[new] = new, old
                size[new], members[new] = len(suffixes), set(suffixes)
                members[old].difference_update(suffixes)
                for j in suffixes:
                    low[j] = new
        end = group
    return _read_off(n, low, previous)


def _read_off(n: int, low: list[int], previous: list[int]) -> list[int]:
    """The order within the groups: a suffix follows the one after it in the text."""
    order, free, placed = [-1] * n, list(range(n)), [False] * n
    step = -1
    while step < n:
        j = (n if step < 0 else order[step]) - 1
        while j >= 0 and not placed[j]:
            order[free[low[j]]] = j
            placed[j] = True
            free[low[j]] += 1
            j = previous[j]
        step += 1
    return order


def _phrase_ends(data: np.ndarray) -> np.ndarray:
    """Places where phrases of ``PHRASE`` bytes at most end. Certain byte values end
    a phrase wherever they stand, so no phrase is the beginning of another one."""
    ending = np.zeros(256, bool)
    ending[data[-1]] = True
    while True:
        ends = np.flatnonzero(ending[data])
        lengths = np.diff(ends, prepend=-1)
        if lengths.max() <= PHRASE:
            return ends
        long = np.repeat(lengths > PHRASE, lengths)
        ending[np.bincount(data[long & ~ending[data]]).argmax()] = True


def suffix_order(text: bytes) -> np.ndarray:
    """``suffix_array`` of ``text`` with its last byte repeated, without the last place."""
    data = np.frombuffer(text + text[-1:], np.uint8)
    ends = _phrase_ends(data)
    phrase = np.searchsorted(ends, np.arange(len(data)))
    rest = ends[phrase] - np.arange(len(data)) + 1
    padded = np.append(data, np.zeros(PHRASE, np.uint8)).astype(np.uint64)
    parts = []
    for at in (0, 8):
        part = np.zeros(len(data), np.uint64)
        for i in range(at, at + 8):
            part = (part << np.uint64(8)) | np.where(i < rest, padded[i : i + len(data)], np.uint64(0))
        parts.append(part)
    high, low = parts
    begins = np.append(0, ends[:-1] + 1)
    by_phrase = np.lexsort((low[begins], high[begins]))
    sorted_begins = begins[by_phrase]
    new = (np.diff(high[sorted_begins]) != 0) | (np.diff(low[sorted_begins]) != 0)
    letters = np.zeros(len(ends), np.int64)
    letters[by_phrase] = np.append(0, np.cumsum(new))
    rank = np.full(len(ends) + 1, -1)
    rank[suffix_array(letters.tolist())] = np.arange(len(ends))
    order = np.lexsort((rank[phrase + 1], low, high))
    return order[order < len(text)]


def _repeated_starts(fragments: list[bytes], width: int) -> list[np.ndarray]:
    """For each of several different fragments, the starts of strings of ``width``
    bytes that also start elsewhere in them."""
    text = b"".join(fragments)
    lengths = np.array([len(f) for f in fragments])
    ends = np.cumsum(lengths)
    order = suffix_order(text)
    order = order[order + width <= np.repeat(ends, lengths)[order]]
    data = np.frombuffer(text, np.uint8)
    one, other = order[:-1], order[1:]
    likely = np.flatnonzero((data[one] == data[other]) & (data[one + width - 1] == data[other + width - 1]) & (data[one + width // 2] == data[other + width // 2]))
    repeated = np.zeros(len(text), bool)
    for a, b in zip(one[likely].tolist(), other[likely].tolist()):
        if text[a : a + width] == text[b : b + width]:
            repeated[a] = repeated[b] = True
    return [np.flatnonzero(repeated[end - n : end]) for n, end in zip(lengths, ends)]


def _keys(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of the string that starts at each place of ``data``, and the hashes
    of the short strings that keys are chosen from."""
    gram = int(width * GRAM)
    powers, inverse = (np.multiply.accumulate(np.append(np.uint64(1), np.full(len(data) - 1, x))) for x in (_BASE, _INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers)])
    low = (sums[gram:] - sums[:-gram]) * inverse[: len(data) - gram + 1]
    low = (low ^ (low >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    low ^= low >> np.uint64(29)
    short, left, span = low, width - gram + 1, 1
    while span * 2 <= left:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[: len(low) - (left - span)], low[left - span :]), short


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of several ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _runs(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every fragment of a text: its key, its start, its number of starts, and
    whether it holds the short string of its key more than once."""
    found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, bool))]
    for at in range(0, max(0, len(data) - width + 1), CHUNK):
        keys, short = _keys(np.frombuffer(data[at : at + CHUNK + width - 1], np.uint8), width)
        cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        lengths = np.diff(np.append(cuts, len(keys)))
        pieces = -(-lengths // LONGEST_RUN)
        skipped = _ranges(np.zeros(len(pieces), np.int64), pieces) * LONGEST_RUN
        starts, lengths = np.repeat(cuts, pieces) + skipped, np.minimum(np.repeat(lengths, pieces) - skipped, LONGEST_RUN)
        reach = lengths + len(short) - len(keys)
        same = short[_ranges(starts, reach)] == np.repeat(keys[starts], reach)
        found.append((keys[starts], at + starts, lengths, np.add.reduceat(same, np.cumsum(reach) - reach, dtype=np.int64) > 1))
    keys, starts, lengths, again = (np.concatenate(x) for x in zip(*found))
    return keys.view(np.int64), starts, lengths, again


def _fragments(texts: DataFrame, width: int) -> DataFrame:
    """``id``, ``key``, ``start`` and the text of all fragments whose key occurs
    more than once."""

    def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in batched(batches):
            runs = [_runs(t.encode(), width) for t in part]
            if runs:
                keys, starts, _, again = (np.concatenate(c) for c in zip(*runs))
                rows = np.repeat(ids.to_numpy(), [len(r[0]) for r in runs])
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(c, 1 + again)) for c in (rows, keys, starts)], ["id", "key", "start"])

    listed = stage(texts.mapInArrow(list_keys, "id long, key long, start long"), "fragment-keys")
    shared = stage(listed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared-keys")
    places = stage(listed.join(shared, "key").distinct().groupBy("id").agg(F.collect_list("start").alias("starts")), "shared-places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data = batch["text"][i].as_py().encode()
                runs = _runs(data, width)
                chosen = np.isin(runs[1], batch["starts"][i].values.to_numpy())
                keys, starts, lengths, again = (x[chosen] for x in runs)
                pieces = [data[a : a + n + width - 1] for a, n in zip(starts, lengths)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), batch["id"][i].as_py())), pa.array(keys), pa.array(starts), pa.array(pieces, pa.binary()), pa.array(again)], ["id", "key", "start", "fragment", "again"])

    return texts.join(places, "id").select("id", "text", "starts").mapInArrow(cut, "id long, key long, start long, fragment binary, again boolean")


def _covered(starts: np.ndarray, width: int) -> list[dict]:
    """Ranges of bytes that strings at ``starts`` cover."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.append(True, starts[1:] > starts[:-1] + width))
    last = np.append(new[1:], len(starts)) - 1
    return [{"a": int(a), "b": int(b) + width} for a, b in zip(starts[new], starts[last])]


def _repeats(fragments: DataFrame, width: int) -> DataFrame:
    """``key``, ``fragment_id`` and the repeated ``ranges`` of different fragments."""
    different = stage(fragments.groupBy("key", "fragment", "again").agg(F.count("*").alias("copies")), "different-fragments")
    groups = different.groupBy("key").agg(F.count("*").alias("n"), F.bool_or("again").alias("again"))
    groups = stage(groups.where("n > 1 or again"), "fragment-groups")
    schema = "key long, fragment_id long, ranges array<struct<a: int, b: int>>"
    types = pa.schema([("key", pa.int64()), ("fragment_id", pa.int64()), ("ranges", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))])
    whole = F.array(F.struct(F.lit(0).alias("a"), F.length("fragment").cast("int").alias("b")))
    copied = different.where("copies > 1").select("key", F.xxhash64("fragment").alias("fragment_id"), whole.alias("ranges"))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def done() -> pa.RecordBatch:
            found = _repeated_starts([f for _, _, f in held], width)
            rows = [{"key": k, "fragment_id": i, "ranges": _covered(s, width)} for (k, i, _), s in zip(held, found) if len(s)]
            return pa.RecordBatch.from_pylist(rows, types)

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("key", "fragment_id", "fragment"))):
                if size >= SORTED_BYTES and row[0] != held[-1][0]:
                    yield done()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield done()

    few = different.join(groups.where(F.col("n") <= SORTED_AT_ONCE).select("key"), "key")
    few = few.select("key", F.xxhash64("fragment").alias("fragment_id"), "fragment").repartition("key").sortWithinPartitions("key")
    many = different.join(groups.where(F.col("n") > SORTED_AT_ONCE).select("key"), "key")
    return copied.unionAll(few.mapInArrow(order, schema)).unionAll(_spread(many, width))


def _spread(different: DataFrame, width: int) -> DataFrame:
    """``_repeats`` of keys with very many fragments: each string by itself."""
    starts = F.sequence(F.lit(0), F.length("fragment").cast("int") - width)
    each = different.select("key", F.xxhash64("fragment").alias("fragment_id"), "fragment", F.explode(starts).alias("a"))
    string = F.substring("fragment", F.col("a") + 1, F.lit(width))
    each = each.select("key", "fragment_id", "a", F.xxhash64(string).alias("one"), F.xxhash64(F.lit(1), string).alias("two"))
    repeated = each.groupBy("one", "two").agg(F.count("*").alias("n")).where("n > 1").select("one", "two")
    ranges = F.collect_list(F.struct("a", (F.col("a") + width).alias("b")))
    return each.join(repeated, ["one", "two"]).groupBy("key", "fragment_id").agg(ranges.alias("ranges"))


def remove_repeats(documents: DataFrame, width: int = 200) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes)
    and ``kept``, the remaining bytes, of every document."""
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64("doc_id", text).alias("id"))
    fragments = stage(_fragments(texts.select("id", "text"), width), "fragments")
    repeats = stage(_repeats(fragments, width), "repeats")
    places = fragments.select("id", "key", "start", F.xxhash64("fragment").alias("fragment_id")).distinct()
    spans = places.join(repeats, ["key", "fragment_id"]).select("id", "start", F.explode("ranges").alias("range"))
    spans = spans.select("id", (F.col("start") + F.col("range.a")).alias("a"), (F.col("start") + F.col("range.b")).alias("b"))
    spans = stage(spans.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("a", "b"))).alias("spans")), "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans"))):
                data, kept, end, n = text.encode(), [], 0, 0
                for span in found or []:
                    if span["a"] > end or not n:
                        kept.append(data[end : span["a"]])
                        n += 1
                    end = max(end, span["b"])
                kept = b"".join([*kept, data[end:]])
                rows.append((doc_id, len(data), len(data) - len(kept), n, kept))
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 5, types)], names)

    joined = texts.join(spans, "id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
