"""Groups of near copies by an exact Jaccard join on word n-grams.

The hash universe is cut into segments, as many as the documents' size band
allows differences. Two sets that differ in few elements then agree on some
segment, or agree on it up to one deletion. Segments are indexed by hash; sets
that meet there are compared exactly. Groups are never expanded into all pairs:
members are first compared with one of them, then with the one that shares most
of its segments, and only documents that are then still in different groups are
compared with each other. Documents leave the most crowded segments where they can
spare them. Where a common passage still brings many unrelated documents together,
only those meet that also share one of their rarest shingles.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.llm.frames import append_columns, broadcast_up_to, most_frequent, text_function, text_slices, written
from reelscope.llm.hashing import SpanHasher, ascii_lower, mix, utf8, words
from reelscope.sources.tables import read_table

#: Each size band ends at this multiple of its start.
BAND_RATIO = 1.3
#: How much a segment that may be short costs, against one index entry, for chance matches.
SHORT_SEGMENT_COST = 30
SKETCH_WORDS = 8
SKETCH = [f"b{i}" for i in range(SKETCH_WORDS)]
#: Signatures with more members than this compare only those that share a rare shingle.
CROWD = 64
#: Ids (8 bytes each) that are broadcast to find their texts.
BROADCAST_IDS = 2_000_000
#: Shingles (8 bytes each) that tasks know as common.
COMMON_SHINGLES = 1_000_000
#: Shingles (8 bytes each) that a task counts at once.
COUNTED_SHINGLES = 1_000_000


@dataclass(frozen=True)
class Similarity:
    """Sets of ``shingle`` words in a row are near copies from ``percent`` Jaccard similarity on."""

    shingle: int = 5
    percent: int = 80

    def most_difference(self, both_sizes: int) -> int:
        return (100 - self.percent) * both_sizes // (100 + self.percent)

    def possible(self, difference: Column, both_sizes: Column) -> Column:
        return difference * (100 + self.percent) <= both_sizes * (100 - self.percent)


@lru_cache(None)
def _band_starts(limit: int) -> list[int]:
    starts = [1]
    while starts[-1] <= limit:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_RATIO)))
    return starts


def _spare_segments(needed: int, size: float, deletion: bool) -> int | None:
    """The fewest segments to add so that hardly any set of ``size`` has more short ones than were added.

    A segment is short if it is empty, or would be after one deletion where that is allowed.
    """
    for spare in range(1, needed + 1):
        mean = size / (needed + spare)
        short = (needed + spare) * math.exp(-mean) * (1 + mean * deletion)
        if spare >= short + 3 * math.sqrt(short):
            return spare
    return None


@lru_cache(None)
def allocate(similarity: Similarity, band: int) -> tuple[int, bool, int]:
    """Segments of a band, whether they allow one deletion, and how many of them are spare.

    Sets of the band differ in at most ``h`` elements, so their segments need
    ``h + 1`` points: an equal segment gives one, a segment equal up to one
    deletion two. The cheaper way by index entries and chance matches wins.
    Similar sets match in one segment more than are spare.
    """
    starts = _band_starts(1 << 40)
    smallest, largest = starts[band] * similarity.percent / 100, starts[band + 1] - 1
    points = similarity.most_difference(2 * largest) + 1
    deletions = (points + 1) // 2
    spare = 0 if points == 1 else _spare_segments(points, smallest, False) or points
    exact = points + spare
    exact_cost = exact * (1 + SHORT_SEGMENT_COST * math.exp(-smallest / exact))
    deletion_cost = (largest + deletions) * (1 + SHORT_SEGMENT_COST * math.exp(-smallest / deletions))
    if exact_cost <= deletion_cost or points == 1:
        return exact, False, spare
    spare = _spare_segments(deletions, smallest, True) or 0
    return deletions + spare, True, spare


@lru_cache(None)
def _cuts(segments: int) -> np.ndarray:
    return np.array([(i << 64) // segments for i in range(1, segments)], np.uint64)


def _segmented(elements: np.ndarray, similarity: Similarity):
    """For each band in which a sorted set may meet similar ones: the band and the bounds of the set's segments."""
    size, starts = len(elements), _band_starts(1 << 40)
    own = int(np.searchsorted(starts, size, side="right")) - 1
    for band in (own, own + 1):
        if band == own or 100 * size >= similarity.percent * starts[band]:
            cuts = _cuts(allocate(similarity, band)[0])
            yield band, np.concatenate([[0], np.searchsorted(elements, cuts), [size]])


def spare_signatures(elements: np.ndarray, similarity: Similarity) -> int:
    """How many signatures a set can do without: it shares more than that with every similar set."""
    least = []
    for band, bounds in _segmented(elements, similarity):
        _, deletion, spare = allocate(similarity, band)
        least.append(spare - int((np.diff(bounds) <= deletion).sum()))
    return max(min(least), 0)


def signatures(elements: np.ndarray, similarity: Similarity) -> np.ndarray:
    """Index entries of a sorted set: two near copies share at least one of them.

    Nothing is filed under an empty segment, or one that a deletion empties,
    unless more segments than are spare are so short: many sets without
    anything in common would meet there.
    """
    out = []
    codes = mix(elements + np.uint64(0x5851F42D4C957F2D))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
    for band, bounds in _segmented(elements, similarity):
        segments, deletion, spare = allocate(similarity, band)
        lengths = np.diff(bounds)
        drop_short = int((lengths <= deletion).sum()) <= spare
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
        whole = sums[bounds[1:]] - sums[bounds[:-1]]
        if deletion:
            segment = np.repeat(np.arange(segments), lengths)
            rest = mix(whole[segment] - codes + salt[segment])
            out.append(rest[lengths[segment] > 1] if drop_short else rest)
        out.append(mix(whole + salt)[lengths > 0] if drop_short else mix(whole + salt))
    return np.unique(np.concatenate(out))


def shingle_sets(texts: pa.Array, similarity: Similarity) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; shorter texts are one shingle."""
    data, ends = utf8(texts)
    data = ascii_lower(data)
    starts, stops, rows = words(data, ends)
    hashes, n = SpanHasher(data)(starts, stops), similarity.shingle
    runs = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for i in range(n):
        runs = mix(runs + hashes[i : i + len(runs)])
    out = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(runs[a : b - n + 1]))
        elif b > a:
            whole = hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest()
            out.append(np.frombuffer(whole, np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _class_of(elements: np.ndarray) -> int:
    """Documents of equal sets are one class, known by a 64-bit digest."""
    return int.from_bytes(hashlib.blake2b(elements.tobytes(), digest_size=8).digest(), "little", signed=True)


def _described(similarity: Similarity):
    """Per text: size, class, spare signatures and a sketch whose differing bits bound the difference from below."""

    def run(texts: pa.Array) -> list:
        sets = shingle_sets(texts, similarity)
        sketches = []
        for elements in sets:
            odd = np.bincount((elements & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
            sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
        spare = [spare_signatures(s, similarity) if len(s) else 0 for s in sets]
        return [*(pa.array(x, pa.int64()) for x in ([len(s) for s in sets], [_class_of(s) for s in sets], spare)), *np.array(sketches).T.copy()]

    return run


def _entries(similarity: Similarity):
    """The index entries of the texts: signature and class; those of a class once per task.

    Signatures are cut to 48 bits, which is shorter to shuffle. Chance matches
    do no harm, as sets that meet are compared.
    """
    seen: set[int] = set()

    def run(batches):
        for whole in batches:
            for batch in text_slices(whole, "text"):
                found, names = [np.zeros(0, np.uint64)], []
                for elements in shingle_sets(batch.column("text").fill_null(""), similarity):
                    name = _class_of(elements)
                    if len(elements) and name not in seen:
                        seen.add(name)
                        found.append(signatures(elements, similarity) >> np.uint64(16))
                        names.append(name)
                repeated = np.repeat(np.array(names, np.int64), [len(f) for f in found[1:]])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(repeated)], names=["signature", "class"])

    return run


def _meetings(batches):
    """From entries sorted by signature and class: every later class with the first of its signature."""
    last, first, member = None, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        signature, name = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        new = np.concatenate([[last is None or signature[0] != last], signature[1:] != signature[:-1]])
        again = np.concatenate([[name[0] == member], name[1:] == name[:-1]]) & ~new
        run = np.cumsum(new)
        firsts = np.concatenate([[0 if first is None else first], name[new]])[run]
        last, first, member = signature[-1], firsts[-1], name[-1]
        keep = ~new & ~again
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (signature, firsts, name)], names=["signature", "x", "y"])


def _are_similar(a: np.ndarray, b: np.ndarray, similarity: Similarity) -> bool:
    """Compare two sets element by element."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= similarity.percent * (len(both) - shared)


def parities(elements: np.ndarray) -> np.ndarray:
    """The set's size, then a bit for each of about four hash buckets per element: whether it holds an odd number."""
    buckets = 1 << max(6, (4 * len(elements)).bit_length())
    odd = np.bincount((elements & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.concatenate([np.array([len(elements)], np.uint64), np.packbits(odd.astype(np.uint8)).view(np.uint64)])


def may_be_similar(a: np.ndarray, b: np.ndarray, similarity: Similarity) -> bool:
    """Whether two ``parities`` leave room for a link: sets differ in at least as many elements as bits."""
    size, a, b = int(a[0] + b[0]), a[1:], b[1:]
    while len(a) != len(b):
        a, b = (a, b) if len(a) > len(b) else (b, a)
        a = a[: len(a) // 2] ^ a[len(a) // 2 :]
    return int(np.unpackbits((a ^ b).view(np.uint8)).sum()) <= similarity.most_difference(size)


def _kept_pairs(pairs: DataFrame, sets: DataFrame, test, similarity: Similarity) -> DataFrame:
    """The ``pairs`` whose binary ``elements`` in ``sets`` pass a test."""

    def run(batches):
        for batch in batches:
            values = ([np.frombuffer(v.as_buffer(), np.uint64) for v in batch.column(c)] for c in ("x_set", "y_set"))
            yield batch.select(["x", "y"]).filter(pa.array([test(a, b, similarity) for a, b in zip(*values)], pa.bool_()))

    x, y = (sets.select(F.col("class").alias(k), F.col("elements").alias(f"{k}_set")) for k in "xy")
    return pairs.join(x, "x").join(y, "y").select("x", "y", "x_set", "y_set").mapInArrow(run, "x long, y long")


def _as_parities(batches):
    for batch in batches:
        values = [parities(np.frombuffer(v.as_buffer(), np.uint64)).tobytes() for v in batch.column("elements")]
        yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(values, pa.binary())], names=["class", "elements"])


def _classes_in(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("x").alias("class")).union(pairs.select("y")).distinct()


def _sets(docs: DataFrame, classes: DataFrame, similarity: Similarity) -> DataFrame:
    """The shingle hashes (``elements``) of each of the ``classes`` (``class``, ``doc_id``), read from its document again."""

    def as_sets(texts: pa.Array) -> list:
        sets = shingle_sets(texts, similarity)
        return [pa.array([_class_of(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]

    classes = written(classes.select("class", "doc_id").distinct(), "wanted")
    chosen = docs.join(broadcast_up_to(classes.select("doc_id").distinct(), BROADCAST_IDS), "doc_id", "left_semi")
    named = append_columns(chosen, "class long, elements binary", as_sets).select("class", "elements")
    sets = written(named.join(broadcast_up_to(classes.select("class"), BROADCAST_IDS), "class", "left_semi"), "sets")
    # Only repeated rows of one document give a class twice.
    return sets if sets.count() == classes.count() else written(sets.dropDuplicates(["class"]), "sets")


def _similar_pairs(pairs: DataFrame, known: DataFrame, docs: DataFrame, similarity: Similarity) -> DataFrame:
    """The ``pairs`` of classes (``x``, ``y``) whose sets are similar enough.

    Parities, a sixteenth as long as the sets, leave few pairs for which whole sets must move.
    """
    pairs = written(pairs, "pairs")
    sets = _sets(docs, known.join(_classes_in(pairs), "class", "left_semi"), similarity)
    # Stored, as both sides of the pairs read them, in tasks that then need one Python worker, not two.
    short = written(sets.select("class", "elements").mapInArrow(_as_parities, "class long, elements binary"), "parities")
    close = written(_kept_pairs(pairs, short, may_be_similar, similarity), "close-pairs")
    needed = sets.join(broadcast_up_to(_classes_in(close), BROADCAST_IDS), "class", "left_semi")
    return _kept_pairs(close, needed, _are_similar, similarity)


def _maybe_similar(a: str, b: str, similarity: Similarity) -> Column:
    """Whether sizes and sketches leave room for a link."""
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    differing = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SKETCH), F.lit(0))
    return similarity.possible(F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")), sizes) & similarity.possible(differing, sizes)


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``members`` of signatures that hold several groups, with their ``root``.

    ``main`` is the group with most of a signature's ``members``: two of it
    need no comparison, so one side of every pair is outside it.
    """
    rooted = members.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    groups = rooted.groupBy("signature", "root").agg(F.count("*").alias("size"))
    main = F.max_by("root", F.struct("size", "root")).alias("main")
    several = groups.groupBy("signature").agg(main, F.sum("size").alias("members"), F.count("*").alias("groups")).where("groups > 1")
    return written(rooted.join(several.drop("groups"), "signature"), "apart")


def _pairs_with_centre(apart: DataFrame, similarity: Similarity) -> DataFrame:
    """Pairs of each signature's members with the one that shares most entries with others.

    Among edited copies of a text that is the least edited one, to which the
    others are most similar.
    """
    centre = F.min_by(F.struct("class", "root", "n", *SKETCH), F.struct(-F.col("shared") / F.col("n"), "class"))
    a = apart.groupBy("signature").agg(centre.alias("of")).select("signature", "of.*").alias("a")
    meet = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.root") != F.col("b.root"))
    return a.join(apart.alias("b"), meet & _maybe_similar("a", "b", similarity)).select(F.col("a.class").alias("x"), F.col("b.class").alias("y")).distinct()


def _pairs_apart(apart: DataFrame, similarity: Similarity) -> DataFrame:
    """All pairs of a signature's members that are in different groups and may be similar."""
    a, b = apart.where("root != main").alias("a"), apart.alias("b")
    meet = (F.col("a.signature") == F.col("b.signature")) & ((F.col("b.root") == F.col("b.main")) | (F.col("a.root") < F.col("b.root")))
    return a.join(b, meet & _maybe_similar("a", "b", similarity)).select(F.col("a.class").alias("x"), F.col("b.class").alias("y")).distinct()


def _least_crowded(crowds: DataFrame) -> DataFrame:
    """The members of crowded signatures without each one's ``spare`` most crowded, and with the ``members`` then left.

    Two similar sets share more signatures than either can spare. Both keep
    the least crowded one they share, as all order signatures alike.
    """
    order = Window.partitionBy("class").orderBy(F.desc("members"), "signature")
    kept = crowds.withColumn("place", F.row_number().over(order)).where("place > spare").drop("place", "members")
    return written(kept.join(kept.groupBy("signature").agg(F.count("*").alias("members")), "signature"), "crowds")


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` stand in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _prefix_length(size: int, similarity: Similarity) -> int:
    """Of two similar sets, in any order common to both, so many first elements hold a shared one."""
    return size - -(-size * similarity.percent // 100) + 1


def next_elements(similarity: Similarity, rounds: list[np.ndarray]):
    """A choice of the elements of each set to count next.

    A set is filed under its first uncommon elements. While too few of those
    counted so far are uncommon, as many again are counted. ``rounds`` holds
    what was known as common before each round, this one last.
    """

    def choose(values: np.ndarray) -> np.ndarray:
        start = end = 0
        for common in rounds:
            missing = _prefix_length(len(values), similarity) - int((~_among(values[:end], common)).sum())
            start, end = end, end + max(missing, end) * (missing > 0)
        return values[start:end]

    return choose


def element_uses(batches, choose=lambda values: values):
    """How many of a task's sets hold each of their chosen elements, so that near copies send what they share once, not once each."""

    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, uses = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(uses)], names=["element", "uses"])

    held, size = [], 0
    for batch in batches:
        for elements in batch.column("elements"):
            held.append(choose(np.frombuffer(elements.as_buffer(), np.uint64)))
            size += len(held[-1])
            if size >= COUNTED_SHINGLES:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def common_elements(sets: DataFrame, similarity: Similarity) -> np.ndarray:
    """Elements that more than ``CROWD`` of the ``sets`` would be filed under, sorted.

    Sets are filed under their first elements, so only these are counted. Where
    some prove common, later ones take their place and are counted in turn.
    """
    rounds, uses = [np.zeros(0, np.uint64)], None
    while True:
        shared = sets.sparkSession.sparkContext.broadcast((similarity, rounds))
        new = sets.select("elements").mapInArrow(lambda batches, shared=shared: element_uses(batches, next_elements(*shared.value)), "element long, uses long")
        uses = written((new if uses is None else uses.union(new)).groupBy("element").agg(F.sum("uses").alias("uses")), "uses")
        crowded = most_frequent(uses.where(F.col("uses") > CROWD), "uses", COMMON_SHINGLES)
        common = np.union1d(rounds[-1], crowded.select("element").toArrow().column(0).to_numpy().view(np.uint64))
        if len(common) == len(rounds[-1]) or len(common) >= COMMON_SHINGLES:
            return common
        rounds.append(common)


def rare_entries(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Entries (``signature``, ``class``) of each set under its rarest elements; similar sets share one.

    Sets that share ``percent`` of their elements also share one of the first
    ``size - ceil(percent * size) + 1``, counted in any one order common to
    all. Here elements that crowds of sets contain come last, so a common
    passage brings only those together that consist of little else. Tasks know
    about ``COMMON_SHINGLES`` of them at most; fewer mean more comparisons,
    not fewer links.
    """
    common = sets.sparkSession.sparkContext.broadcast(common_elements(sets, similarity))

    def run(batches):
        for batch in batches:
            names, chosen = batch.column("class").to_numpy(), []
            for elements in batch.column("elements"):
                values = np.frombuffer(elements.as_buffer(), np.uint64)
                last = _among(values, common.value)
                chosen.append(np.concatenate([values[~last], values[last]])[: _prefix_length(len(values), similarity)])
            if chosen:
                repeated = np.repeat(names, [len(c) for c in chosen])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(chosen).view(np.int64)), pa.array(repeated)], names=["signature", "class"])

    return sets.select("class", "elements").mapInArrow(run, "signature long, class long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``x``, ``y``): every node with the least node it reaches.

    Each round links a node's larger neighbours, then its smaller ones, to its
    least neighbour. Rounds are stored tables; they end when nothing changes.
    """
    links = written(links.select("x", "y").where("x != y"), "links")
    while True:
        both = links.union(links.select("y", "x"))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("least"))
        larger = both.where("y > x").join(least, "x").select(F.col("y").alias("x"), F.col("least").alias("y")).distinct()
        smaller = larger.groupBy("x").agg(F.min("y").alias("least"))
        joined = larger.join(smaller, "x")
        down = joined.where("y != least").select(F.col("y").alias("x"), F.col("least").alias("y"))
        new = written(down.union(smaller.select("x", F.col("least").alias("y"))).distinct(), "links")
        if new.agg(F.count("*"), F.sum(F.hash("x", "y"))).first() == links.agg(F.count("*"), F.sum(F.hash("x", "y"))).first():
            return new.select(F.col("x").alias("class"), F.col("y").alias("root"))
        links = new


def near_copies(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) with the group it is linked into.

    Words are split at ASCII white space after lower-casing A to Z. Returns
    ``doc_id``, ``n_shingles``, ``class`` (equal for equal sets) and
    ``component_id``, the smallest ``doc_id`` reachable by links. A NULL or
    blank text has no shingles and is linked with nothing.
    """
    docs = docs.select("doc_id", "text")
    sketch = ", ".join(f"{c} long" for c in SKETCH)
    described = written(append_columns(docs, f"n long, class long, spare long, {sketch}", _described(similarity)).drop("text"), "shingles")
    entries = docs.select("text").mapInArrow(_entries(similarity), "signature long, class long")
    met = written(entries.repartition("signature").sortWithinPartitions("signature", "class").mapInArrow(_meetings, "signature long, x long, y long"), "meetings")

    classes = described.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n", "spare", *SKETCH)])
    members = written(met.select("signature", F.col("x").alias("class")).union(met.select("signature", "y")).distinct(), "members")
    known = written(classes.join(members.groupBy("class").agg(F.count("*").alias("shared")), "class"), "classes")

    stars = met.select("x", "y").distinct()
    stars = stars.join(known.alias("a"), F.col("x") == F.col("a.class")).join(known.alias("b"), F.col("y") == F.col("b.class"))
    links = written(_similar_pairs(stars.where(_maybe_similar("a", "b", similarity)).select("x", "y"), known, docs, similarity), "links")
    roots = components(links)

    members = members.join(known, "class")
    pairs = _pairs_with_centre(_apart(members, roots), similarity)
    links = written(links.union(_similar_pairs(pairs, known, docs, similarity)), "links")
    roots = components(links)

    apart = _apart(members, roots)
    crowds = _least_crowded(apart.where(F.col("members") > CROWD))
    crowded = crowds.where(F.col("members") > CROWD).select("class").distinct()
    rare = rare_entries(_sets(docs, known.join(crowded, "class", "left_semi"), similarity), similarity)
    rare = _apart(rare.join(known, "class"), roots)
    few = apart.unionByName(crowds).where(F.col("members") <= CROWD)
    pairs = _pairs_apart(few, similarity).union(_pairs_apart(rare, similarity)).distinct()
    links = written(links.union(_similar_pairs(pairs, known, docs, similarity)), "links")
    roots = components(links)

    grouped = known.select("class", "doc_id").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = grouped.join(least, "root").select("class", "component_id")
    named = classes.select("class", "doc_id").join(linked, "class", "left").select("class", F.coalesce("component_id", "doc_id").alias("component_id"))
    found = described.select("doc_id", "n", "class").join(named, "class", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), "class", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """One row of each group of near copies, that of the smallest ``doc_id``, and all other rows of ``docs``."""
    found = written(near_copies(docs, similarity), "groups").where("n_shingles > 0")
    groups = found.groupBy("component_id").agg(F.count("*").alias("members")).where("members > 1")
    shared = written(found.select("class", "component_id").distinct().join(groups, "component_id").select("class", "component_id"), "copies")
    shared = broadcast_up_to(shared, BROADCAST_IDS)
    name = text_function("long", lambda texts: pa.array([_class_of(s) for s in shingle_sets(texts, similarity)], pa.int64()))
    named = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc_id"), name("text").alias("class"))
    single = named.join(shared, "class", "left_anti").select("row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("row"))
    chosen = named.join(shared, "class").groupBy("component_id").agg(F.min_by("row", order).alias("row")).select("row")
    return single.union(chosen).select("row.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of four-word shingles are at least 85 percent alike."""
    found = near_copies(read_table(spark, data_dir, "documents"), Similarity(4, 85))
    return found.select("doc_id", "n_shingles", "component_id")
