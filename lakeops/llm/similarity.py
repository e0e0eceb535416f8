"""Link documents whose word shingles are similar, by parity sketches: their components, or all pairs.

A document is the set of its five-word shingles, and two documents link when their Jaccard similarity is at
least 0.8. Each shingle is XORed into one 64-bit word of a sketch, so every bit is a parity and two sketches
differ in no more words than the sets differ in shingles. Similar documents must therefore agree in some of the
rarest words of their sketches (the pigeonhole principle). Documents of like size share a sketch length.

Before two sets are compared, so are their parity bit sketches, in which every shingle flips one bit: these cannot
differ in more bits than the sets differ in shingles, which rules out almost all pairs that only share a passage.

Equal sets count as one class throughout. For components not every pair is needed: each class is first compared with one
other class for each of a few of its sketch words, which joins the near copies of a large group. Only classes that share
a word and are still in different components are then compared with each other, block by block, so no link between
components is lost.
``similar_pairs`` compares all classes that share a word and returns each pair, which grows with the square of a group's
size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.llm.components import connected_components
from lakeops.llm.words import mix, window_hashes, word_bounds, word_hashes
from lakeops.session import checkpoint_root
from lakeops.tables import read_table

SHINGLE = 5
RANGE_WORDS = 4_000_000
FIRST_WORDS = 8
BLOCK_SHINGLES = 200_000
_BLOCK_WORDS = 2_000_000
_TABLE_BITS = np.uint64(63)
_SKETCHES = pa.list_(pa.struct([("band", pa.int32()), ("size", pa.int64()), ("bits", pa.binary())]))


def shingles(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, one without words has none."""
    data = np.frombuffer(text.lower(), np.uint8)  # bytes: only A-Z change
    words = word_hashes(data, *word_bounds(data))
    return np.unique(window_hashes(words, min(SHINGLE, max(len(words), 1))))


def set_key(found: np.ndarray) -> int:
    """A 64-bit key of the whole set."""
    return int(mix(np.array([mix(found + np.uint64(1)).sum() + np.uint64(len(found))], np.uint64)).view(np.int64)[0])


def most_differences(size: np.ndarray | int) -> np.ndarray | int:
    """Shingles in which a set of this size and a similar one can differ: a ninth of both, the other up to 5/4."""
    return size // 4


def sketch(found: np.ndarray) -> list[np.ndarray]:
    """The words of the set's sketches as keys; the low bits name the size band."""
    out = []
    for t in _bands(len(found)):
        slots = (mix(found ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(max(64, 5 * 2 ** t // 8)))
        order = np.argsort(slots, kind="stable")
        slots, values = slots[order], mix(found[order] + np.uint64(7))
        starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]])
        parity = np.bitwise_xor.reduceat(values, starts)
        out.append(mix(parity + slots[starts] * np.uint64(0x9E3779B97F4A7C15)) & ~_TABLE_BITS | np.uint64(t))
    return out


def _bands(size: int) -> tuple[int, ...]:
    """Band t holds sizes from 2**t to 2**(t+1), and the smallest quarter above it, which may link downwards."""
    band = size.bit_length() - 1
    return (band, band - 1) if band and 4 * size <= 5 * 2 ** band else (band,)


def _bit_sketches(sets: list[np.ndarray], band: int) -> np.ndarray:
    """Per set, the parity of its shingles at every bit, one to two bits for each shingle of the band's sets."""
    bits = max(64, 2 ** (int(band) + 1))
    if not sets:
        return np.zeros((0, bits // 64), np.uint64)
    places = (mix(np.concatenate(sets) ^ np.uint64(0xD6E8FEB86659FD93)) % np.uint64(bits)).astype(np.int64)
    places += np.repeat(np.arange(len(sets)) * bits, [len(s) for s in sets])
    flips = np.bincount(places, minlength=len(sets) * bits) & 1
    return np.packbits(flips.astype(np.uint8).reshape(len(sets), bits), axis=1).view(np.uint64)


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch["text"])


def _keyed(documents: DataFrame) -> DataFrame:
    """Per row: the whole row as ``document``, doc_id, text, and ``place``, which only rows repeated whole share.

    Places are ordered by doc_id, NULLs last, and then by a hash of all columns.
    """
    others = F.to_json(F.struct(*(c for c in documents.columns if c != "text")))
    return documents.select(F.struct("*").alias("document"), "doc_id", "text", _place(
        F.xxhash64("text", F.isnull("text"), others)).alias("place"))


def _place(row: Column) -> Column:
    return F.struct(F.isnull("doc_id").alias("missing"), "doc_id", row.alias("row"))


def _described(keyed: DataFrame) -> DataFrame:
    """Per row: doc_id, place, the key of its set, the set's size and the number of words in its sketches."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                found = shingles(text)
                counts = [len(keys) for keys in sketch(found)] if len(found) else []
                rows.append((set_key(found), len(found), *(counts + [0, 0])[:2]))
            columns = list(zip(*rows)) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "row", "class", "size", "words", "words_below"])

    return keyed.select("doc_id", "place.row", "text").mapInArrow(
        describe, "doc_id long, row long, class long, size long, words long, words_below long").withColumn(
        "place", _place(F.col("row")))


def _shared_words(documents: DataFrame) -> DataFrame:
    """For each class, its sketch words that other classes have too, and how many classes have them."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + int(size / 12 / RANGE_WORDS)

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        total = 0

        def block() -> pa.RecordBatch:
            owner = np.repeat(np.fromiter(held, np.int64, len(held)), [len(k) for k in held.values()])
            keys = np.concatenate(list(held.values()))
            part = ((keys >> np.uint64(6)) % np.uint64(ranges)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            part, owner, keys = part[order], owner[order], keys[order]
            cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            rows = [[], [], []]
            for a, b in zip(cuts, np.r_[cuts[1:], len(part)]):
                firsts = a + np.flatnonzero(np.r_[True, owner[a + 1:b] != owner[a:b - 1]])  # an owner's words stand together
                for row, values in zip(rows, (owner[firsts], np.diff(np.r_[firsts, b]).astype(np.uint32), keys[a:b])):
                    row.append(values.tobytes())
            return pa.RecordBatch.from_arrays([pa.array(part[cuts]), *(pa.array(r, pa.binary()) for r in rows)],
                                              ["part", "owners", "words", "keys"])

        for batch in batches:
            for text in _texts(batch):
                found = shingles(text)
                if len(found) and (key := set_key(found)) not in held:
                    held[key] = np.concatenate(sketch(found))
                    total += len(held[key])
                if total >= _BLOCK_WORDS:
                    yield block()
                    held, total = {}, 0
        if held:
            yield block()

    def count(table: pa.Table) -> pa.Table:
        owner = np.repeat(np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64),
                          np.frombuffer(b"".join(table["words"].to_pylist()), np.uint32))
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        order = np.lexsort((owner, keys))
        owner, keys = owner[order], keys[order]
        once = np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])]
        owner, keys = owner[once], keys[once]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        counts = np.repeat(sizes, sizes)
        owner, keys, counts = owner[counts > 1], keys[counts > 1], counts[counts > 1]
        order = np.argsort(owner, kind="stable")
        owner, keys, counts = owner[order], keys[order], counts[order]
        cuts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, int)
        pieces = list(zip(cuts, np.r_[cuts[1:], len(owner)]))
        return pa.table({"class": pa.array(owner[cuts]),
                         "keys": pa.array([keys[a:b].tobytes() for a, b in pieces], pa.binary()),
                         "counts": pa.array([counts[a:b].astype(np.int64).tobytes() for a, b in pieces], pa.binary())})

    return documents.select("text").mapInArrow(
        hash_all, "part int, owners binary, words binary, keys binary").groupBy("part").applyInArrow(
        count, "class long, keys binary, counts binary")


def _posted(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """The rarest sketch words of each class that can have a similar one: word, class, and its words of its own."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], []]
            for row in batch.to_pylist():
                keys = np.frombuffer(b"".join(row["keys"]), np.uint64)
                counts = np.frombuffer(b"".join(row["counts"]), np.int64)
                band = row["size"].bit_length() - 1
                for t, words in ((band, row["words"]), (band - 1, row["words_below"])):
                    here = (keys & _TABLE_BITS) == t
                    own = words - int(here.sum())
                    room = int(most_differences(row["size"])) + 1 - own
                    if words and room > 0:
                        rarest = np.lexsort((keys[here], counts[here]))[:room]
                        out[0].append(keys[here][rarest].view(np.int64))
                        out[1].append(np.full(len(rarest), row["class"]))
                        out[2].append(np.full(len(rarest), own))
                        out[3].append(np.full(len(rarest), row["size"]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c) if c else [], pa.int64()) for c in out],
                                             ["word", "class", "own", "size"])

    lists = shared.groupBy("class").agg(F.collect_list("keys").alias("keys"), F.collect_list("counts").alias("counts"))
    return lists.join(classes.select("class", "size", "words", "words_below"), "class").mapInArrow(
        choose, "word long, class long, own long, size long")


def _joined(pairs: DataFrame, values: DataFrame, names: list[str], on: list[str]) -> DataFrame:
    """The pairs with the named values of either class."""
    for side in "ab":
        pairs = pairs.join(values.select(F.col("class").alias(side), *on, *(F.col(n).alias(f"{n}_{side}") for n in names)), [side, *on])
    return pairs


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs a, b whose sets are similar. Pairs name a size band that both classes are in."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differing = [int(np.bitwise_count(np.frombuffer(one.as_buffer(), np.uint8) ^ np.frombuffer(other.as_buffer(), np.uint8)).sum())
                         for one, other in zip(batch["bits_a"], batch["bits_b"])]
            sizes = np.array(batch["size_a"]) + np.array(batch["size_b"])
            yield batch.select(["a", "b"]).filter(pa.array(9 * np.array(differing, np.int64) <= sizes, pa.bool_()))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["found_a"], batch["found_b"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                common = len(x) + len(y) - len(np.union1d(x, y))
                linked.append(100 * common >= 80 * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    sketches = sets.select("class", F.explode("sketches").alias("sketch")).select("class", "sketch.*")
    close = _joined(pairs, sketches, ["bits", "size"], ["band"]).select(
        "a", "b", "bits_a", "bits_b", "size_a", "size_b").mapInArrow(near, "a long, b long").distinct()
    return _joined(close, sets, ["found"], []).select("a", "b", "found_a", "found_b").mapInArrow(verify, "a long, b long")


def _families(shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is left to compare: the classes that ask (class, label, size, family), and the members of all families.

    ``shared`` has a row for each sketch word of a class: word, class, size, its component's ``label``, and ``most``, the
    label with most classes in the word. A component belongs to the family of the label that is ``most`` in most of its
    words, so a large group of near copies is one family. A class asks each family that it shares a word with.
    """
    votes = shared.groupBy("label", "most").agg(F.count(F.lit(1)).alias("times"))
    homes = votes.groupBy("label").agg(F.max_by("most", F.struct("times", "most")).alias("family"))
    families = shared.groupBy("word", "label").agg(F.min("size").alias("low"), F.max("size").alias("high")).join(
        homes, "label").groupBy("word", "family").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    asking = shared.where("label != most").join(families, "word").where("5 * size >= 4 * low AND 4 * size <= 5 * high")
    columns = ["class", "label", "size", "family"]
    return asking.select(columns).distinct().checkpoint(), shared.select(columns[:3]).distinct().join(homes, "label").select(columns)


def _similar_in_blocks(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Links a, b between classes that share a sketch word and have different labels, one at least for each two labels.

    Members and askers of a family are dealt into blocks of bounded size, and each two blocks meet in one group. So the
    pairs of a large family never become rows.
    """
    asking, members = _families(shared)

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("family").agg((1 + F.sum(F.col("size") + 64) / BLOCK_SHINGLES).cast("int").alias(name))

    def own(name: str) -> Column:
        return F.pmod(F.xxhash64("class"), F.col(name)).cast("int")

    def every(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    counts = blocks(asking, "ask_blocks").join(blocks(members, "blocks"), "family")
    rows = asking.join(counts, "family").select(
        "family", "class", "label", F.lit(True).alias("asks"), own("ask_blocks").alias("ask_block"), every("blocks").alias("block"))
    rows = rows.union(members.join(counts, "family").select(
        "family", "class", "label", F.lit(False), every("ask_blocks"), own("blocks")))
    return rows.join(sets.select("class", "found"), "class").groupBy("family", "ask_block", "block").applyInArrow(
        _links_of_blocks, "a long, b long")


def _links_of_blocks(table: pa.Table) -> pa.Table:
    """Links of the asking classes to the others; one for each asking class and label."""
    asks = table["asks"].to_numpy()
    classes, labels = table["class"].to_numpy(), table["label"].to_numpy()
    found = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["found"]]
    sizes = np.array([len(f) for f in found])
    members = np.flatnonzero(~asks)
    members = members[np.argsort(sizes[members], kind="stable")]
    links: list[tuple[int, int]] = []
    bands = np.array([int(n).bit_length() - 1 for n in sizes])
    for band in np.unique(bands[asks]):
        askers = np.flatnonzero(asks & (bands == band))
        first, last = _like_sized(sizes[members], sizes[askers].min(), sizes[askers].max())
        near = members[first:last]
        sketches = _bit_sketches([found[m] for m in near], band)
        for asker, bits in zip(askers, _bit_sketches([found[a] for a in askers], band)):
            a, b = _like_sized(sizes[near], sizes[asker], sizes[asker])
            differing = np.bitwise_count(sketches[a:b] ^ bits).sum(axis=1, dtype=np.int64)
            close = near[a:b][(9 * differing <= sizes[near[a:b]] + sizes[asker]) & (labels[near[a:b]] != labels[asker])]
            if len(close):
                values = np.concatenate([found[c] for c in close])
                at = np.minimum(np.searchsorted(found[asker], values), sizes[asker] - 1)
                common = np.add.reduceat(found[asker][at] == values, np.r_[0, np.cumsum(sizes[close])[:-1]], dtype=np.int64)
                linked = close[100 * common >= 80 * (sizes[close] + sizes[asker] - common)]
                links += [(classes[asker], classes[linked[i]]) for i in np.unique(labels[linked], return_index=True)[1]]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _like_sized(ordered: np.ndarray, least: int, greatest: int) -> tuple[int, int]:
    """The range of the ordered sizes that can be similar to a size between the two given ones."""
    return int(np.searchsorted(5 * ordered, 4 * least)), int(np.searchsorted(4 * ordered, 5 * greatest, "right"))


def _near(size: str, other: str) -> Column:
    """Similar sets differ in size by a fifth of the larger one at most."""
    return 5 * F.least(size, other) >= 4 * F.greatest(size, other)


def _prepared(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The described rows, their classes, the classes that share a sketch word, by word, and the sets of these."""
    checkpoint_root(documents.sparkSession)
    keyed = _keyed(documents)
    described = _described(keyed).checkpoint()
    classes = described.where("size > 0").groupBy("class").agg(
        F.min("place").alias("place"), *(F.first(c).alias(c) for c in ("size", "words", "words_below")))
    posted = _posted(_shared_words(documents), classes)
    shared = posted.groupBy("word").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    members = posted.join(shared, "word").select("word", "class", "size", F.col("word").bitwiseAND(63).cast("int").alias("band")).checkpoint()

    def hash_set(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in _texts(batch)]
            sketches = [[{"band": t, "size": len(found), "bits": _bit_sketches([found], t).tobytes()} for t in _bands(len(found))] for found in sets]
            yield pa.RecordBatch.from_arrays([batch["class"], pa.array([found.tobytes() for found in sets], pa.binary()),
                                              pa.array(sketches, _SKETCHES)], ["class", "found", "sketches"])

    # Rows repeated whole share a place, so their set comes several times.
    compared = members.select("class").distinct().join(classes, "class").select("class", "place")
    sets = keyed.select("place", "text").join(compared, "place").select("class", "text").mapInArrow(
        hash_set, "class long, found binary, sketches array<struct<band: int, size: long, bits: binary>>").dropDuplicates(
        ["class"]).checkpoint()
    return described, classes, members, sets


def _linked(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The described rows; and per class its first place, and its component, named by one of the component's classes."""
    described, classes, members, sets = _prepared(documents)
    # Near copies share most of their words, so with a few words each, chosen alike, they meet the same other classes.
    chosen = F.slice(F.array_sort(F.collect_list(F.struct(F.xxhash64("word"), "word", "band"))), 1, FIRST_WORDS)
    first = members.groupBy("class", "size").agg(F.explode(chosen).alias("word")).select("class", "size", "word.word", "word.band")
    leaders = first.groupBy("word").agg(F.min_by(F.struct("class", "size"), F.xxhash64("class", "word")).alias("leader"))
    pairs = first.join(leaders, "word").where("class != leader.class").where(_near("size", "leader.size"))
    links = _similar(pairs.select(F.col("leader.class").alias("a"), F.col("class").alias("b"), "band").distinct(), sets).checkpoint()

    labels = connected_components(links)
    labelled = members.join(labels, F.col("class") == F.col("node"), "left").select(
        "word", "class", "size", "band", F.coalesce("component", "class").alias("label"))
    # In each word the component with most classes only answers the others, and is never compared with itself.
    counted = labelled.groupBy("word", "label").agg(F.count(F.lit(1)).alias("times")).groupBy("word").agg(
        F.max_by("label", F.struct("times", "label")).alias("most"), F.count(F.lit(1)).alias("labels")).where("labels > 1")
    more = _similar_in_blocks(labelled.join(counted, "word").checkpoint(), sets).checkpoint()
    labels = labels if more.isEmpty() else connected_components(links.union(more))

    return described, classes.join(labels, F.col("class") == F.col("node"), "left").select(
        "class", "place", F.coalesce("component", "class").alias("component"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id it reaches by links.

    Documents without words, NULL texts included, are linked with nothing. Every row counts as a document, also
    where a doc_id repeats or is NULL; component_id is NULL only where no linked row has a doc_id.
    """
    described, classes = _linked(documents)
    smallest = classes.groupBy("component").agg(F.min("place.doc_id").alias("component_id"))
    by_class = classes.join(smallest, "component").select(F.col("class").alias("of"), "component_id")
    return described.join(by_class, (F.col("class") == F.col("of")) & (F.col("size") > 0), "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_pairs(documents: DataFrame) -> DataFrame:
    """Every pair of linked documents once: doc_id and other_id, the smaller first and NULL last.

    Every row counts as a document. A group of n copies has n * (n - 1) / 2 pairs.
    """
    described, classes, members, sets = _prepared(documents)
    others = members.select("word", F.col("class").alias("b"), F.col("size").alias("other_size"))
    pairs = members.join(others, "word").where((F.col("class") < F.col("b")) & _near("size", "other_size")).select(
        F.col("class").alias("a"), "b", "band").distinct()
    links = _similar(pairs, sets).union(classes.select("class", "class"))
    rows = described.select("class", "size", _place(F.monotonically_increasing_id()).alias("place")).checkpoint().where("size > 0")
    one, other = (rows.select(F.col("class").alias(c), F.col("place").alias(f"place_{c}")) for c in "ab")
    ordered = F.sort_array(F.array("place_a", "place_b"))
    return links.join(one, "a").join(other, "b").where((F.col("a") != F.col("b")) | (F.col("place_a") < F.col("place_b"))).select(
        ordered[0].doc_id.alias("doc_id"), ordered[1].doc_id.alias("other_id"))


def keep_one_of_similar(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each component, and every document without words; rows repeated whole stay once.

    The one with the smallest doc_id stays. A NULL doc_id counts as the largest, so such a document goes only if it is
    linked to another one. Where rows share a doc_id, a hash of all their columns decides.
    """
    described, classes = _linked(documents)
    kept = classes.groupBy("component").agg(F.min("place").alias("place")).select("place").union(
        described.where("size = 0").select("place").distinct())
    return _keyed(documents).select("document", "place").dropDuplicates(["place"]).join(kept, "place").select("document.*")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The components of the document table."""
    return similar_documents(read_table(spark, root, "documents"))
