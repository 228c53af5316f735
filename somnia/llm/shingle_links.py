"""Documents linked by the Jaccard similarity of their word shingles, with adaptive multi-match prefixes.

Put the shingles of all documents in one order.  If two documents share at
least ``t`` shingles, the first ``l`` they share lie among the first
``size - t + l`` of each, for any ``l``.  So only documents that have ``l``
shingles of such a prefix in common need to be compared.  A longer prefix costs
more lookups but asks for more matches, and each document takes the length that
its own shingles make cheapest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnia.llm.components import compact, connected_components
from somnia.llm.tables import only, read_corpus
from somnia.llm.words import BASE, INVERSE, Words, chunks, mix, powers, shingles
from somnia.session import materialize

#: Cost of comparing two documents for each shingle, where looking at one entry of a shingle's list costs 1.
COMPARE_COST = 0.1

#: Matches that a document may ask for at most.
MOST_MATCHES = 3

#: Rounds in which documents are compared with the centres of other components only, before all remaining pairs are matched.
CENTRAL_ROUNDS = 2

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _words(texts: list[str]) -> Words:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", dtype=np.uint8)
    data = np.where((data >= ord("A")) & (data <= ord("Z")), data + np.uint8(32), data)
    edges = np.flatnonzero(_SPACE[data[1:]] != _SPACE[data[:-1]]) + 1
    start, end = edges[0::2], edges[1::2]
    doc = np.searchsorted(np.cumsum([1, *(len(r) + 1 for r in raw)]), start, side="right") - 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    return Words(data, start, end, doc, mix((sums[end] - sums[start]) * powers(INVERSE, len(data))[start]))


def _least_shared(size, percent: int):
    """Shingles that a set of ``size`` shares at least with any other it is linked to."""
    return -(-size * percent // 100)


def _matches(size):
    """Matches asked for in the first look at all documents: a tenth of the shingles."""
    return -(-size // 10)


def _sets(width: int, percent: int, whole: bool):
    """Each document's size, two hashes of its whole set, and its shingles: all, or those of the first look's prefix.

    The first look only counts shingles, so 48 bits of each will do: a clash keeps a document that could have gone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in chunks(batch.column(1)):
                doc, _, key = shingles(_words(texts), width)
                order = np.lexsort((key, doc))
                doc, key = doc[order], key[order]
                new = np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])][: len(key)]
                doc, key = doc[new], key[new]
                size = np.bincount(doc, minlength=len(texts)).astype(np.int64)
                hashes = np.zeros((2, len(texts)), dtype=np.uint64)
                for i in (0, 1):
                    np.add.at(hashes[i], doc, mix(key + np.uint64(i)))
                length = size if whole else np.minimum(size, size - _least_shared(size, percent) + _matches(size))
                shown = key if whole else key >> np.uint64(16)
                place = np.arange(len(doc)) - np.repeat(np.cumsum(size) - size, size)
                ends = np.r_[0, np.cumsum(length)].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array(size),
                        *[pa.array(h.view(np.int64)) for h in hashes],
                        pa.ListArray.from_arrays(ends, shown[place < length[doc]].view(np.int64)),
                    ],
                    names=["doc_id", "size", "hash", "hash2", "shingles"],
                )

    return run


_SET_FIELDS = "doc_id long, size long, hash long, hash2 long, shingles array<long>"


def _with_company(sets: DataFrame, percent: int) -> DataFrame:
    """The documents whose prefixes hold enough shingles that other prefixes hold too; all others have no link."""
    each = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    shared = each.join(common, "shingle").groupBy("doc_id").agg(F.count("*").alias("shared"))
    smallest = F.ceil(F.col("size") * percent / 100)  # of any set that could be linked
    return shared.join(sets.select("doc_id", "size"), "doc_id").where(F.col("shared") >= F.ceil(smallest / 10)).select("doc_id").distinct()


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Each document's prefix in order of rarity: (doc_id, size, matches, shingle, place, often).

    ``matches`` is how many shingles of a prefix a partner must share.  It is
    chosen for each document as the number with the lowest estimated cost:
    reading the prefix's lists, and comparing sets with those that match often
    enough.  Lists that begin with the same document are taken for lists of
    the same documents, as in copies or a common passage.  Documents whose
    shortest prefix nobody shares have no link and are left out.
    """
    each = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    lists = each.groupBy("shingle").agg(F.count("*").alias("often"), F.min("doc_id").alias("holder")).where("often > 1")
    own = Window.partitionBy("doc_id")
    spare = F.col("size") - F.ceil(F.col("size") * percent / 100)
    alone = F.col("size") - F.count("*").over(own)
    placed = (
        each.join(lists, "shingle")
        .withColumn("place", alone + F.row_number().over(own.orderBy("often", "shingle")))
        .withColumn("spare", spare)
        .where(F.col("place") <= F.col("spare") + MOST_MATCHES)
        .withColumn("first", F.min("place").over(own))
        .where(F.col("first") <= F.col("spare") + 1)
    )
    placed = materialize(placed)
    choices = placed.withColumn("matches", F.explode(F.sequence(F.lit(1), F.lit(MOST_MATCHES)))).where(F.col("place") <= F.col("spare") + F.col("matches"))
    groups = choices.groupBy("doc_id", "size", "matches", "holder").agg(F.count("*").alias("lists"), F.sum("often").alias("entries"), F.max("often").alias("docs"))
    compared = F.when(F.col("lists") >= F.col("matches"), F.col("docs")).otherwise(0)
    cost = F.sum(F.col("entries") + COMPARE_COST * F.col("size") * compared)
    best = groups.where("matches <= size").groupBy("doc_id", "matches").agg(cost.alias("cost")).groupBy("doc_id").agg(F.min(F.struct("cost", "matches")).alias("best"))
    chosen = placed.join(best.select("doc_id", F.col("best.matches").alias("matches")), "doc_id")
    return chosen.where(F.col("place") <= F.col("spare") + F.col("matches")).select("doc_id", "size", "matches", "shingle", "place", "often")


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    asked = only(sets, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    side = lambda name: asked.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    every = F.size("a_set") + F.size("b_set") - shared
    return pairs.join(side("a"), "a").join(side("b"), "b").where(shared * 100 >= every * percent).select("a", "b")


def _in_components(prefixes: DataFrame, links: DataFrame) -> DataFrame:
    known = connected_components(links).withColumnRenamed("member", "doc_id")
    return prefixes.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _central_pairs(prefixes: DataFrame) -> DataFrame:
    """Each document with the most central one of another component that has its most common prefix shingle.

    The centre of a large group of copies has the fewest rare shingles of its
    own, so it has the common one at the earliest place.  One comparison for
    each document joins most of such a group.
    """
    common = prefixes.groupBy("doc_id", "component").agg(F.max(F.struct("often", "shingle")).alias("top")).select("doc_id", "component", F.col("top.shingle").alias("shingle"))
    leaders = prefixes.groupBy("shingle", "component").agg(F.min(F.struct("place", "doc_id")).alias("leader"))
    centre = leaders.groupBy("shingle").agg(F.min(F.struct("leader", "component")).alias("first"))
    others = leaders.join(centre, "shingle").where("component <> first.component").groupBy("shingle").agg(F.min("leader").alias("second"))
    centres = centre.join(others, "shingle").select("shingle", "first", "second")  # a shingle of one component has none
    met = F.when(F.col("component") == F.col("first.component"), F.col("second.doc_id")).otherwise(F.col("first.leader.doc_id"))
    return common.join(centres, "shingle").select(F.least("doc_id", met).alias("a"), F.greatest("doc_id", met).alias("b")).distinct()


def _matched_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that share enough of their prefixes to be worth a comparison."""
    side = lambda name: prefixes.select("shingle", *[F.col(c).alias(f"{name}_{c}") for c in ("doc_id", "size", "matches", "place", "component")])
    matches = F.least("a_matches", "b_matches")
    shared = F.ceil((F.col("a_size") + F.col("b_size")) * percent / (100 + percent))  # by any linked pair of these sizes

    def early(name: str) -> Column:
        """The shingle can be one of the first that the pair shares."""
        return F.col(f"{name}_place") <= F.col(f"{name}_size") - shared + matches

    found = side("a").join(side("b"), "shingle").where(
        (F.col("a_doc_id") < F.col("b_doc_id")) & (F.col("a_component") != F.col("b_component")) & (F.least("a_size", "b_size") >= shared) & early("a") & early("b")
    )
    counted = found.groupBy(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")).agg(F.count("*").alias("n"), F.first(matches).alias("matches"))
    return counted.where("n >= matches").select("a", "b")


def shingle_components(docs: DataFrame, percent: int = 90, width: int = 3) -> DataFrame:
    """One row for each doc_id: (doc_id, n_shingles, component_id).

    Two documents are linked if the sets of their ``width``-word shingles
    overlap by at least ``percent`` of their union.  component_id is the
    smallest doc_id that links lead to.  Words are separated by white space
    and differ by anything but the case of A-Z.  A document with fewer words
    has one shingle, all its words; one without words or text has none and no
    links.  Of rows that repeat a doc_id, that with the most shingles counts.
    Rows without doc_id are left out.

    Equal sets count as one document until the end.  A first look by prefixes in random
    order leaves out documents that have no near copy, which are most.  A large
    group of copies is first joined around its centres, and then only pairs
    that are still apart are matched, so no link between components is missed.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    looks = materialize(texts.mapInArrow(_sets(width, percent, whole=False), _SET_FIELDS))
    slim = materialize(looks.groupBy("doc_id").agg(F.max(F.struct("size", "hash", "hash2")).alias("s")).select("doc_id", "s.*"))
    same = ["size", "hash", "hash2"]
    first = materialize(slim.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id")))
    wanted = materialize(_with_company(looks, percent).join(first.select("doc_id"), "doc_id", "left_semi"))
    whole = only(texts, wanted).mapInArrow(_sets(width, percent, whole=True), _SET_FIELDS)
    if looks.count() > slim.count():  # some doc_id has several texts
        whole = whole.join(first, ["doc_id", *same], "left_semi").dropDuplicates(["doc_id"])
    sets = materialize(whole.select("doc_id", "size", "shingles"))

    prefixes = materialize(_prefixes(sets, percent))
    links = tried = docs.sparkSession.createDataFrame([], "a long, b long")
    for _ in range(CENTRAL_ROUNDS):
        pairs = compact(materialize(_central_pairs(_in_components(prefixes, links)).join(tried, ["a", "b"], "left_anti")))
        links = compact(materialize(links.unionByName(_alike(pairs, sets, percent))))
        tried = tried.unionByName(pairs)
    pairs = compact(materialize(_matched_pairs(_in_components(prefixes, links), percent)))
    links = links.unionByName(_alike(pairs, sets, percent))

    components = connected_components(links).withColumnRenamed("member", "doc_id")
    named = first.join(components, "doc_id", "left").select(*same, F.coalesce("component", "doc_id").alias("component"))
    return slim.join(named, same, "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents that share nine tenths of their three-word shingles."""
    return shingle_components(read_corpus(spark, folder))
