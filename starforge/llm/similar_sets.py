"""Exact Jaccard self-join of documents on word shingles, through a token-group matrix.

Documents with equal shingle sets are joined once, as one set. A set's shingles
are dealt into more parts than the differences that a linked set may have, so
two linked sets have a part in common, shingle for shingle. Hashes of the parts
are the tokens that index a set. They hold several shingles each: sets that have
only some wording in common seldom share one, however large the corpus.
Sets with a common token form groups of similar size, groups are cut into blocks
of bounded size, and the matrix says which token occurs in which block. Only
blocks with a common token are held against each other: a block's shingle union
bounds what a set can have in common with any member, and members are opened
only for sets whose bound reaches the threshold.
Blocks travel as their common core and each member's difference from it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.components import components
from starforge.llm.needed import FILTER_BITS, Members, likely_among, place_of
from starforge.llm.store import stored
from starforge.llm.tokens import mix, shingles, slices, words

# Shingles are counted in this many slots to tell common ones from rare ones.
_SLOTS = 1 << 20
# A block holds about this many sets, and about this many shingles, at most.
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 19

# Sets are dealt into parts alike where the larger set's size lies between the same two of these.
_SIZES = np.unique(np.floor(1.5 ** np.arange(100)).astype(np.int64))


def _slot(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(44)).astype(np.int64)


def _common_slots(texts: DataFrame, n: int) -> np.ndarray:
    """How often the shingles of each slot occur, for slots that stand out in some partition.

    The counts only order the parts of a set, those with rare shingles first. Any
    order gives the same links; this one keeps widespread passages out of the index.
    """

    def count(batches):
        seen = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                runs, _ = shingles(*words(part.column("text")), n)
                seen += np.bincount(_slot(runs), minlength=_SLOTS)
        high = np.flatnonzero(seen > 4 + seen.mean() + 4 * seen.mean() ** 0.5)
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(seen[high])], ["slot", "seen"])

    counts = texts.select("text").mapInArrow(count, "slot long, seen long").groupBy("slot").agg(F.sum("seen").alias("seen")).toPandas()
    order = np.zeros(_SLOTS, np.int32)
    order[counts["slot"].to_numpy(np.int64)] = np.minimum(counts["seen"].to_numpy(np.int64), 2**31 - 1)
    return order


def _sizes(texts: DataFrame, n: int) -> DataFrame:
    """For each text the size and two checksums of its shingle set."""

    def measure(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                runs, at = shingles(*words(part.column("text")), n)
                own = [np.unique(runs[at[i] : at[i + 1]]) for i in range(part.num_rows)]
                sums = [[int(f(x).sum(dtype=np.uint64).view(np.int64)) for x in own] for f in (np.asarray, mix)]
                columns = [part.column("id"), *(pa.array(x, pa.int64()) for x in ([len(x) for x in own], *sums))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "size", "sum1", "sum2"])

    return texts.mapInArrow(measure, "id long, size long, sum1 long, sum2 long")


def part_tokens(own: np.ndarray, percent: int, order: np.ndarray) -> np.ndarray:
    """The tokens of a set of sorted shingles; sets within the threshold that differ have one in common.

    Two such sets differ in at most ``most`` shingles, which touch as many parts.
    Of the untouched parts, the one that comes first in an order by content is
    therefore among the first ``most + 1`` of either set. Only where a set has
    no more parts than that can all its untouched parts be empty; then the same
    holds for the other set, and both have their single shingles as tokens too.
    """
    size, spread = len(own), mix(own)
    rarity = (1 << 20) // (1 + order[_slot(own)].astype(np.int64))
    largest = 100 * size // percent
    found = []
    for kind in range(np.searchsorted(_SIZES, size, "right"), np.searchsorted(_SIZES, largest, "right") + 1):
        most = (100 - percent) * (size + min(largest, int(_SIZES[kind]) - 1)) // (100 + percent)
        if not most:
            continue
        parts = np.uint64(3 + 4 * (100 - percent) * int(_SIZES[kind]) // (3 * percent))
        part = (own >> np.uint64(32)) * parts >> np.uint64(32)
        start = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        token = mix(np.add.reduceat(spread, start) + parts)
        found.append(token[np.lexsort((token, -np.add.reduceat(rarity, start)))[: most + 1]])
        if len(start) <= most:
            found.append(mix(spread + parts))
    return np.concatenate(found) if found else own[:0]


def _tokens(texts: DataFrame, needed: Members, n: int, percent: int, common, shared: Members | None = None) -> DataFrame:
    """One row (id, token) for each token of each needed text, or only for tokens that are likely ``shared``.

    All tests take place in the function that hashes the texts, so that a task has one Python process.
    """

    def index(batches):
        for batch in batches:
            for part in needed.slices(batch, "text"):
                runs, at = shingles(*words(part.column("text")), n)
                own = [np.unique(runs[at[i] : at[i + 1]]) for i in range(part.num_rows)]
                found = [part_tokens(x, percent, common.value) if len(x) else x for x in own]
                ids, tokens = np.repeat(part.column("id").to_numpy(), [len(x) for x in found]), np.concatenate(found).view(np.int64)
                if shared:
                    likely = shared.has(tokens & (FILTER_BITS - 1))
                    ids, tokens = ids[likely], tokens[likely]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(tokens)], ["id", "token"])

    return texts.mapInArrow(index, "id long, token long")


def _candidates(tokens_of, sets: DataFrame) -> DataFrame:
    """The sets that share tokens with others, with these tokens and the smallest id found within two of them.

    ``tokens_of`` gives all tokens, or those that a set of likely shared ones holds.

    Near copies of one text seldom all share a token with the first of them, but
    nearly all do with one that does. So they come into one group, not many.
    """
    several = tokens_of(None).groupBy("token").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    several = stored(several.select("token", "first"), "shared-tokens")
    likely = Members(several.select(F.expr(f"token & {FILTER_BITS - 1}").alias("place")))
    shared = tokens_of(likely).join(several, "token")
    shared = stored(shared.groupBy("id").agg(F.min("first").alias("first"), F.collect_set("token").alias("tokens")), "sharing-sets")
    held = shared.select("id", "first", F.explode("tokens").alias("token"))
    nearest = held.groupBy("token").agg(F.min("first").alias("nearest"))
    first = held.join(nearest, "token").groupBy("id").agg(F.min("nearest").alias("first"))
    return shared.drop("first").join(first, "id").join(sets, "id")


def _blocks(candidates: DataFrame) -> DataFrame:
    """Each candidate in one block of a group of similar sets."""
    groups = candidates.withColumn("group", F.xxhash64("first", F.floor(F.log2("size"))))
    parts = groups.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).alias("parts")
    )
    block = F.xxhash64("group", F.expr("pmod(xxhash64(id), parts)")).alias("block")
    return groups.join(parts, "group").select("id", "copies", "tokens", block)


def _meeting_blocks(blocks: DataFrame) -> DataFrame:
    """The pairs of blocks (a, b) that have a token in common; a block meets itself if two of its sets have."""
    matrix = blocks.select("block", F.explode("tokens").alias("token")).groupBy("token", "block").agg(F.count("*").alias("sets"))
    other = matrix.select("token", F.col("block").alias("b"))
    return (
        matrix.withColumnRenamed("block", "a").join(other, "token").where("a < b or a = b and sets > 1").select("a", "b").distinct()
    )


def _differences(rows: pd.DataFrame) -> pd.DataFrame:
    """A block's sets as differences from its core, the shingles that most of its sets hold.

    Near copies differ in few shingles, so a block that meets many others is
    small to send. The core comes as a row with no copies.
    """
    rows = rows.drop_duplicates("id")
    sets = [np.frombuffer(x, np.uint64) for x in rows["runs"]]
    union, counts = np.unique(np.concatenate(sets), return_counts=True)
    core = union[2 * counts > len(sets)]
    own = [np.setxor1d(core, x, assume_unique=True).tobytes() for x in sets]
    return pd.DataFrame(
        {
            "block": rows["block"].iloc[0],
            "id": np.append(rows["id"].to_numpy(), 0),
            "copies": np.append(rows["copies"].to_numpy(), 0),
            "runs": [*own, core.tobytes()],
        }
    )


def _links(percent: int):
    """A function that links the sets of two blocks, or of one block among themselves."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        core = {side: np.frombuffer(x, np.uint64) for side, x in rows.loc[rows["copies"] == 0, ["side", "runs"]].to_numpy()}
        rows = rows[rows["copies"] > 0].sort_values(["side", "id"])
        side, ids, copies = (rows[c].to_numpy() for c in ["side", "id", "copies"])
        sets = [np.setxor1d(core[s], np.frombuffer(x, np.uint64), assume_unique=True) for s, x in zip(side, rows["runs"])]
        size = np.array([len(x) for x in sets])
        split = int((side == 0).sum())
        within = split == len(sets)
        start = 0 if within else split
        tokens, owner = np.concatenate(sets[start:]), np.repeat(np.arange(start, len(sets)), size[start:])
        by_token = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[by_token], owner[by_token]
        union, first = np.unique(tokens, return_index=True)
        last = np.append(first[1:], len(tokens))
        root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
        for i in range(split):
            found = np.minimum(np.searchsorted(union, sets[i]), len(union) - 1)
            found = found[union[found] == sets[i]]
            if 100 * len(found) < percent * size[i]:
                continue
            counts = last[found] - first[found]
            steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            common = np.bincount(owner[np.repeat(first[found], counts) + steps], minlength=len(sets))
            near = np.flatnonzero((common > 0) & (100 * common >= percent * (size + size[i] - common)))
            near = near[near != i]
            links[i] += copies[near].sum()
            if not within:
                links[near] += copies[i]
            if len(near):
                roots = np.unique(root[np.append(near, i)])
                if len(roots) > 1:
                    root[np.isin(root, roots)] = roots[0]
        least = np.full(len(sets), np.iinfo(np.int64).max)
        np.minimum.at(least, root, ids)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "least": least[root][linked], "links": links[linked]})

    return link


def similar_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Link documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns one row per document: its id, ``n_shingles`` (size of its set of
    runs of ``shingle_words`` words), ``component_id`` (smallest id that can be
    reached over links, its own included) and ``n_links`` (documents linked to
    it). A text with fewer words has one shingle, the whole text. A null text
    or one without words has none and links with nothing, as does a row
    without an id. Ids are whole numbers and name one text each; a repeated row
    counts as one more copy. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    every = stored(_sizes(texts, shingle_words), "set-sizes")

    same = ["size", "sum1", "sum2"]
    sets = stored(every.where("size > 0").groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies")), "sets")
    # Hashing the texts again takes less than storing and shuffling the tokens of every copy.
    common = spark.sparkContext.broadcast(_common_slots(texts, shingle_words))
    placed = texts.where("id is not null").select("id", "text", place_of("id"))
    needed = Members(sets.select(place_of("id")))
    tokens_of = lambda shared: _tokens(placed, needed, shingle_words, percent, common, shared)
    blocks = stored(_blocks(_candidates(tokens_of, sets.select("id", "size", "copies"))), "blocks")
    pairs = stored(_meeting_blocks(blocks).withColumn("pair", F.xxhash64("a", "b")), "pairs")
    sides = pairs.select("pair", F.col("a").alias("block"), F.lit(0).alias("side")).union(
        pairs.where("a < b").select("pair", F.col("b").alias("block"), F.lit(1).alias("side"))
    )
    opened = blocks.select("id", "copies", "block").join(sides.select("block").distinct(), "block", "left_semi")
    wanted = Members(opened.select(place_of("id")))

    def sets_of(batches):
        for batch in batches:
            for part in wanted.slices(batch, "text"):
                runs, at = shingles(*words(part.column("text")), shingle_words)
                own = pa.array([np.unique(runs[at[i] : at[i + 1]]).tobytes() for i in range(part.num_rows)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), own], ["id", "runs"])

    runs = placed.mapInArrow(sets_of, "id long, runs binary").join(opened, "id")
    packed = stored(runs.groupBy("block").applyInPandas(_differences, "block long, id long, copies long, runs binary"), "blocks-packed")
    links = stored(
        packed.join(sides, "block").groupBy("pair").applyInPandas(_links(percent), "id long, least long, links long"),
        "links",
    )

    linked = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = components(links.select("id", "least")).withColumnRenamed("node", "id").join(linked, "id")
    of_set = sets.join(found, "id", "left")
    return (
        every.join(of_set.withColumnRenamed("id", "least"), same, "left")
        .select(
            F.col("id").alias(id_column),
            F.col("size").alias("n_shingles"),
            F.when(F.col("id").isNotNull(), F.coalesce("component", "least", "id")).alias("component_id"),
            F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        )
    )


def without_similar(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group that ``similar_documents`` links: that with the smallest ``doc_id``.

    Of several rows with one id, one stays. Rows without an id are compared by
    their whole text, and one of each text stays. Only rows that may have to go
    are shuffled. Texts without words are linked with nothing, so they stay.
    """
    linked = similar_documents(documents, shingle_words=shingle_words, percent=percent)
    gone = stored(linked.where("doc_id != component_id").select("doc_id"), "similar-ids")
    repeated = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    suspect = F.col("doc_id").isNull() | likely_among(gone.union(repeated).withColumnRenamed("doc_id", "id"), "doc_id")
    once = documents.where(suspect).join(gone, "doc_id", "left_anti").groupBy(
        "doc_id", F.when(F.col("doc_id").isNull(), F.sha2("text", 256)).alias("digest")
    ).agg(F.first(F.struct(*[F.col(f"`{c}`") for c in documents.columns])).alias("kept"))
    return documents.where(~suspect).union(once.select("kept.*"))
