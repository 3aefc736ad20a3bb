"""Prefix tree of conversations, for training that computes shared beginnings once.

Conversations that are equal as a whole collapse into one weighted sequence
with the list of conversations that end there. A sequence that no other one
goes on from is a leaf. Every node of the tree is a prefix of some sequence,
and what a node reports is a sum over the sequences through it, so it comes
from one grouped aggregation over (sequence, depth) rows.

A turn counts by two 64-bit hashes of its role and text, a prefix by the XOR of
its turns' hashes with their places, so texts never leave the task that reads
them and a prefix costs the same at any depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.prefix_sums import Total, running_totals, summed
from eventide.plans.tables import table
from eventide.session import scratch_path

#: Turns, or numbers of turns, that one sort takes at most unless they are equal.
SPAN = 4096
#: A prefix: its number of turns and the XOR of their hashes.
NODE = ["depth", "x", "y"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once and read again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, a, b, chars): each turn's place from 1, the hashes of
    its role and text, and the text's code points."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"), F.length(text).cast("long").alias("chars"),
    )
    spans = turns.withColumn("span", F.floor(F.col("turn") / SPAN))
    placed = running_totals(spans, ["conv_id"], ["span"], ["turn", "a", "b"], {"place": summed(F.lit(1))}, inclusive=True)
    return placed.select("conv_id", "place", "a", "b", "chars")


def rebuilt_turns(turns: DataFrame, shared: Column, source: Column, most: int) -> DataFrame:
    """Turns of every conversation after its first ``shared`` turns (at most
    ``most``) are replaced by as many first turns of conversation ``source``,
    where there are any. Place 0 is the start that all have in common."""
    ids = turns.select("conv_id").distinct().select("conv_id", shared.alias("shared"), source.alias("source"))
    first = turns.where(F.col("place") <= most).withColumnRenamed("conv_id", "source")
    borrowed = ids.where("shared > 0").join(first, "source").where("place <= shared").select(*turns.columns)
    own = turns.where(F.col("place") > shared)
    start = ids.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in turns.columns[1:]])
    every = borrowed.unionByName(own).unionByName(start)
    # a source that is shorter than ``shared`` leaves a gap, which the next turns close
    short = borrowed.groupBy("conv_id").agg(F.max("place").alias("found"))
    gaps = ids.join(short, "conv_id", "left").select("conv_id", "shared", (F.col("shared") - F.coalesce("found", F.lit(0))).alias("gap")).where("gap > 0")
    return every.join(gaps, "conv_id", "left").withColumn("place", F.when(F.col("place") > F.col("shared"), F.col("place") - F.col("gap")).otherwise(F.col("place"))).select(*turns.columns)


def _hash_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's parts joined by commas; rows come sorted by node and part, and a node's rows are together."""
    node, digest, done = None, None, []

    def out() -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in zip(*[d[0] for d in done])] + [pa.array([d[1] for d in done], pa.string())]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, [*NODE, "ends_sha256"])

    for batch in batches:
        for *now, part in zip(*[batch.column(c).to_pylist() for c in (*NODE, "part")]):
            if now == node:
                digest.update(b"," + part.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = now, hashlib.sha256(part.encode())
        if done:
            yield out()
    if node is not None:
        done.append((node, digest.hexdigest()))
        yield out()


def end_lists(whole: DataFrame) -> DataFrame:
    """(depth, x, y, ends_sha256) of each sequence: the hash of the ids of its
    conversations, ascending and joined by commas.

    Ids of one span are joined first, so the task that hashes a very common
    conversation's list reads few rows, one after the other.
    """
    spans = whole.groupBy(*NODE, F.floor(F.col("conv_id") / SPAN).alias("span"))
    parts = spans.agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("part"))
    together = parts.repartition(*NODE).sortWithinPartitions(*NODE, "span")
    return together.select(*NODE, "part").mapInArrow(_hash_lists, "depth long, x long, y long, ends_sha256 string")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per node: conv_id, depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens, ends_sha256 (see ``shared_prefixes``).

    turns: as ``rebuilt_turns`` returns them.
    """
    xor = lambda c: Total(F.col(c), F.bit_xor, lambda a, b: a.bitwiseXOR(b), F.lit(0))
    placed = lambda c, seed: F.when(F.col("place") > 0, F.xxhash64(F.lit(seed), "place", c)).otherwise(0).alias(c)
    turns = stored(turns.select("conv_id", "place", placed("a", 1), placed("b", 2), "chars"), "turns")

    # equal conversations become one sequence, named after the first of them
    whole = turns.groupBy("conv_id").agg(F.max("place").alias("depth"), F.bit_xor("a").alias("x"), F.bit_xor("b").alias("y"), F.sum("chars").alias("all_chars"))
    whole = stored(whole, "conversations")
    sequences = whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("all_chars").alias("all_chars"))
    sequences = stored(sequences, "sequences")

    # every prefix of every sequence, with the prefix before it
    steps = turns.join(sequences.select("conv_id", F.col("depth").alias("end")), "conv_id").withColumn("span", F.floor(F.col("place") / SPAN))
    prefixes = running_totals(steps, ["conv_id"], ["span"], ["place"], {"px": xor("a"), "py": xor("b"), "before": summed("chars")})
    prefixes = stored(
        prefixes.select("conv_id", F.col("place").alias("depth"), F.col("px").bitwiseXOR(F.col("a")).alias("x"), F.col("py").bitwiseXOR(F.col("b")).alias("y"), "px", "py", "before", "end"), "prefixes"
    )

    # a node belongs to the first sequence through it, which then owns all nodes further down its path
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("owner"), F.max(F.col("depth") < F.col("end")).alias("goes_on"), *[F.max(c).alias(c) for c in ("px", "py", "before")]
    )
    nodes = stored(nodes, "nodes")
    leaves = sequences.join(nodes.where("goes_on"), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    top = nodes.groupBy("owner").agg(F.min(F.struct("depth", "px", "py", "before")).alias("top")).select(
        "owner", F.col("top.depth").alias("top"), F.col("top.before").alias("top_before"), (F.col("top.depth") - 1).alias("depth"), F.col("top.px").alias("x"), F.col("top.py").alias("y")
    )
    parents = top.join(nodes.select(*NODE, F.col("owner").alias("parent")), NODE, "left").select(F.col("owner").alias("conv_id"), "top", "top_before", "parent")

    facts = sequences.select("conv_id", "weight", "all_chars", F.col("depth").alias("end")).join(parents, "conv_id", "left").join(leaves, "conv_id", "left")
    # a sequence that owns none of its nodes has its top below its end
    facts = facts.select("conv_id", "weight", "all_chars", "leaf", "parent", F.coalesce("top", F.col("end") + 1).alias("top"), F.coalesce("top_before", "all_chars").alias("top_before"))
    through = prefixes.join(facts, "conv_id")
    left = lambda start: F.col("all_chars") - start  # code points from a place to the sequence's end
    found = through.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.when(F.col("depth") > F.col("top"), F.col("conv_id")).when(F.col("depth") == F.col("top"), F.col("parent"))).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count(F.when((F.col("depth") < F.col("end")) & (F.col("depth") + 1 >= F.col("top")), 1)).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * left(F.col("before")) - left(F.greatest("before", "top_before"))).alias("saved_tokens"),
    )
    listed = found.join(end_lists(whole), NODE, "left")
    return listed.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix tree of the conversations, each rebuilt on the first turns of its family.

    Conversation c starts with the first h turns of conversation c - c % 100
    (h = crc32 of c in decimal, modulo 6), then has its own turns after its
    first h. A node is a sequence of turns that some rebuilt conversation
    starts with, from the empty one (depth 0) on. Per node: conv_id, the least
    of its conversations; depth; parent_conv_id, the parent's conv_id (null for
    the root); n_convs, its conversations; n_children; n_leaves, childless
    nodes at or below it; saved_tokens, for all nodes at or below it the code
    points of their last turn that need not be computed again; ends_sha256,
    the hash of the ids of the conversations that end there.

    Null roles and texts count as empty. Turns go by number, null first; of
    equal numbers the order is fixed but has no meaning. Repeated rows are
    turns of their own. Rows without conv_id belong to no conversation. An
    empty table gives no node.
    """
    conv = F.col("conv_id")
    turns = stored(numbered_turns(table(spark, data_dir, "conversations")), "numbered-turns")
    return prefix_tree(rebuilt_turns(turns, F.crc32(conv.cast("string")) % 6, conv - conv % 100, 5))
