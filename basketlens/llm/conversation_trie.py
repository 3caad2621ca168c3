"""Conversations as a trie of shared beginnings, with totals of every subtree.

Each distinct beginning is a node, named by its smallest conversation and its
depth.  Subtree totals come from contracting the tree in rounds of joins.  Rake
hands the totals of childless nodes to their parents and removes them; compress
takes nodes with one child out of chains.  Both shrink the tree by a share, so a
conversation of thousands of turns needs few rounds.  Nodes taken out of chains
are expanded again at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import SPACE, stored

NODE = ["conv_id", "depth"]
IDS_PER_TEXT = 1000
BEGINNING = ["depth", "path_1", "path_2"]


def _xor(column: str | Column) -> Column:
    return F.coalesce(F.bit_xor(column), F.lit(0))


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` from 1, two hashes of role and text, and the text's ``words``.

    Turns are ordered by ``turn``, null first, and by role and text where it is equal;
    repeated rows are repeated turns.  A null role or text counts as empty, and rows
    without ``conv_id`` belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return (conversations.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
            .select("conv_id", F.row_number().over(in_order).cast("bigint").alias("place"),
                    *[F.xxhash64(F.lit(seed), "role", "text").alias(f"turn_{seed}") for seed in (1, 2)],
                    F.size(F.array_remove(F.split("text", SPACE), "")).cast("bigint").alias("words")))


def share_beginnings(turns: DataFrame, family: int = 20, most: int = 3) -> DataFrame:
    """Let conversations begin like the first of their family of consecutive ids.

    Conversation c takes the first h turns of conversation ``c - c % family`` (all if
    it has fewer, none if it does not exist) and then its own after its first h,
    with h the CRC-32 of its decimal id modulo ``most + 1``.  Every conversation also
    gets a turn at place 0, which stands for the common root.
    """
    taken = (F.crc32(F.col("conv_id").cast("string")) % (most + 1)).alias("taken")
    head = F.col("conv_id") - F.col("conv_id") % family
    turn = F.struct("place", "turn_1", "turn_2", "words")
    # At most three turns of each family's first conversation.
    heads = (turns.where((F.col("place") <= most) & (F.col("conv_id") == head)).groupBy(F.col("conv_id").alias("head"))
             .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    members = (turns.where("place = 1").select("conv_id", head.alias("head"), taken).join(heads, "head", "left")
               .withColumn("turns", F.slice(F.coalesce("turns", F.array()), F.lit(1), F.col("taken").cast("int"))))
    root = F.array(F.struct(*[F.lit(0).cast("bigint").alias(c) for c in ("place", "turn_1", "turn_2", "words")]))
    borrowed = members.select("conv_id", F.inline(F.concat(root, "turns")))
    own = (turns.join(members.select("conv_id", "taken", F.size("turns").alias("got")), "conv_id").where("place > taken")
           .select("conv_id", (F.col("place") - F.col("taken") + F.col("got")).alias("place"), "turn_1", "turn_2", "words"))
    return borrowed.union(own)


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per beginning over its ids, which arrive in order, many to a text."""
    names = [*BEGINNING, "ends_sha256"]
    last, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*[batch[c].to_pylist() for c in [*BEGINNING, "ids"]]):
            if key == last:
                digest.update(b"," + ids.encode())
                continue
            if last:
                done.append([*last, digest.hexdigest()])
            last, digest = key, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in [*last, digest.hexdigest()]], names)


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one included.

    ``conv_id`` is the smallest conversation with this beginning of ``depth`` turns, and
    ``n_convs`` their number; ``parent_conv_id`` is null at the root.  ``n_leaves``
    counts the childless nodes below and including the node, and ``saved_tokens`` adds
    up the words that need not be stored again because conversations share them.
    ``ends_sha256`` is the SHA-256 of the comma-joined ids of conversations that end here.
    """
    along = Window.partitionBy("conv_id").orderBy("place")
    here = [F.when(F.col("place") > 0, F.xxhash64("place", f"turn_{i}")).otherwise(F.lit(0)).alias(f"step_{i}") for i in (1, 2)]
    # The hashes of turns and places, combined up to a turn, name the beginning that ends with it.
    paths = stored(turns.select("conv_id", "place", "words", *here).select(
        "conv_id", F.col("place").alias("depth"), "words", "step_1", "step_2",
        *[F.bit_xor(f"step_{i}").over(along).alias(f"path_{i}") for i in (1, 2)],
        F.lead("place").over(along).isNull().alias("ends")), "conversation-paths")
    nodes = stored(paths.groupBy(*BEGINNING).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        *[F.max(f"step_{i}").alias(f"step_{i}") for i in (1, 2)]), "conversation-nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"),
                           *[F.col(f"path_{i}").alias(f"parent_{i}") for i in (1, 2)])
    below = nodes.select("*", *[F.col(f"path_{i}").bitwiseXOR(F.col(f"step_{i}")).alias(f"parent_{i}") for i in (1, 2)])
    tree = stored(below.join(parents, ["depth", "parent_1", "parent_2"], "left").select(
        "conv_id", *BEGINNING, "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved")),
        "conversation-tree")
    children = tree.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"), _xor("conv_id").alias("child_conv"), _xor("depth").alias("child_depth"))
    tree = stored(tree.join(children, NODE, "left").fillna(0, ["n_children", "child_conv", "child_depth"]), "conversation-tree")
    totals = subtree_totals(tree.select(
        *NODE, "parent_conv_id", (F.col("depth") - 1).alias("parent_depth"), F.col("n_children").alias("kids"), "child_conv",
        "child_depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), F.col("saved").alias("saved_tokens")),
        ["n_leaves", "saved_tokens"])
    # Ids are joined to texts of up to a thousand before one task hashes them in order.
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = paths.where("ends").groupBy(*BEGINNING, F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("part")).agg(ids.alias("ids"))
    digests = (texts.repartition(*BEGINNING).sortWithinPartitions(*BEGINNING, "part")
               .mapInArrow(_id_digests, "depth bigint, path_1 bigint, path_2 bigint, ends_sha256 string"))
    return (tree.join(totals, NODE).join(digests, BEGINNING, "left").select(
        *NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """Sum of ``values`` over every node's subtree, itself included.

    ``tree`` has one row per node (``conv_id``, ``depth``) with its parent, the number
    of ``kids`` and the exclusive-or of their names: once one child is left, that is
    its name.  So no join ever gathers a node's children.
    """
    step, tree, raked, taken_out = 0, stored(tree, "trie-round"), [], []
    sums = [F.sum(v).alias(f"more_{v}") for v in values]

    def told(left: DataFrame, news: DataFrame) -> DataFrame:
        """``left`` after every node has heard from removed neighbours."""
        heard = news.groupBy(*NODE).agg(
            F.sum("gone").alias("gone"), _xor("xor_conv").alias("xor_conv"), _xor("xor_depth").alias("xor_depth"),
            F.max(F.struct("new_conv", "new_depth")).alias("moved"), *sums)
        moved = F.col("moved.new_depth").isNotNull()
        known = left.join(heard, NODE, "left")
        return stored(known.select(
            *NODE, F.when(moved, F.col("moved.new_conv")).otherwise(F.col("parent_conv_id")).alias("parent_conv_id"),
            F.when(moved, F.col("moved.new_depth")).otherwise(F.col("parent_depth")).alias("parent_depth"),
            (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"),
            F.col("child_conv").bitwiseXOR(F.coalesce("xor_conv", F.lit(0))).alias("child_conv"),
            F.col("child_depth").bitwiseXOR(F.coalesce("xor_depth", F.lit(0))).alias("child_depth"),
            *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]), "trie-round")

    def to_parent(gone: int, conv: Column, depth: Column) -> list[Column]:
        none = F.lit(None).cast("bigint")
        return [F.col("parent_conv_id").alias("conv_id"), F.col("parent_depth").alias("depth"), F.lit(gone).alias("gone"),
                conv.alias("xor_conv"), depth.alias("xor_depth"), none.alias("new_conv"), none.alias("new_depth"), *values]

    while not tree.isEmpty():
        leaves = tree.where("kids = 0")
        raked.append(leaves.select(*NODE, *values))
        tree = told(tree.where("kids > 0"), leaves.where("parent_conv_id is not null").select(
            *to_parent(1, F.col("conv_id"), F.col("depth"))))
        # Of neighbours in a chain, those leave whose draw of this round beats both sides.
        step += 1
        draw, above, under = (F.xxhash64(F.lit(step), conv, depth) for conv, depth in
                              (NODE, ("parent_conv_id", "parent_depth"), ("child_conv", "child_depth")))
        leaves_chain = (F.col("kids") == 1) & F.col("parent_conv_id").isNotNull() & (draw > above) & (draw > under)
        out = tree.where(leaves_chain)
        taken_out.append(out.select(*NODE, "child_conv", "child_depth", *values))
        to_child = out.select(F.col("child_conv").alias("conv_id"), F.col("child_depth").alias("depth"), F.lit(0), F.lit(0), F.lit(0),
                              "parent_conv_id", "parent_depth", *[F.lit(0) for _ in values])
        swapped = [F.col(own).bitwiseXOR(F.col(child)) for own, child in zip(NODE, ("child_conv", "child_depth"))]
        tree = told(tree.where(~leaves_chain), out.select(*to_parent(0, *swapped)).union(to_child))

    def union(parts: list[DataFrame]) -> DataFrame:
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.union(part)
        return whole

    def following(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("conv_id").alias("child_conv"), F.col("depth").alias("child_depth"),
                           *[F.col(c).alias(f"next_{c}") for c in rows.columns if c not in NODE])

    totals = stored(union(raked), "trie-totals") if raked else tree.select(*NODE, *values)
    # A node's child left the tree in a later round, so doubling passes each chain of them in few joins.
    chains, added = stored(union(taken_out), "trie-chains") if taken_out else None, ["child_conv", "child_depth"]
    for _ in range(step.bit_length()):
        ahead = chains.join(following(chains), added, "left")
        chains = stored(ahead.select(*NODE, *[F.coalesce(f"next_{c}", c).alias(c) for c in added],
                                     *[(F.col(v) + F.coalesce(f"next_{v}", F.lit(0))).alias(v) for v in values]), "trie-chains")
    if chains is None:
        return totals
    return totals.union(chains.join(following(totals), added).select(*NODE, *[(F.col(v) + F.col(f"next_{v}")).alias(v) for v in values]))
