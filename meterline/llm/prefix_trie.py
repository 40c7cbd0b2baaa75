"""The prefix trie of conversations: which first turns they share, and what sharing them saves.

A node stands for a distinct sequence of first turns; the root stands for none. Turns are
laid out in positional columns, and one ROLLUP over these columns aggregates all prefixes
of all conversations together. A conversation longer than the columns continues in further
rows, each keyed by the node where the row before it ended.

Sums over a whole subtree need no walk over the trie, because every node belongs to the
smallest conversation in it. A conversation owns the nodes of its path from some depth on,
and shares those above with smaller conversations. Hence each conversation knows which of
its turns another one repeats, and a second ROLLUP adds this up for every prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.sources.workspace import stored

TURN_COLUMNS = 8
# Nodes with at least this share of all prefixes are looked up by broadcast; there are at
# most as many as the inverse of the share, whatever the data.
COMMON_SHARE = 1e-4
# Conversation ids joined into one piece of text before they are hashed.
PIECE_IDS = 1000

# Binary text of nothing: the root, and columns that a prefix leaves out.
NOTHING = "X''"


def _turn_key(turn: Column) -> Column:
    """16 bytes that stand for the role and text of a turn."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def _joined(start: Column, keys: Column) -> Column:
    """The node reached from a node by the keys of the turns that follow."""
    return F.unhex(F.md5(F.aggregate(keys, start, lambda so_far, key: F.concat(so_far, key))))


def _keyed(conversations: DataFrame, width: int) -> DataFrame:
    """Conversations with their turns as keys, the characters before each turn, and the nodes at each full row."""
    characters = F.transform("turns", lambda turn: F.length(F.coalesce(turn["text"], F.lit(""))).cast("long"))
    added = lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n))
    nodes = F.aggregate(
        F.sequence(F.lit(1), F.floor((F.col("length") + width) / width).cast("int")),
        F.array(F.expr(NOTHING)),
        lambda nodes, row: F.concat(
            nodes, F.array(_joined(F.element_at(nodes, -1), F.slice("keys", (row - 1) * width + 1, width)))
        ),
    )
    return (
        conversations.where("conv_id IS NOT NULL")
        .select("conv_id", F.coalesce("turns", F.expr("array()")).alias("turns"))
        .select(
            "conv_id",
            F.size("turns").alias("length"),
            F.transform("turns", _turn_key).alias("keys"),
            F.aggregate(characters, F.array(F.lit(0).cast("long")), added).alias("before"),
        )
        .withColumn("row_nodes", nodes)
    )


def _rows(keyed: DataFrame, width: int, *carried: str) -> DataFrame:
    """Each conversation as rows of turn columns: t1, t2, … with key and characters before the turn."""
    last_row = F.greatest(F.ceil(F.col("length") / width).cast("int") - 1, F.lit(0))
    rows = keyed.select("*", F.explode(F.sequence(F.lit(0), last_row)).alias("row"))
    turns = []
    for column in range(width):
        at = F.col("row") * width + column
        turn = F.struct(F.get("keys", at).alias("key"), F.get("before", at).alias("before"))
        turns.append(F.when(at < F.col("length"), turn).alias(f"t{column + 1}"))
    return rows.select("conv_id", "length", "row", F.get("row_nodes", F.col("row")).alias("start"), *turns, *carried)


def _rolled_up(rows: DataFrame, width: int, aggregates: str) -> DataFrame:
    """One row for each node, by ROLLUP over the turn columns: depth, node, before and the aggregates.

    GROUPING_ID tells how many columns a prefix keeps. Groups that only repeat the start
    of a row, or a conversation that ended earlier, are no nodes.
    """
    columns = [f"t{column + 1}" for column in range(width)]
    kept = f"{width} - bit_count(grouping_id())"
    groups = rows.sparkSession.sql(
        f"""
        SELECT row, start, {", ".join(columns)}, {kept} AS kept, {aggregates}
        FROM {{rows}} GROUP BY row, start, ROLLUP({", ".join(columns)})
        """,
        rows=rows,
    )
    turns = F.array(*columns)
    last = F.get(turns, F.col("kept") - 1)
    keys = F.slice(F.transform(turns, lambda turn: turn["key"]), F.lit(1), F.col("kept"))
    return groups.where(((F.col("kept") == 0) & (F.col("row") == 0)) | last.isNotNull()).select(
        "*",
        (F.col("row") * width + F.col("kept")).cast("long").alias("depth"),
        F.when(F.col("kept") == 0, F.col("start")).otherwise(_joined(F.col("start"), keys)).alias("node"),
        F.coalesce(last["before"], F.lit(0)).alias("before"),
    )


def _with_owner_above(keyed: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Conversations with the depth from which they own their path, and the owner just above it.

    nodes: the owner, depth and number of conversations of each node. Nodes that many
    conversations branch off are broadcast; the others are joined by key.
    """
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("depth").alias("owned_from"), F.max_by(F.col("longest") == F.col("depth"), "depth").alias("at_leaf")
    )
    full_rows = ((F.col("owned_from") - 1) / width).cast("int")
    rest = F.slice("keys", full_rows * width + 1, (F.col("owned_from") - 1 - full_rows * width).cast("int"))
    start = F.get("row_nodes", full_rows)
    above = F.when(F.size(rest) == 0, start).otherwise(_joined(start, rest))
    found = keyed.join(owned, "conv_id", "left").withColumns(
        {
            # The path of a conversation that owns no node ends in a node of a smaller one.
            "owned_from": F.coalesce("owned_from", F.col("length") + 1).cast("long"),
            "at_leaf": F.coalesce("at_leaf", F.lit(False)),
        }
    )
    found = found.withColumn("above", F.when(F.col("owned_from") > 0, above))
    prefixes = nodes.agg(F.sum("members")).first()[0] or 0
    common = F.col("members") >= F.lit(prefixes * COMMON_SHARE)
    by_broadcast = nodes.where(common).select(F.col("node").alias("above"), F.col("owner").alias("common_owner"))
    by_key = nodes.where(~common).select(F.col("node").alias("rare"), F.col("owner").alias("rare_owner"))
    found = found.join(F.broadcast(by_broadcast), "above", "left")
    # Conversations already answered get keys of their own, which match nothing and spread evenly.
    own_key = F.concat(F.lit("answered "), F.col("conv_id").cast("string")).cast("binary")
    rare = F.when(F.col("common_owner").isNull() & F.col("above").isNotNull(), F.col("above")).otherwise(own_key)
    found = found.withColumn("rare", rare).join(by_key, "rare", "left")
    return found.withColumn("owner_above", F.coalesce("common_owner", "rare_owner")).drop(
        "above", "common_owner", "rare", "rare_owner"
    )


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (owner, depth, conv_id) rows as comma-joined pieces of bounded length."""
    for batch in batches:
        pieces = []
        for owner, depth, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if not pieces or pieces[-1][:2] != [owner, depth] or len(pieces[-1][3]) == PIECE_IDS:
                pieces.append([owner, depth, conv_id, []])
            pieces[-1][3].append(str(conv_id))
        owners, depths, firsts, ids = zip(*pieces) if pieces else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(owners, pa.int64()), pa.array(depths, pa.int64()), pa.array(firsts, pa.int64()),
             pa.array([",".join(piece) for piece in ids], pa.string())],
            names=["owner", "depth", "first_id", "ids"],
        )


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node, over its pieces in order; only one hash is held at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for owner, depth, ids in zip(*(batch.column(name).to_pylist() for name in ("owner", "depth", "ids"))):
            if node != (owner, depth):
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (owner, depth), hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield _digests(done)
    if node is not None:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    owners, depths, digests = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(owners, pa.int64()), pa.array(depths, pa.int64()), pa.array(digests, pa.string())],
        names=["owner", "depth", "ends_sha256"],
    )


def _endings(owned: DataFrame) -> DataFrame:
    """For each node where conversations end: SHA-256 of their ids, ascending and comma-joined."""
    owner = F.when(F.col("owned_from") <= F.col("length"), F.col("conv_id")).otherwise(F.col("owner_above"))
    ends = owned.select(owner.alias("owner"), F.col("length").cast("long").alias("depth"), "conv_id")
    ordered = ends.repartitionByRange("owner", "depth", "conv_id").sortWithinPartitions("owner", "depth", "conv_id")
    pieces = ordered.mapInArrow(_joined_ids, "owner bigint, depth bigint, first_id bigint, ids string")
    gathered = pieces.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "first_id")
    return gathered.mapInArrow(_hashed_ids, "owner bigint, depth bigint, ends_sha256 string")


def prefix_trie(conversations: DataFrame, width: int = TURN_COLUMNS) -> DataFrame:
    """One row for each distinct sequence of first turns.

    conversations: unique whole conv_id, and turns, an array of (role, text) in order.
    A NULL or empty array is a conversation without turns, which ends at the root; a NULL
    role or text counts as empty. Rows without conv_id are left out, other columns are not
    read, and an empty table gives no nodes.

    Returns conv_id (the smallest conversation that starts with the sequence), depth,
    parent_conv_id (that of the node above, NULL for the root), n_convs, n_children,
    n_leaves, saved_characters (characters that conversations below repeat after an
    earlier one, this node's last turn included) and ends_sha256 (SHA-256 of the ids of
    the conversations that end here).
    """
    keyed = stored(_keyed(conversations, width), "keyed-conversations")
    nodes = _rolled_up(
        _rows(keyed, width), width, "min(conv_id) AS owner, count(*) AS members, max(length) AS longest"
    )
    nodes = stored(nodes.select("node", "owner", "depth", "members", "longest"), "prefix-nodes")
    repeated = F.get("before", F.greatest(F.col("owned_from") - 1, F.lit(0)).cast("int"))
    owned = stored(_with_owner_above(keyed, nodes, width).withColumn("repeated", repeated), "owned-paths")
    totals = _rolled_up(
        _rows(owned, width, "owned_from", "owner_above", "at_leaf", "repeated"),
        width,
        """
        count(*) AS n_convs, count_if(at_leaf) AS n_leaves, sum(repeated) AS all_repeated,
        min(struct(conv_id, owned_from, owner_above, repeated, length)) AS owner
        """,
    )
    branches = (
        owned.where((F.col("owned_from") <= F.col("length")) & F.col("owner_above").isNotNull())
        .groupBy(F.col("owner_above").alias("conv_id"), (F.col("owned_from") - 1).alias("depth"))
        .agg(F.count(F.lit(1)).alias("branches"))
    )
    goes_on = (F.col("owner.length") > F.col("depth")).cast("long")
    saved = F.col("all_repeated") - F.col("owner.repeated") - (F.col("n_convs") - 1) * F.col("before")
    above = F.when(F.col("owner.owned_from") == F.col("depth"), F.col("owner.owner_above")).otherwise(F.col("owner.conv_id"))
    named = totals.select(
        F.col("owner.conv_id").alias("conv_id"),
        "depth",
        F.when(F.col("depth") > 0, above).alias("parent_conv_id"),
        "n_convs",
        goes_on.alias("goes_on"),
        "n_leaves",
        saved.alias("saved_characters"),
    )
    endings = _endings(owned).withColumnRenamed("owner", "conv_id")
    return (
        named.join(branches, ["conv_id", "depth"], "left")
        .join(endings, ["conv_id", "depth"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            (F.col("goes_on") + F.coalesce("branches", F.lit(0))).alias("n_children"),
            "n_leaves",
            "saved_characters",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def gathered_turns(turns: DataFrame) -> DataFrame:
    """Turn rows (conv_id, turn, role, text) as one row for each conversation.

    Turns are ordered by number, NULL first; equal numbers are ordered by role and text,
    and repeated rows stay.
    """
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", text("role"), text("text"))
    ordered = F.sort_array(F.collect_list(turn))
    picked = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(picked.alias("turns"))
