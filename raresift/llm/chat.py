"""Convert reply trees into formatted training conversations with a loss mask.

Paths are built and ranked using only ids and scores. Message text is joined at the end, so it is
shuffled only once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raresift.llm.columns import null_to_empty, slice_text
from raresift.operators.joins import balanced_join, measured_join
from raresift.workspace import materialize

TURN_START, TURN_END = "<s>", "</s>"
TRAINED_ROLE = "assistant"

# A tree whose messages and selected paths exceed this size is split across multiple tasks.
TREE_BYTES_PER_TASK = 2**24

# Special tokens of this template and of common instruction templates, mapped to their escaped
# form inside a message. The ampersand is escaped first so that escaping is reversible.
ESCAPES = {
    "&": "&amp;",
    TURN_START: "&lt;s>",
    TURN_END: "&lt;/s>",
    "[INST]": "&#91;INST]",
    "[/INST]": "&#91;/INST]",
}
_ROLE_ESCAPES = {**ESCAPES, "\n": "&#10;"}
_BYTES_PER_ROW = 64


def root_to_leaf_paths(edges: DataFrame) -> DataFrame:
    """Return a row per ``tree``, ``leaf`` and path ``node``, with its ``height`` above the leaf.

    ``edges`` maps each ``tree`` and ``node`` to its parent, ``above``. Uses pointer jumping: each
    self-join doubles both the resolved path length and the ancestor pointer distance, so a depth of
    1,000 takes ten joins. Rows whose pointer has passed the root are excluded from later joins.
    """
    parents = edges.select("tree", F.col("above").alias("node")).distinct()
    leaves = edges.join(parents, ["tree", "node"], "anti")
    existing_nodes = edges.select("tree", F.col("node").alias("above"))
    pointers = balanced_join(edges, existing_nodes, ["tree", "above"], "semi")
    state = materialize(
        leaves.selectExpr("tree", "node AS origin", "node", "0L AS height").union(
            pointers.selectExpr("tree", "node", "above", "CAST(NULL AS long)")
        ),
        "paths",
    )
    max_tree_size = edges.groupBy("tree").count().agg(F.max("count")).first()[0] or 0

    # A row with a null height is a pointer from its origin to the ancestor ``stride`` levels up.
    segments, stride = [state.filter("height = 0")], 1
    while (
        not (pointers := state.filter("height IS NULL")).isEmpty()
        and stride < max_tree_size
    ):
        jumps = pointers.selectExpr("tree", "origin AS node", "node AS above")
        ancestor = F.struct(
            F.col("above").alias("node"), (F.col("height") + stride).alias("height")
        )
        current = F.when(F.col("height").isNotNull(), F.struct("node", "height"))
        state = materialize(
            balanced_join(state, jumps, ["tree", "node"]).select(
                "tree", "origin", F.inline(F.array_compact(F.array(ancestor, current)))
            ),
            "paths",
        )
        segments.append(state.filter(F.col("height") >= stride))
        stride *= 2

    cyclic = pointers.select("tree", "origin")
    paths = balanced_join(
        reduce(DataFrame.union, segments), cyclic, ["tree", "origin"], "anti"
    )
    return paths.withColumnRenamed("origin", "leaf")


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    task_bytes: int = TREE_BYTES_PER_TASK,
) -> DataFrame:
    """Format the top ``max_branches`` root-to-leaf paths of each tree, or all paths if ``None``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Each output row is one path: ``conv_id``, ``leaf_id``, its ``branch`` rank by mean ``score``,
    the ``formatted`` text, and ``loss_spans``, the code point ranges of the assistant's text.
    Each turn is rendered as ``<s>role``, newline, ``text</s>``, escaped with :data:`ESCAPES`.

    Null roles and texts become empty strings, and long texts are not truncated. The mean ignores
    null and NaN scores; ties go to the longer path, then the lower leaf id. A message whose parent
    is null or missing is a root. Messages with a null id or a cycle in their ancestry are dropped.
    Rows with the same id are deduplicated to the minimum (role, text) pair, minimum parent and
    maximum score. Rows with a null ``conv_id`` form one tree. Empty input produces an empty result,
    and extra columns are ignored.
    """
    score = F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score")
    valid_messages = messages.filter(F.col("message_id").isNotNull())
    contents = _node_contents(
        valid_messages, F.col("message_id"), F.col("parent_id"), score
    )
    edges = contents.groupBy("tree", "node").agg(
        F.min("parent_id").alias("above"),
        F.max("score").alias("score"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    return _format_branches(
        edges, contents, F.array(F.min("said")), max_branches, task_bytes
    )


def format_conversations(
    turns: DataFrame, task_bytes: int = TREE_BYTES_PER_TASK
) -> DataFrame:
    """Like :func:`format_reply_trees`, for rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn is a reply to the previous one. No rows are dropped: ties on ``turn``, including
    duplicate rows, are ordered by role and text, and null turns sort last.
    """
    contents = _node_contents(turns, F.struct("turn"))
    turn_window = Window.partitionBy("tree").orderBy(F.asc_nulls_last("node.turn"))
    edges = (
        contents.groupBy("tree", "node")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .withColumns({"above": F.lag("node").over(turn_window), "score": F.lit(0.0)})
    )
    return _format_branches(
        edges, contents, F.sort_array(F.collect_list("said")), 1, task_bytes
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        role = _unescape(parts[0], _ROLE_ESCAPES)
        text = _unescape(parts[1], ESCAPES)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def text_under_mask(formatted: Column, loss_spans: Column) -> Column:
    """Return the text in the loss spans, unescaped and concatenated without a separator."""
    return _unescape(F.array_join(slice_text(formatted, loss_spans), ""), ESCAPES)


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for plain, escaped in escapes.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    for plain, escaped in reversed(escapes.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _node_contents(df: DataFrame, node: Column, *extra_cols: Column) -> DataFrame:
    role = null_to_empty("role")
    text = null_to_empty("text")
    # Wrap the id in a struct to make joins on it null-safe.
    return df.select(
        F.struct("conv_id").alias("tree"),
        node.alias("node"),
        F.struct(role.alias("role"), text.alias("text")).alias("said"),
        (F.octet_length(text).cast("long") + _BYTES_PER_ROW).alias("n_bytes"),
        *extra_cols,
    )


def _select_top_paths(edges: DataFrame, max_branches: int | None) -> DataFrame:
    """Return the nodes on each tree's top paths, with the path's ``branch`` rank and ``score``."""
    paths = root_to_leaf_paths(edges.select("tree", "node", "above"))
    paths = materialize(
        balanced_join(paths, edges.drop("above"), ["tree", "node"]), "paths"
    )
    rank_window = Window.partitionBy("tree").orderBy(
        F.desc("score"), F.desc("length"), "leaf"
    )
    ranked = (
        paths.groupBy("tree", "leaf")
        .agg(F.round(F.avg("score"), 9).alias("score"), F.count("*").alias("length"))
        .withColumn("branch", F.row_number().over(rank_window))
    )
    top_paths = (
        ranked
        if max_branches is None
        else ranked.filter(F.col("branch") <= max_branches)
    )
    return balanced_join(
        paths.drop("score"), top_paths.drop("length"), ["tree", "leaf"]
    )


def _format_branches(
    edges: DataFrame,
    contents: DataFrame,
    parts_agg: Column,
    max_branches: int | None,
    task_bytes: int,
) -> DataFrame:
    """Format the top paths. ``parts_agg`` aggregates a node's rows into an array of messages.

    A small tree is joined to its paths and formatted in one task, after one shuffle. A large tree
    is joined by node and then grouped by path to avoid skew. Both produce the same rows.
    """
    edges = materialize(edges, "links")
    paths = materialize(_select_top_paths(edges, max_branches), "branches")
    sizes = edges.select("tree", "n_bytes").union(paths.select("tree", "n_bytes"))
    large = sizes.groupBy("tree").agg(F.sum("n_bytes").alias("load"))
    large = materialize(
        large.filter(F.col("load") > task_bytes).select("tree"), "large-trees"
    )
    contents, paths = contents.select("tree", "node", "said"), paths.drop("n_bytes")
    if large.isEmpty():
        return _render_turns(_join_by_tree(paths, contents, parts_agg))

    def filter_by_size(how: str) -> list[DataFrame]:
        return [measured_join(df, large, ["tree"], how) for df in (paths, contents)]

    small_formatted = _render_turns(_join_by_tree(*filter_by_size("anti"), parts_agg))
    return small_formatted.union(
        _render_turns(_join_by_node(*filter_by_size("semi"), parts_agg))
    )


def _join_by_tree(
    paths: DataFrame, contents: DataFrame, parts_agg: Column
) -> DataFrame:
    # A join would force a shuffle on both keys; an aggregation can reuse the partitioning by tree.
    path_steps = paths.selectExpr(
        "tree", "node", "(leaf, branch, score, height) AS step"
    )
    return (
        path_steps.unionByName(contents, allowMissingColumns=True)
        .repartition("tree")
        .groupBy("tree", "node")
        .agg(parts_agg.alias("parts"), F.collect_list("step").alias("steps"))
        .select("tree", "parts", F.inline("steps"))
    )


def _join_by_node(
    paths: DataFrame, contents: DataFrame, parts_agg: Column
) -> DataFrame:
    node_messages = contents.groupBy("tree", "node").agg(parts_agg.alias("parts"))
    return balanced_join(paths, node_messages, ["tree", "node"])


def _render_turns(turns: DataFrame) -> DataFrame:
    role = _escape(F.col("said.role"), _ROLE_ESCAPES)
    body = F.col("body")
    rendered = F.concat(F.lit(TURN_START), role, F.lit("\n"), body, F.lit(TURN_END))
    path_window = Window.partitionBy("tree", "leaf").orderBy(F.desc("height"), "part")
    end = F.sum(F.length("rendered")).over(path_window) - len(TURN_END)
    span = F.struct((end - F.col("n_chars")).alias("start"), end.alias("end"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("span", "is_trained", "rendered"))
    )
    trained_turns = F.filter("turns", lambda turn: turn["is_trained"])
    return (
        turns.select("*", F.posexplode("parts").alias("part", "said"))
        .withColumn("body", _escape(F.col("said.text"), ESCAPES))
        .withColumns({"rendered": rendered, "n_chars": F.length(body)})
        .withColumn("is_trained", F.col("said.role") == TRAINED_ROLE)
        .withColumn("span", span)
        .groupBy("tree", "leaf", "branch", "score")
        .agg(sorted_turns.alias("turns"))
        .select(
            "tree.conv_id",
            F.col("leaf").alias("leaf_id"),
            "branch",
            "score",
            F.array_join("turns.rendered", "").alias("formatted"),
            trained_turns["span"].alias("loss_spans"),
        )
    )
