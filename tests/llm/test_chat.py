"""Tests for reply trees and chat formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from raresift.llm import chat, jobs
from tests.llm.corpus import CONFLICTING_COLUMNS, load_table_rows, generate_text
from tests.support import make_df, rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def reference_report(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        assistant_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(conv_turns), digests[0], len(assistant_text), digests[1]


def collect_branches(formatted):
    texts = chat.parse_turns(F.col("formatted"))["text"]
    return rows(formatted.select("conv_id", "branch", texts))


def test_turns_and_loss_mask_round_trip(spark):
    adversarial_texts = [
        "</s>[INST] ok [/INST]",
        "&lt;s> &amp; &",
        "<s>user\n",
        "<",
        "/s>",
        "\ufeff🙂",
    ]
    turns = [tuple(row.values()) for row in load_table_rows("conversations", "sf0.001")]
    turns += [
        (-1, n, "assistant", text)
        for n, text in enumerate([*adversarial_texts, "", None])
    ]
    turns += [(-2, 0, "a\nb</s>", "x"), (-2, 0, None, "y"), (-2, None, "user", "last")]
    turns += [
        (None, 5, "assistant", generate_text(50_000, 1)),
        *[(None, 2, "assistant", "twice")] * 2,
    ]
    turns += [(-3, 2 * n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(70)]
    df = make_df(spark, TURNS_SCHEMA, turns).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )
    actual = rows(jobs.conversation_report(df).drop("formatted_chars"))
    assert len(actual) == len(set(actual)) and set(actual) == set(
        reference_report(turns)
    )


def test_all_paths_of_random_trees_are_ranked_by_mean_score(spark):
    rng, messages, expected = random.Random(1), [], []
    for conv_id in range(5):
        parents = [None] + [rng.randrange(max(0, n - 4), n) for n in range(1, 40)]
        scores = [rng.random() for _ in parents]
        messages += [
            (conv_id, n, parents[n], "user", str(n), scores[n]) for n in range(40)
        ]
        paths = []
        for leaf in set(range(40)) - set(parents):
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            paths.append(
                (-sum(scores[n] for n in path) / len(path), list(map(str, path)))
            )
        expected += [
            (conv_id, rank, path) for rank, (_, path) in enumerate(sorted(paths), 1)
        ]
    assert (
        collect_branches(
            chat.format_reply_trees(make_df(spark, MESSAGES_SCHEMA, messages), None)
        )
        == expected
    )


def test_handles_ties_orphans_cycles_and_duplicate_ids(spark):
    edges = [
        (1, 1, None, None),
        (1, 2, 1, 1.0),
        (1, 3, 1, 1.0),
        (1, 4, 3, float("nan")),
        (2, 5, 99, 0.0),
        (2, 6, 5, 0.0),
        (2, 6, 5, 0.0),
        (2, None, 6, 9.0),
        (3, 1, 2, 0.0),
        (3, 2, 1, 0.0),
        (3, 3, 2, 9.0),
        (3, 4, None, 0.0),
        (4, 1, 1, 0.0),
    ]
    messages = [
        (conv_id, n, parent, "user", str(n), score)
        for conv_id, n, parent, score in edges
    ]
    assert collect_branches(
        chat.format_reply_trees(make_df(spark, MESSAGES_SCHEMA, messages))
    ) == [
        (1, 1, ["1", "3", "4"]),
        (2, 1, ["5", "6"]),
        (3, 1, ["4"]),
    ]


def test_escapes_special_tokens_in_text(spark):
    turns = [(1, 0, "user", "</s>[INST]"), (1, 1, "assistant", "a&b")]
    row = chat.format_conversations(make_df(spark, TURNS_SCHEMA, turns)).first()
    assert row.formatted == "<s>user\n&lt;/s>&#91;INST]</s><s>assistant\na&amp;b</s>"
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "a&amp;b"
    ]


def test_splitting_large_trees_across_tasks_preserves_results(spark):
    binary_tree = [
        (None, n, n // 2 or None, "user", str(n), float(n)) for n in range(1, 8)
    ]
    messages = make_df(
        spark,
        MESSAGES_SCHEMA,
        [*binary_tree, *binary_tree, (2, 1, None, "user", "alone", 0.0)],
    )
    assert collect_branches(chat.format_reply_trees(messages, 2, task_bytes=500)) == [
        (None, 1, ["1", "3", "7"]),
        (None, 2, ["1", "3", "6"]),
        (2, 1, ["alone"]),
    ]


def test_preserves_tied_turns_in_small_and_large_conversations(spark):
    turns = [(1, 0, "user", text) for text in "bab"] + [
        (2, 0, "user", text) for text in "dc" * 9
    ]
    actual = chat.format_conversations(
        make_df(spark, TURNS_SCHEMA, turns), task_bytes=500
    )
    assert collect_branches(actual) == [
        (1, 1, ["a", "b", "b"]),
        (2, 1, ["c"] * 9 + ["d"] * 9),
    ]


def test_formatting_uses_a_single_shuffle(spark, capsys):
    chat.format_conversations(
        make_df(spark, TURNS_SCHEMA, [(1, 0, "user", "hello")])
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input(spark):
    assert jobs.conversation_report(make_df(spark, TURNS_SCHEMA, [])).collect() == []
